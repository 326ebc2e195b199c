"""Statement fingerprints: the shape of a statement with its literal values taken out.

Steps, in order: lower-case; each quoted string literal ('...', with '' as an escaped quote)
becomes ?; each number that is not glued to a letter, digit or underscore (digits with an
optional decimal part) becomes ?; runs of white space become one space; a parenthesised list
holding only ?, commas and spaces becomes (?); the ends are trimmed. Comments stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns, in the order they are applied (Java regular expressions).
QUOTED_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
NUMBER = r"(?<![\p{L}0-9_])[0-9]+(?:\.[0-9]+)?(?![\p{L}0-9_])"
WHITE_SPACE = r"\s+"
VALUE_LIST = r"\([ ,]*\?[?, ]*\)"


def fingerprint(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    out = F.lower(col)
    out = F.regexp_replace(out, QUOTED_LITERAL, "?")
    out = F.regexp_replace(out, NUMBER, "?")
    out = F.regexp_replace(out, WHITE_SPACE, " ")
    out = F.regexp_replace(out, VALUE_LIST, "(?)")
    return F.trim(out)
