"""Find licence statements in texts.

An Aho-Corasick automaton finds notice phrases among a text's words and identifier tags in its
characters. What follows a tag is a licence expression such as ``MIT OR (GPL-2.0 WITH
Classpath-exception-2.0)``; a shunting-yard parser evaluates it to the licences it names and to
how freely they let the text be reused (``OR``: the freest side, ``AND``: the strictest,
``WITH``: an exception that softens its licence).
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches

#: Notice phrases, as words, and the licence each one names.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Tags that a licence expression follows.
TAGS = ("spdx-license-identifier:", "license-expression:")
#: Licence families by the start of their identifiers, and how freely each allows reuse.
FAMILIES = {
    "mit": ("mit", 1.0), "bsd": ("bsd", 1.0), "isc": ("isc", 1.0), "apache": ("apache", 1.0),
    "cc0": ("cc0", 1.0), "unlicense": ("unlicense", 1.0), "cc-by-nc": ("cc-by", 0.25), "cc-by": ("cc-by", 0.75),
    "mpl": ("mpl", 0.5), "lgpl": ("lgpl", 0.5), "gpl": ("gpl", 0.25), "agpl": ("agpl", 0.25),
}
#: Other identifiers of a single word. After an operator, any word without a digit or hyphen that is
#: neither here nor in a family is prose, as in "MIT and all rights reserved".
SINGLE_WORDS = frozenset("beerware curl fair ftl icu ijg intel json libpng naumen ncsa openssl php postgresql python ruby vim wtfpl x11 zlib".split())
UNKNOWN = 0.1
SOFTENED = 0.5

#: Per UTF-8 byte: its lower-case form if it belongs to a word, else a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
BEFORE = re.compile(r"[ \t*/#>-]*")  # may stand between a tag and its expression
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

FINDING = "kind string, labels array<string>, expression string, word bigint, freedom double"


def licence(identifier: str) -> tuple[frozenset[str], float]:
    """The family and freedom of one licence identifier (lower case)."""
    for start in sorted(FAMILIES, key=len, reverse=True):
        if identifier.startswith(start):
            family, freedom = FAMILIES[start]
            return frozenset([family]), freedom
    return frozenset([identifier]), UNKNOWN


def named(token: str, after: str) -> bool:
    """Whether a word can name a licence; ``after`` is the character that follows it."""
    return after != ":" and (token in SINGLE_WORDS or token.startswith(tuple(FAMILIES)) or re.search(r"[0-9-]", token) is not None)


def parse(text: str, at: int = 0) -> tuple[frozenset[str], float, int] | None:
    """The licences that the expression at a place of a lower-case text names, its freedom and its
    end; None if there is none. It ends before the first word or sign that cannot belong to it."""
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], max(left[1], SOFTENED)))
        else:
            values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    operand_next, operator, depth, end = True, "", 0, at
    while part := TOKEN.match(text, at):
        token, at = part[1], part.end()
        if operand_next:
            if token == ")" or token in PRECEDENCE or operator and token != "(" and not named(token, text[at : at + 1]):
                break
            if operator:
                while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[operator]:
                    apply(waiting.pop())
                waiting.append(operator)
                operator = ""
            if token == "(":
                waiting.append(token)
                depth += 1
            else:
                values.append(licence(token))
                operand_next, end = False, at
        elif token in PRECEDENCE:
            operand_next, operator = True, token
        elif token == ")" and depth:
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
            depth, end = depth - 1, at
        else:
            break
    if not values or depth:
        return None
    while waiting:
        apply(waiting.pop())
    return *values[0], end


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """The licences that an expression names and its freedom; None if it is malformed."""
    found = parse(expression.lower())
    return found and found[:2]


@functools.cache
def automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in PHRASES.items():
        phrases.add_word(f" {phrase} ", (phrase, label))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: bytes) -> tuple[int, list[dict]]:
    """The number of words in a UTF-8 text and its licence statements in order of kind and place."""
    phrases, tags = automata()
    words = text.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    found, at, seen = [], 0, 0
    matches = sorted((end - len(phrase) - 1, phrase, label) for end, (phrase, label) in phrases.iter(line))
    for start, phrase, label in matches:
        seen += line.count(" ", at, start)
        at = start
        found.append({"kind": "phrase", "labels": [label], "expression": phrase, "word": seen, "freedom": licence(label)[1]})
    raw = text.translate(LOWER).decode("latin-1")
    at = seen = 0
    for end, tag in tags.iter(raw):
        start = end - len(tag) + 1
        seen += len(text[at:start].translate(WORD_BYTES).split())
        at = start
        begin = BEFORE.match(raw, end + 1).end()
        if value := parse(raw, begin):
            labels, freedom, stop = value
            found.append({"kind": "tag", "labels": sorted(labels), "expression": raw[begin:stop], "word": seen, "freedom": freedom})
    return len(words), found


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``findings``, an array of licence statements.

    A finding has its ``kind`` (phrase or tag), the ``labels`` of the licences it names, the
    phrase or expression, the ``word`` it starts at (from 0) and its ``freedom`` (0 to 1).
    A null text counts as empty and has no findings; malformed expressions are passed over;
    repeated rows are each scanned; other columns are not read."""

    def run(batches):
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("labels", pa.list_(pa.string())), ("expression", pa.string()), ("word", pa.int64()), ("freedom", pa.float64())]))
        for batch in batches:
            results = [scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in results], pa.int64()), pa.array([f for _, f in results], kinds)],
                names=["id", "n_words", "findings"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return map_batches(rows, run, f"id long, n_words long, findings array<struct<{FINDING.replace(' ', ':').replace(',:', ',')}>>").withColumnRenamed("id", id_col)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document: places of the notice phrases, the labels of phrases
    and of identifier tags, and the freedom of the strictest statement (0: none found)."""
    found = scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("findings", lambda f: f["kind"] == "phrase")
    joined = lambda findings: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(findings, lambda f: f["labels"])))), ",")
    places = F.transform(phrases, lambda f: f["word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("findings")).alias("labels"),
        F.coalesce(F.array_min(F.transform("findings", lambda f: f["freedom"])), F.lit(0.0)).alias("score"),
        F.transform(F.filter("findings", lambda f: f["kind"] == "tag"), lambda f: f["expression"]).alias("expressions"),
    )
