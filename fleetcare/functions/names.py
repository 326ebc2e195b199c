"""How names are compared across the fleet's tables.

Server names are case-insensitive and ignore trailing spaces; leading spaces and accents still
count. ``fold`` is the comparison key for that rule and ``lower`` for plain case-insensitive
comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key ignoring case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def lower(c: str | Column) -> Column:
    """Comparison key ignoring case only."""
    return F.lower(_col(c))


def trim_lower(c: str | Column) -> Column:
    """Key ignoring case and white space at both ends (used for application names)."""
    return F.lower(F.trim(_col(c)))
