"""Calendar parts of TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(c: str | Column) -> Column:
    return F.to_date(c)


def month_start(c: str | Column) -> Column:
    """First day of the month, as DATE."""
    return F.trunc(F.to_date(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday of the week, as DATE."""
    return F.date_trunc("week", F.to_date(c).cast("timestamp_ntz")).cast("date")


def weekday(c: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(F.to_date(c)) + 1).cast("int")


def hour_start(c: str | Column) -> Column:
    return F.date_trunc("hour", c)


def ts(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(text).cast("timestamp_ntz")
