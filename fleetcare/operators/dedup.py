"""Removing repeated copies of captured rows.

The trace, the access log and the file listing deliver some rows twice. Copies are identical, so
keeping any one row per id is exact. Deduplicating on the id alone shuffles on a near-unique,
evenly spread key, so a hot database or procedure never concentrates in one task; later
aggregations then combine map-side before their own, much smaller, shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

LARGE_ROWS, LARGE_SHARE = 10_000, 0.00001


def distinct_by(df: DataFrame, key: str, columns: list[str] | None = None, window: WindowSpec | None = None) -> DataFrame:
    """One row per ``key`` value, keeping only ``columns`` (plus the key) when given.

    A job that next runs a window over the rows can give it here, ordered by ``key`` last. Copies are
    neighbours in it, so one shuffle and one sort do for both steps. ``key`` is not null then, and
    no partition of the window may hold a large share of the rows."""
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    if window is None:
        return df.dropDuplicates([key])
    previous = F.col("__previous")
    return df.withColumn("__previous", F.lag(key).over(window)).filter(previous.isNull() | ~previous.eqNullSafe(F.col(key))).drop("__previous")


def by_group_size(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in ordinary groups of ``keys``, and the rows in very large ones.

    An ordinary group can be dealt out whole, so that one shuffle does for dropping its copies and for
    summing it up. Very large groups would fill their tasks: their rows are dealt out by id first.
    Groups are told apart by a hash, so a small group may at times count as large, which changes no result."""
    group = F.xxhash64(*keys)
    sizes = df.groupBy(group.alias("__group")).agg(F.count(F.lit(1)).alias("__rows"))
    total = sizes.select(F.sum("__rows")).scalar()
    # Each has more than LARGE_SHARE of all rows, so there are at most 1 / LARGE_SHARE of them at any size.
    large = F.broadcast(sizes.filter((F.col("__rows") > LARGE_ROWS) & (F.col("__rows") > total * F.lit(LARGE_SHARE))).select("__group"))
    told = df.withColumn("__group", group)
    return told.join(large, "__group", "left_anti").drop("__group"), told.join(large, "__group", "left_semi").drop("__group")


def executions(trace: DataFrame, columns: list[str] | None = None, window: WindowSpec | None = None) -> DataFrame:
    """Distinct traced executions (one row per trace_id)."""
    return distinct_by(trace, "trace_id", columns, window)


def accesses(access: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct table accesses (one row per access_id)."""
    return distinct_by(access, "access_id", columns)


def files(inventory: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct listed files (one row per file_path)."""
    return distinct_by(inventory, "file_path", columns)
