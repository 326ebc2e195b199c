"""Running sums and maxima over long ordered sequences without one task per sequence.

A plain window partitioned by a server or a login puts that whole sequence in one task. Here
each sequence is cut into time buckets: the window runs inside (sequence, bucket), and the
total of all earlier buckets comes from a small per-bucket table whose own window only spans
the buckets of one sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_running(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    value: str,
    out: str,
    how: str = "sum",
    frame: str = "range",
    exclude_current: bool = False,
) -> DataFrame:
    """Add ``out`` = running ``how`` ('sum' or 'max') of ``value`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the hour of the ordering
    timestamp). ``frame='range'`` treats rows equal in ``order`` as peers; ``'rows'`` counts
    each row in turn. ``exclude_current`` gives the running value of the earlier rows only.
    """
    agg = F.sum if how == "sum" else F.max
    b = "__bucket"
    df = df.withColumn(b, bucket)
    per_bucket = df.groupBy(*keys, b).agg(agg(value).alias("__bval"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__before", agg("__bval").over(wb)).drop("__bval")

    w = Window.partitionBy(*keys, b).orderBy(*order)
    if frame == "range":
        if exclude_current:
            raise ValueError("exclude_current needs frame='rows'")
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, -1 if exclude_current else Window.currentRow)
    # The hash join keeps the order of the rows, so a later window in the same order needs no new sort.
    # Its table is one short row per bucket.
    joined = df.withColumn("__inside", agg(value).over(w)).join(per_bucket.hint("shuffle_hash"), on=[*keys, b], how="left")
    if how == "sum":
        total = F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__inside"), F.lit(0))
    else:
        total = F.greatest(F.col("__before"), F.col("__inside"))
    return joined.withColumn(out, total).drop(b, "__before", "__inside")
