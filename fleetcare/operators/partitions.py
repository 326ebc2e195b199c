"""How many partitions a table should be written or sorted in."""

from __future__ import annotations

from pyspark.sql import DataFrame

TARGET_BYTES = 256 << 20
UNKNOWN = 1 << 62  # rows that come from no file or table are estimated as larger than this


def partitions_for(df: DataFrame, target_bytes: int = TARGET_BYTES) -> int:
    """Enough partitions for about ``target_bytes`` each of the files and tables that ``df`` reads,
    and no fewer than the session's number of shuffle partitions."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    size = sum(s for s in sizes if s < UNKNOWN)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // target_bytes))
