"""Copying tables to and from a database over JDBC, partitioned so that many executors read
at once. The caller passes the connection options (URL, user, password or integrated login
settings); nothing is stored here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    timeout_s: int = 3600,
    **options: str,
) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` the read is split into
    ``num_partitions`` range queries run in parallel."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("queryTimeout", str(timeout_s))
    if partition_column:
        if lower_bound is None or upper_bound is None:
            b = (
                spark.read.format("jdbc").option("url", url)
                .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                .options(**options).load().collect()[0]
            )
            lower_bound, upper_bound = b["LO"] if "LO" in b else b[0], b["HI"] if "HI" in b else b[1]
        r = (
            r.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions))
        )
    return r.options(**options).load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000, timeout_s: int = 3600, **options: str) -> None:
    """Write ``df`` to ``table``; each partition writes over its own connection."""
    (
        df.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).option("queryTimeout", str(timeout_s))
        .options(**options).mode(mode).save()
    )


def jdbc_copy(source: DataFrame, url: str, table: str, **options: str) -> int:
    """Copy rows into a JDBC table and return how many were sent."""
    n = source.count()
    jdbc_write(source, url, table, **options)
    return n
