"""The streaming jobs. ``run_*`` functions start a query, drain what is available
(``availableNow``) and return; running them again with the same checkpoint resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.names import lower
from fleetcare.plans.access import KINDS, LAST
from fleetcare.plans.workload import SUMMARY_KEYS, summary_from_sums
from fleetcare.session import run_dir
from fleetcare.sources import fs
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TABLE_ACCESS, TRACE_LOG


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A table as a stream: the part files of the folder ``<folder>/<name>.parquet``, or the files
    in ``folder`` whose names begin with ``name``."""
    reader, table = spark.readStream.schema(schema), f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


CHANGE = "change_number"


def add_changes(store: TableStore, table: str, batch: DataFrame) -> None:
    """Store the groups that a batch changed beside the earlier ones, under the next change number. What
    is stored already is neither read nor written, so a batch costs what it changed, not what the
    table holds. A replayed batch adds the same groups again, which reads the same."""
    number = store.properties(table).get("changes", 0) + 1
    store.append(table, batch.withColumn(CHANGE, F.lit(number).cast("long")), {"changes": number})


def newest_groups(store: TableStore, table: str, keys: list[str]) -> DataFrame:
    """Each group of a table kept by ``add_changes`` as its newest change left it."""
    stored = store.read(table)
    values = [c for c in stored.columns if c not in (*keys, CHANGE)]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), CHANGE).alias("newest")).select(*keys, "newest.*")


def settle_changes(store: TableStore, table: str, keys: list[str]) -> None:
    """Rewrite such a table with its newest groups alone. Run it now and then between runs of the
    stream, so that reading does not slow down with the number of batches."""
    number = store.properties(table).get("changes", 0)
    store.replace(table, newest_groups(store, table, keys).withColumn(CHANGE, F.lit(number).cast("long")))


# ---------------------------------------------------------------- trace ingest

def run_trace_ingest(spark: SparkSession, source: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Keep one row per trace_id in a Parquet sink. Deduplication state lives in the
    checkpoint, and the file sink commits each batch exactly once, so a restart neither loses
    nor doubles rows."""
    q = (
        source.dropDuplicates(["trace_id"]).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", sink)
        .outputMode("append").trigger(availableNow=True).start()
    )
    _drain(q)
    return spark.read.schema(TRACE_LOG).parquet(sink)


def trace_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "trace_ingest")
    src = stream_table(spark, tables_dir, "trace_log", TRACE_LOG)
    return run_trace_ingest(spark, src, f"{root}/checkpoint", f"{root}/sink")


# ---------------------------------------------------------------- hourly counts

HOURLY_KEYS = ["database_name", "window_start"]


def run_trace_hourly(spark: SparkSession, source: DataFrame, checkpoint: str, store: TableStore, late: str = "14 days") -> DataFrame:
    """Per-database hourly executions, CPU and longest call, updated as batches arrive.

    The event time is start_time; rows up to ``late`` behind the newest start seen still
    count in their own hour. Copies are dropped with a watermarked deduplication (a copy has
    the same trace_id and start_time), and each batch's updated windows are added to the
    result table, whose newest row per key counts."""
    ev = source.withColumn("__ev", F.col("start_time").cast("timestamp")).withWatermark("__ev", late)
    agg = (
        ev.dropDuplicates(["trace_id", "__ev"])
        .groupBy("database_name", F.window("__ev", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("executions"), F.sum("cpu_ms").alias("cpu_ms"), F.max("duration_us").alias("max_duration_us"))
        .select("database_name", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "executions", "cpu_ms", "max_duration_us")
    )

    def upsert(batch: DataFrame, _epoch: int) -> None:
        add_changes(store, "trace_hourly", batch)

    q = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _drain(q)
    return newest_groups(store, "trace_hourly", HOURLY_KEYS)


def trace_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "trace_hourly")
    src = stream_table(spark, tables_dir, "trace_log", TRACE_LOG)
    return run_trace_hourly(spark, src, f"{root}/checkpoint", TableStore(spark, f"{root}/tables"))


# ---------------------------------------------------------------- access counters

ACCESS_KEYS = ["database_name", "schema_name", "table_name"]


def run_access_usage(spark: SparkSession, source: DataFrame, checkpoint: str, store: TableStore) -> DataFrame:
    """Per-table access counters and latest access times, kept current per batch. Access ids
    are deduplicated in the state store, so a replayed or repeated row counts once."""
    a = source.dropDuplicates(["access_id"]).select(
        lower("database_name").alias("database_name"), lower("schema_name").alias("schema_name"),
        lower("table_name").alias("table_name"), lower("access_kind").alias("kind"), "accessed_at",
    )
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(n) for k, n in KINDS.items()]
    lasts = [F.max(F.when(F.col("kind") == k, F.col("accessed_at"))).alias(n) for k, n in LAST.items()]
    agg = a.groupBy(*ACCESS_KEYS).agg(*counts, F.count(F.lit(1)).alias("total"), *lasts)

    def upsert(batch: DataFrame, _epoch: int) -> None:
        add_changes(store, "access_usage", batch)

    q = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _drain(q)
    return newest_groups(store, "access_usage", ACCESS_KEYS)


def access_usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "access_usage_stream")
    src = stream_table(spark, tables_dir, "table_access", TABLE_ACCESS)
    return run_access_usage(spark, src, f"{root}/checkpoint", TableStore(spark, f"{root}/tables"))


# ---------------------------------------------------------------- execution summary

def run_summary_upsert(spark: SparkSession, source: DataFrame, checkpoint: str, store: TableStore) -> DataFrame:
    """The daily execution summary, kept current from the trace stream. The stream keeps
    additive sums per group (so late rows update their own day's group) and each batch's
    updated groups are added to the stored sums; means are derived on read."""
    ex = source.dropDuplicates(["trace_id"]).withColumn("log_date", F.to_date("start_time"))
    agg = ex.groupBy(*SUMMARY_KEYS).agg(
        F.sum("duration_us").alias("s_duration"), F.count("duration_us").alias("n_duration"),
        F.sum("reads").alias("s_reads"), F.count("reads").alias("n_reads"),
        F.sum("writes").alias("s_writes"), F.count("writes").alias("n_writes"),
        F.sum("cpu_ms").alias("s_cpu"), F.count("cpu_ms").alias("n_cpu"),
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("exec_count"),
    )

    def upsert(batch: DataFrame, _epoch: int) -> None:
        add_changes(store, "execution_summary_sums", batch)

    q = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _drain(q)
    return summary_from_sums(newest_groups(store, "execution_summary_sums", SUMMARY_KEYS))


def execution_summary_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "summary_stream")
    src = stream_table(spark, tables_dir, "trace_log", TRACE_LOG)
    return run_summary_upsert(spark, src, f"{root}/checkpoint", TableStore(spark, f"{root}/tables"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

TRACE_INGEST_SQL = "SELECT DISTINCT ON (trace_id) * FROM trace_log"

TRACE_HOURLY_SQL = """
SELECT database_name, date_trunc('hour', start_time) AS window_start, count(*) AS executions,
       CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms, max(duration_us) AS max_duration_us
FROM (SELECT DISTINCT ON (trace_id) * FROM trace_log) GROUP BY ALL
"""

ACCESS_USAGE_STREAM_SQL = """
WITH a AS (SELECT lower(database_name) AS database_name, lower(schema_name) AS schema_name, lower(table_name) AS table_name,
                  lower(access_kind) AS kind, accessed_at FROM (SELECT DISTINCT ON (access_id) * FROM table_access))
SELECT database_name, schema_name, table_name,
       count(*) FILTER (WHERE kind = 'seek') AS seeks, count(*) FILTER (WHERE kind = 'scan') AS scans,
       count(*) FILTER (WHERE kind = 'lookup') AS lookups, count(*) FILTER (WHERE kind = 'update') AS updates,
       count(*) AS total,
       max(accessed_at) FILTER (WHERE kind = 'seek') AS last_seek, max(accessed_at) FILTER (WHERE kind = 'scan') AS last_scan,
       max(accessed_at) FILTER (WHERE kind = 'lookup') AS last_lookup, max(accessed_at) FILTER (WHERE kind = 'update') AS last_update
FROM a GROUP BY ALL
"""
