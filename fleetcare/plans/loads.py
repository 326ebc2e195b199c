"""Loading the raw trace into the execution log: shape checks with quarantine, incremental
loads behind a load mark, full reloads that resume safely, and upserts of stored summaries
and the database registry.

The execution log is a table of a ``TableStore``. Its id counter and load mark are table
properties published in the same commit as the appended rows, so the log, the counter and
the mark can never disagree, and a stopped load is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.timeparts import ts
from fleetcare.operators.constraints import conform
from fleetcare.operators.dedup import executions
from fleetcare.operators.identity import assign_identity
from fleetcare.operators.partitions import partitions_for
from fleetcare.operators.running import bucketed_running
from fleetcare.plans.fleet import missing_databases
from fleetcare.plans.workload import execution_summary_from
from fleetcare.session import run_dir, shared_dir
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TRACE_LOG, read_table

# Declared shape of the execution log: required id and 128-character text columns.
TRACE_REQUIRED = ["trace_id"]
TRACE_LIMITS = {c: 128 for c in ("application", "database_name", "host_name", "login_name", "os_user", "object_name", "server_name")}

LOG_TABLE = "execution_details"
QUARANTINE_TABLE = "trace_quarantine"
MARK_TABLE = "ingest_mark"


def trace_conform_from(trace: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``reasons`` array)."""
    return conform(trace, TRACE_REQUIRED, TRACE_LIMITS)


def trace_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected trace rows with their reasons, written to a quarantine table and read back."""
    _, rejected = trace_conform_from(read_table(spark, tables_dir, "trace_log"))
    store = TableStore(spark, run_dir(spark, "trace_conform"))
    store.replace(QUARANTINE_TABLE, rejected)
    return store.read(QUARANTINE_TABLE).select("trace_id", "reasons")


def execution_log_rows(valid: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Map trace rows (with an ``id``) to the execution log's columns."""
    at = F.lit(run_time).cast("timestamp_ntz")
    return valid.select(
        F.col("id").cast("long").alias("id"), "trace_id", "statement_text", "application", "database_id", "database_name",
        "start_time", "end_time",
        F.round(F.col("duration_us").cast("decimal(38,0)") / F.lit(1000), 2).cast("decimal(18,2)").alias("duration"),
        F.col("reads").alias("read_count"), F.col("writes").alias("write_count"),
        F.col("cpu_ms").cast("decimal(18,2)").alias("cpu"),
        "host_name", "login_name", "os_user", "object_name", "row_count", "server_name",
        F.lit(1).cast("int").alias("exec_count"), at.alias("inserted_at"), F.to_date(at).alias("log_date"),
    )


def _quarantine(store: TableStore, rejected: DataFrame) -> None:
    """Store those rejected rows that the quarantine doesn't hold yet, whichever load met them."""
    key = F.xxhash64(*[c for c in rejected.columns if c != "reasons"])
    rows = rejected.withColumn("row_key", key)
    if store.exists(QUARANTINE_TABLE):
        rows = rows.join(store.read(QUARANTINE_TABLE).select("row_key"), "row_key", "left_anti").select(*rows.columns)
        if rows.isEmpty():
            return
    store.append(QUARANTINE_TABLE, rows)


def incremental_load(store: TableStore, raw: DataFrame, mark: dt.datetime | None, counter: int = 0, run_time: dt.datetime | None = None) -> DataFrame:
    """Append executions started strictly after the load mark to the execution log.

    The mark and counter stored with the log take precedence over the arguments once the log
    exists. Rows failing the declared shape go to quarantine. Ids continue the counter in
    order of (start_time, trace_id). The new mark (largest loaded start_time) and counter are
    published together with the appended rows; with nothing to load the mark stays."""
    spark = store.spark
    run_time = run_time or dt.datetime.now().replace(tzinfo=None)
    props = store.properties(LOG_TABLE)
    if props:
        mark = dt.datetime.fromisoformat(props["last_start_time"]) if props.get("last_start_time") else None
        counter = int(props.get("next_id", 1)) - 1
    cand = raw if mark is None else raw.filter(F.col("start_time") > F.lit(mark).cast("timestamp_ntz"))
    valid, rejected = trace_conform_from(cand)
    _quarantine(store, rejected)
    new = assign_identity(executions(valid), "id", ["start_time", "trace_id"], start=counter)
    rows = execution_log_rows(new, run_time)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max("start_time").alias("m")).collect()[0]
    if stats["n"] == 0:
        if not store.exists(LOG_TABLE):
            store.replace(LOG_TABLE, rows, properties={"next_id": counter + 1, "last_start_time": mark.isoformat() if mark else None})
        return store.read(LOG_TABLE)
    new_props = {"next_id": counter + int(stats["n"]) + 1, "last_start_time": stats["m"].isoformat()}
    store.append(LOG_TABLE, rows, properties=new_props)
    store.replace(MARK_TABLE, spark.createDataFrame([(stats["m"],)], "last_start_time timestamp_ntz"))
    return store.read(LOG_TABLE)


LOAD_MARK = dt.datetime(2026, 6, 1)


def trace_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the executions after 2026-06-01 into a new execution log (counter 0)."""
    raw = spark.read.schema(TRACE_LOG).parquet(f"{tables_dir.rstrip('/')}/trace_log.parquet")
    store = TableStore(spark, run_dir(spark, "execution_log"))
    return incremental_load(store, raw, LOAD_MARK, 0)


def quarantine_load(store: TableStore, raw: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Load every valid execution of a raw trace file that the log does not hold yet, with
    ids continuing the log's counter; quarantine the rest. Rerunning, or resuming after a
    stop, adds nothing twice and leaves no id gap, because rows and counter commit together
    and executions already in the log are skipped."""
    run_time = run_time or dt.datetime.now().replace(tzinfo=None)
    valid, rejected = trace_conform_from(raw)
    counter = int(store.properties(LOG_TABLE).get("next_id", 1)) - 1
    ex = executions(valid)
    if store.exists(LOG_TABLE):
        ex = ex.join(store.read(LOG_TABLE).select("trace_id"), "trace_id", "left_anti")
    _quarantine(store, rejected)
    rows = execution_log_rows(assign_identity(ex, "id", ["start_time", "trace_id"], start=counter), run_time)
    n = rows.count()
    if n or not store.exists(LOG_TABLE):
        store.append(LOG_TABLE, rows, properties={"next_id": counter + n + 1})
    return store.read(LOG_TABLE)


def trace_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.schema(TRACE_LOG).parquet(f"{tables_dir.rstrip('/')}/trace_log.parquet")
    store = TableStore(spark, run_dir(spark, "execution_log_full"))
    return quarantine_load(store, raw)


LOGGED_TABLE, REPAIRS_TABLE = "logged_executions", "log_repairs"
LAST_PURGE = "2026-01-01 00:00:00"
MEASURES = ["database_name", "object_name", "start_time", "cpu_ms", "reads", "writes"]


def backfill_log(store: TableStore, raw: DataFrame, since: str = LAST_PURGE, run_time: dt.datetime | None = None) -> DataFrame:
    """Make the stored execution log hold each execution captured since ``since`` exactly once, as
    the raw trace has it now. Returns the log with the ``action`` of this run for each row.

    The row first logged for an execution stays under its id and is corrected where it differs;
    further rows of the same execution go. Executions that the log lacks are added with ids after
    the largest one. Rows of other executions stay as they are. The log, its id counter and the list
    of this run's changes are published in one step, so a stopped run is simply run again, and a
    second run changes nothing."""
    shared_dir(store.spark)
    run_time = run_time or dt.datetime.now().replace(tzinfo=None)
    valid, _ = trace_conform_from(raw.filter(F.col("captured_at") >= ts(since)))
    due = executions(valid, ["trace_id", *MEASURES]).select("trace_id", F.struct(*MEASURES).alias("now"))
    log = store.read(LOGGED_TABLE)
    columns = log.columns
    high = log.agg(F.max("log_id")).first()[0] or 0

    first = log.groupBy("trace_id").agg(F.min("log_id").alias("first_id"))
    rows = log.join(first, "trace_id").select("trace_id", F.struct("log_id", "inserted_at", *MEASURES).alias("row"), (F.col("log_id") == F.col("first_id")).alias("is_first"))
    both = rows.join(due, "trace_id", "full").checkpoint()
    stored = F.struct(*[F.col(f"row.{c}").alias(c) for c in MEASURES])
    action = (
        F.when(F.col("now").isNull(), "kept").when(~F.col("is_first"), "removed")
        .when(stored.eqNullSafe(F.col("now")), "kept").otherwise("corrected")
    )
    value = F.when(F.col("now").isNull(), stored).otherwise(F.col("now"))
    known = both.filter(F.col("row").isNotNull()).select("row.log_id", "trace_id", "row.inserted_at", action.alias("action"), value.alias("value"))
    missing = both.filter(F.col("row").isNull()).select("trace_id", F.col("now").alias("value"))
    added = assign_identity(missing, "log_id", ["value.start_time", "trace_id"], high, partitions_for(raw)).select(
        "log_id", "trace_id", F.lit(run_time).cast("timestamp_ntz").alias("inserted_at"), F.lit("added").alias("action"), "value"
    )
    repaired = known.unionByName(added).select("log_id", "trace_id", "inserted_at", "action", "value.*")
    after = repaired.filter("action <> 'removed'")
    store.publish_together({
        LOGGED_TABLE: store.prepare(LOGGED_TABLE, after.select(*columns), {"next_id": high + added.count() + 1}),
        REPAIRS_TABLE: store.prepare(REPAIRS_TABLE, repaired.filter("action <> 'kept'").select("log_id", "trace_id", "action")),
    })
    changes = store.read(REPAIRS_TABLE).filter("action <> 'removed'").select("log_id", "action")
    return store.read(LOGGED_TABLE).join(changes, "log_id", "left").select(*columns, F.coalesce("action", F.lit("kept")).alias("action"))


SUMMARY_TABLE = "execution_summary"


def summary_upsert(store: TableStore, trace: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rebuild the stored execution summary for the days first_day..last_day from all trace
    rows of those days; groups of those days that no longer occur disappear and other days
    stay as they were. Rerunning gives the same table."""
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    d = F.to_date("start_time")
    fresh = execution_summary_from(trace.filter((d >= lo) & (d <= hi)))
    if store.exists(SUMMARY_TABLE):
        old = store.read(SUMMARY_TABLE)
        kept = old.filter(~((F.col("log_date") >= lo) & (F.col("log_date") <= hi)))
        fresh = kept.unionByName(fresh.select(*old.columns))
    store.replace(SUMMARY_TABLE, fresh)
    return store.read(SUMMARY_TABLE)


REGISTRY_TABLE = "db_registry"


def registry_upsert(store: TableStore, trace: DataFrame) -> DataFrame:
    """Register every trace database the registry lacks (ignoring case and trailing spaces),
    once per folded name, spelled as first observed in binary order; existing entries stay.
    Returns the registry with ``added`` marking the entries this run added."""
    reg = store.read(REGISTRY_TABLE)
    new = missing_databases(trace, reg)
    store.replace(REGISTRY_TABLE, reg.select("database_name").unionByName(new))
    before = reg.select("database_name", F.lit(True).alias("known")).distinct()
    return store.read(REGISTRY_TABLE).join(before, "database_name", "left").select("database_name", F.col("known").isNull().alias("added"))


def identity_gaps_from(log: DataFrame, id_column: str = "log_id", bucket_ids: int = 1 << 20) -> DataFrame:
    """Ranges of ids, from 1 up to the largest, that no row has, with the insert times on both
    sides. The id before each row comes from a running maximum over buckets of ids, so no task
    sorts the whole log."""
    ids = log.filter(F.col(id_column) >= 1).select(F.col(id_column).alias("id"), F.struct(F.col(id_column).alias("id"), "inserted_at").alias("at"))
    bucket = F.floor(F.col("id") / bucket_ids)
    after = bucketed_running(ids, [], bucket, [F.col("id")], "at", "before", how="max", frame="rows", exclude_current=True)
    first = F.coalesce(F.col("before.id"), F.lit(0)) + 1
    return after.filter(F.col("id") > first).select(
        first.cast("long").alias("first_id"), (F.col("id") - 1).cast("long").alias("last_id"), (F.col("id") - first).cast("long").alias("missing"),
        F.col("before.inserted_at").alias("inserted_before"), F.col("at.inserted_at").alias("inserted_after"),
    )


def identity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from the stored execution log."""
    return identity_gaps_from(read_table(spark, tables_dir, "logged_executions"))


IDENTITY_GAPS_SQL = """
SELECT coalesce(p, 0) + 1 AS first_id, log_id - 1 AS last_id, log_id - 1 - coalesce(p, 0) AS missing, before AS inserted_before, inserted_at AS inserted_after
FROM (SELECT log_id, inserted_at, lag(log_id) OVER w AS p, lag(inserted_at) OVER w AS before
      FROM logged_executions WHERE log_id >= 1 WINDOW w AS (ORDER BY log_id))
WHERE log_id > coalesce(p, 0) + 1
"""
