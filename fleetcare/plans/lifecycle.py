"""Upkeep jobs that change tables: log purges that keep id counters, truncate-and-reseed,
retention archiving and key-ordered (clustered) layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.names import lower
from fleetcare.functions.timeparts import month_start, ts
from fleetcare.operators.identity import high_waters
from fleetcare.operators.partitions import partitions_for
from fleetcare.plans.catalog import listed_without_identity, purge_targets_from
from fleetcare.sources.snapshot import each_table
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TOOLS_DATABASE, read_table

PURGE_SCHEMA = "schema_name string, table_name string, identity_column string, rows_removed bigint, high_water bigint, next_id bigint"


@dataclass
class PurgeResult:
    report: DataFrame
    skipped: DataFrame


def log_purge(store: TableStore, catalog: DataFrame, allowlist: DataFrame, database: str = TOOLS_DATABASE) -> PurgeResult:
    """Empty every allow-listed table of ``database`` that has an identity column, keeping
    its id counter.

    All high-water marks are measured (one union job) and every target's counter is stored
    before any table is emptied, so a run stopped between tables can simply be run again.
    The stored counter is never lowered. Listed tables without an identity column are
    returned in ``skipped`` and left alone."""
    spark = store.spark
    cat = catalog.filter(F.col("database_name") == database)
    targets = [t for t in purge_targets_from(cat, allowlist).collect() if store.exists(t["table_name"])]
    skipped = listed_without_identity(cat, allowlist)
    hw = {
        r["table_name"]: (int(r["row_count"]), int(r["high_water"]))
        for r in high_waters(spark, [(t["table_name"], t["identity_column"], store.read(t["table_name"])) for t in targets]).collect()
    } if targets else {}
    rows = []
    for t in targets:
        name = t["table_name"]
        count, high = hw[name]
        stored = store.properties(name).get("next_id")
        next_id = max(high + 1, int(stored) if stored is not None else 0)
        store.set_properties(name, next_id=next_id, identity_column=t["identity_column"])
        rows.append((t["schema_name"], name, t["identity_column"], count, high, next_id))
    for t in targets:
        store.truncate(t["table_name"])
    return PurgeResult(spark.createDataFrame(rows, PURGE_SCHEMA), skipped)


RESEED_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, next_id bigint"


def truncate_reseed(store: TableStore, table: str, next_id: int) -> DataFrame:
    """Remove all rows of ``table`` keeping its schema, and set its counter to the larger of
    ``next_id`` and the counter it held. The counter is stored before the rows go."""
    spark = store.spark
    before = store.read(table).count()
    stored = store.properties(table).get("next_id")
    nid = max(int(next_id), int(stored) if stored is not None else 0)
    store.set_properties(table, next_id=nid)
    store.truncate(table)
    after = store.read(table).count()
    return spark.createDataFrame([(table, before, after, nid)], RESEED_SCHEMA)


ARCHIVE_SCHEMA = "table_name string, rules array<bigint>, rows_before bigint, rows_kept bigint, rows_archived bigint"


def _older(rules: list[list[str]]) -> Column:
    """Rows that some (column, cutoff) rule archives; a NULL date never does."""
    old = F.lit(False)
    for column, cutoff in rules:
        old = old | F.coalesce(F.col(column) < ts(cutoff), F.lit(False))
    return old


def _drop_archived(store: TableStore, archive: TableStore, table: str) -> int:
    """Take the rows of the last published archive out of the table, unless that has been done.

    The archive names the batches it was taken from and its rules. A table that still has these
    batches lost its run after the archive was published; exactly those rows go, and rows that came
    later stay. Returns how many went."""
    last, st = archive.properties(table), store.state(table)
    source = last.get("source_batches") or []
    if not source or not set(source) <= set(st.batches):
        return 0
    kept = store.read_batches(table, st.schema, source).filter(~_older(last["rules"]))
    later = [b for b in st.batches if b not in source]
    store.replace(table, kept.unionByName(store.read_batches(table, st.schema, later)) if later else kept)
    return int(last["rows"])


def retention_archive(store: TableStore, checked_rules: DataFrame, archive_root: str, database: str = TOOLS_DATABASE) -> DataFrame:
    """Move rows older than their rule's cutoff out of ``database``'s tables into an archive.

    ``checked_rules`` is the output of the retention rule check; rules with status 'apply'
    are used. A row is archived when some applying rule of its table has its column strictly
    before the cutoff (NULL never archives). The archive is a store of its own at ``archive_root``
    whose batches are split by month. A batch is published together with its rules and the batches
    it was taken from; only then are its rows taken out of the table. A run that stopped in between is
    finished by the next one, whatever cutoffs that one has, so that each row is in one place."""
    spark, archive = store.spark, TableStore(store.spark, archive_root, store.compression)
    rules = (
        checked_rules.filter((lower("database_name") == database.lower()) & (F.col("status") == "apply"))
        .select("rule_id", "table_name", "filter_column", F.col("cutoff").cast("string").alias("cutoff"))
        .orderBy("rule_id")
        .collect()
    )
    by_table: dict[str, list] = {}
    names = {n.lower(): n for n in store.tables()}
    for r in rules:
        t = names.get(r["table_name"].lower())
        if t is not None:
            by_table.setdefault(t, []).append(r)
    out = []
    for t, rs in sorted(by_table.items()):
        archived = _drop_archived(store, archive, t)
        df, batches = store.read(t), store.state(t).batches
        columns = {c.lower(): c for c in df.columns}
        now = [[columns[r["filter_column"].lower()], r["cutoff"]] for r in rs]
        month = F.coalesce(*[F.when(F.col(c) < ts(cutoff), month_start(c)) for c, cutoff in now])
        old = df.filter(_older(now))
        found = old.count()
        if found:
            archive.append(t, old, {"source_batches": batches, "rules": now, "rows": found}, ("archive_month", month))
            archived += _drop_archived(store, archive, t)
        kept = store.read(t).count()
        out.append((t, sorted(int(r["rule_id"]) for r in rs), kept + archived, kept, archived))
    return spark.createDataFrame(out, ARCHIVE_SCHEMA)


LAYOUT_SCHEMA = "file_index int, row_count bigint, first_start_time timestamp_ntz, last_start_time timestamp_ntz"


def clustered_write(df: DataFrame, path: str, keys: list[str], partitions: int | None = None) -> None:
    """Store rows in ascending key order: range partitioning gives each output file a disjoint
    key range and sorting within partitions orders the rows inside each file (the Parquet
    min/max statistics then skip files on key predicates, like a clustered index)."""
    n = partitions or partitions_for(df)
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def file_layout(spark: SparkSession, path: str, time_key: str = "start_time", tie_key: str = "trace_id") -> DataFrame:
    """One row per data file of a clustered table, numbered in key order."""
    back = spark.read.parquet(path).select(time_key, tie_key, F.col("_metadata.file_path").alias("f"))
    per = back.groupBy("f").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.struct(time_key, tie_key)).alias("first"),
        F.min(time_key).alias("first_start_time"),
        F.max(time_key).alias("last_start_time"),
    ).collect()
    per.sort(key=lambda r: (r["first"][0], r["first"][1]))
    rows = [(i, int(r["row_count"]), r["first_start_time"], r["last_start_time"]) for i, r in enumerate(per)]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def clustered_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trace in (start_time, trace_id) order to a new folder and describe its files."""
    from fleetcare.session import run_dir

    path = f"{run_dir(spark, 'clustered_trace')}/trace_log"
    clustered_write(read_table(spark, tables_dir, "trace_log"), path, ["start_time", "trace_id"])
    return file_layout(spark, path)


AUDIT_TABLE = "compaction_audit"
AUDIT_SCHEMA = (
    "id int, database_name string, table_name string, layout_name string, schema_name string, "
    "run_at timestamp_ntz, status string, error_message string"
)


def compact_with_audit(store: TableStore, plan: list[dict], run_at, database: str, schema: str = "dbo", order_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Rewrite each planned table of ``store`` into ``target_files`` files (in key order when
    ``order_by`` names keys for it) as a new generation, a few tables at a time, and append one audit row per table
    with status 'ok' or 'failed' and the error. A failure is recorded and the other tables
    still run. Audit ids continue the audit table's counter."""
    import datetime as dt

    spark = store.spark

    def rewrite(p: dict) -> tuple:
        name, target = p["table_name"], max(1, int(p.get("target_files") or 1))
        try:
            df = store.read(name)
            keys = (order_by or {}).get(name)
            out = df.repartitionByRange(target, *keys).sortWithinPartitions(*keys) if keys else df.repartition(target)
            store.replace(name, out)
            return (database, name, "files", schema, "ok", None)
        except Exception as e:  # recorded in the audit; the remaining tables still run
            return (database, name, "files", schema, "failed", f"{type(e).__name__}: {e}")

    # Tables are rewritten as concurrent jobs; audit rows keep the plan's order.
    rows = each_table(rewrite, list(plan))
    start = int(store.properties(AUDIT_TABLE).get("next_id", 1)) if store.exists(AUDIT_TABLE) else 1
    at = run_at if isinstance(run_at, dt.datetime) else dt.datetime.fromisoformat(str(run_at))
    audit = spark.createDataFrame(
        [(start + i, d, t, lay, s, at, st, err) for i, (d, t, lay, s, st, err) in enumerate(rows)], AUDIT_SCHEMA
    )
    if store.exists(AUDIT_TABLE):
        store.append(AUDIT_TABLE, audit, properties={"next_id": start + len(rows)})
    else:
        store.replace(AUDIT_TABLE, audit, properties={"next_id": start + len(rows)})
    return store.read(AUDIT_TABLE)


def store_inventory(store: TableStore, database: str, schema: str, names: list[str] | None = None, listed_at=None) -> DataFrame:
    """The file inventory (same columns as the monitored ``file_inventory`` table) of the
    store's tables, from their real files."""
    import datetime as dt

    at = listed_at or dt.datetime.now().replace(tzinfo=None, microsecond=0)
    parts = [
        store.file_listing(n).select(
            "file_path", F.lit(database).alias("database_name"), F.lit(schema).alias("schema_name"), F.lit(n).alias("table_name"),
            "size_bytes", "row_count", "modified_at", F.lit(at).cast("timestamp_ntz").alias("listed_at"),
        )
        for n in (names if names is not None else store.tables())
        if n != AUDIT_TABLE
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compaction_run_of(store: TableStore, database: str, schema: str, run_at, order_by: dict[str, list[str]] | None = None, names: list[str] | None = None) -> DataFrame:
    """List the store's tables' real files, plan compaction from that listing (the same rules
    as the compaction plan report), rewrite every flagged table into its target file count and
    record one audit row per table. Only the plan (one row per flagged table) reaches the
    driver. Returns the audit table."""
    from fleetcare.plans.storage import compaction_plan_from

    inventory = store_inventory(store, database, schema, names)
    plan = [r.asDict() for r in compaction_plan_from(inventory).select("table_name", "target_files").collect()]
    plan.sort(key=lambda r: r["table_name"])
    return compact_with_audit(store, plan, run_at, database, schema, order_by)
