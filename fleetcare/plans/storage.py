"""Storage reports from the data file listing: space per table and database, database
assessment, small-file fragmentation, compaction planning, size distributions, growth and
tables that hold data nobody reads.

Every report keeps one row per file_path first (the listing repeats some files), then
aggregates with map-side combine on table or database keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.names import lower
from fleetcare.functions.timeparts import month_start, ts
from fleetcare.operators.binpack import pack_group
from fleetcare.operators.dedup import files
from fleetcare.operators.identity import assign_identity, high_waters
from fleetcare.plans.access import kind_counters, normalised_accesses
from fleetcare.session import ensure_importable, run_dir
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import read_table

MB = 1_048_576
BLOCK = 134_217_728  # 128 MB: the allocation unit for reserved space and the compaction target
SMALL = 67_108_864  # 64 MB: files under half the target count as small
PAGE = 8192
SPACE_AS_OF = "2026-07-01 01:00:00"
TABLE_KEYS = ["database_name", "schema_name", "table_name"]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_inventory")


def to_mb(c: Column, precision: int = 18) -> Column:
    """Bytes to MB, rounded half up to 2 decimals."""
    return F.round(c.cast("decimal(38,0)") / F.lit(MB), 2).cast(f"decimal({precision},2)")


def reserved_bytes(size: Column) -> Column:
    """A file's size rounded up to whole blocks (0 for an empty file)."""
    return F.ceil(size / F.lit(BLOCK)).cast("long") * F.lit(BLOCK)


def keep_history(df: DataFrame, location: str, date: str = "record_date") -> DataFrame:
    """Add report rows to the history at ``location`` and return those of the dates reported. Rows
    that the history held for these dates, from an earlier run, are replaced; the files of other
    dates are neither read nor written."""
    store = TableStore(df.sparkSession, location)
    before = set(store.state("history").batches) if store.exists("history") else set()
    after = store.replace_days("history", df, date)
    return store.read_batches("history", after.schema, [b for b in after.batches if b not in before])


# ---------------------------------------------------------------- space

def table_space_from(inventory: DataFrame, as_of: str = SPACE_AS_OF) -> DataFrame:
    """Rows and reserved, used and unused MB per table."""
    f = files(inventory, [*TABLE_KEYS, "size_bytes", "row_count"])
    per = f.groupBy(*TABLE_KEYS).agg(
        F.sum("row_count").alias("rows"),
        F.sum(reserved_bytes(F.col("size_bytes"))).alias("res"),
        F.sum("size_bytes").alias("used_b"),
        F.count(F.lit(1)).alias("files"),
    )
    return per.select(
        *TABLE_KEYS,
        F.col("rows").cast("decimal(18,0)").alias("row_count"),
        to_mb(F.col("res")).alias("reserved"),
        to_mb(F.col("used_b")).alias("used"),
        to_mb(F.col("res") - F.col("used_b")).alias("unused"),
        "files",
        ts(as_of).alias("recorded_at"),
        F.to_date(ts(as_of)).alias("record_date"),
    )


def table_space_report(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Per-table space, appended to a table space history dated by the report time."""
    report = table_space_from(_files(spark, tables_dir))
    return keep_history(report, history or run_dir(spark, "table_space"))


def database_space_from(inventory: DataFrame, as_of: str = SPACE_AS_OF) -> DataFrame:
    """Reserved, used and unused MB per database (the parent rows of the table space)."""
    f = files(inventory, [*TABLE_KEYS, "size_bytes"])
    per = f.groupBy("database_name").agg(
        F.sum(reserved_bytes(F.col("size_bytes"))).alias("res"),
        F.sum("size_bytes").alias("used_b"),
        F.countDistinct("schema_name", "table_name").alias("tables"),
    )
    null_mb = F.lit(None).cast("decimal(18,2)")
    return per.select(
        "database_name",
        to_mb(F.col("res")).alias("database_size"),
        null_mb.alias("unallocated"),
        to_mb(F.col("res")).alias("reserved"),
        to_mb(F.col("used_b")).alias("data_size"),
        null_mb.alias("index_size"),
        to_mb(F.col("res") - F.col("used_b")).alias("unused"),
        null_mb.alias("log_used"),
        null_mb.alias("log_unused"),
        "tables",
        ts(as_of).alias("recorded_at"),
        F.to_date(ts(as_of)).alias("record_date"),
    )


def database_space_report(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    report = database_space_from(_files(spark, tables_dir))
    return keep_history(report, history or run_dir(spark, "database_space"))


DATABASE_HISTORY, TABLE_HISTORY = "database_space_history", "table_space_history"


def capture_space(store: TableStore, inventory: DataFrame, as_of: str = SPACE_AS_OF) -> DataFrame:
    """Add the space measured at ``as_of`` to the lasting histories of databases and tables, in place
    of what an earlier run of the same date stored. Returns the table history.

    New ids follow the largest id that a history ever held, in order of the names. A table's row
    carries the new id of its database's row. Both histories are written first and published in one
    step, so a stop never leaves a table's row without its parent."""
    databases, tables = store.read(DATABASE_HISTORY), store.read(TABLE_HISTORY)
    given = {r["table_name"]: int(r["high_water"]) for r in high_waters(store.spark, [(DATABASE_HISTORY, "space_id", databases), (TABLE_HISTORY, "table_space_id", tables)]).collect()}
    start = {name: max(high, int(store.properties(name).get("next_id", 1)) - 1) for name, high in given.items()}

    space = database_space_from(inventory, as_of).select("database_name", *[F.col(c).cast("double") for c in ("reserved", "data_size", "unused")], "recorded_at")
    parents = assign_identity(space, "space_id", ["database_name"], start[DATABASE_HISTORY]).persist()
    measured = table_space_from(inventory, as_of).select(*TABLE_KEYS, F.col("row_count").cast("long"), *[F.col(c).cast("double") for c in ("reserved", "used", "unused")], "recorded_at")
    children = assign_identity(measured, "table_space_id", TABLE_KEYS, start[TABLE_HISTORY]).persist()
    try:
        linked = children.join(parents.select("database_name", F.col("space_id").alias("database_space_id")), "database_name")
        store.publish_together({
            DATABASE_HISTORY: store.prepare_days(DATABASE_HISTORY, parents, "recorded_at", {"next_id": start[DATABASE_HISTORY] + parents.count() + 1}),
            TABLE_HISTORY: store.prepare_days(TABLE_HISTORY, linked, "recorded_at", {"next_id": start[TABLE_HISTORY] + children.count() + 1}),
        })
    finally:
        parents.unpersist()
        children.unpersist()
    return store.read(TABLE_HISTORY)


def database_assessment_from(inventory_db: DataFrame, inventory_files: DataFrame) -> DataFrame:
    """Size, status, version and compatibility of every database a server lists."""
    f = files(inventory_files, ["database_name", "size_bytes"])
    size = f.groupBy("database_name").agg(F.sum("size_bytes").alias("b"))
    return inventory_db.join(size, "database_name", "left").select(
        "server_name", "database_name", "compatibility",
        to_mb(F.col("b")).alias("size_mb"),
        "status", "server_version", "server_edition",
    )


def database_assessment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return database_assessment_from(read_table(spark, tables_dir, "db_inventory"), _files(spark, tables_dir))


# ---------------------------------------------------------------- fragmentation and compaction

def _action(small: Column, total: Column) -> Column:
    """'none' for one file or under 10% small files, 'compact' under 30%, else 'rewrite'
    (compared in integers: pct < 10 means 10 * small < files)."""
    return (
        F.when((total == 1) | (small * 10 < total), "none")
        .when(small * 10 < total * 3, "compact")
        .otherwise("rewrite")
    )


def _table_files(inventory: DataFrame) -> DataFrame:
    f = files(inventory, [*TABLE_KEYS, "size_bytes"])
    return f.groupBy(*TABLE_KEYS).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count(F.when(F.col("size_bytes") < SMALL, 1)).alias("small_files"),
        F.coalesce(F.sum(F.when(F.col("size_bytes") < SMALL, F.col("size_bytes"))), F.lit(0)).alias("small_bytes"),
        F.sum(F.ceil(F.col("size_bytes") / F.lit(PAGE))).alias("pages"),
    )


def fragmentation_from(inventory: DataFrame, access: DataFrame, record_date: str = "2026-07-01") -> DataFrame:
    """One history row per table: small-file fragmentation, the upkeep action and the
    table's access counters."""
    t = _table_files(inventory)
    acc = normalised_accesses(access).groupBy("database_name", "schema_name", "table_name").agg(*kind_counters())
    acc = acc.select(*[F.col(c).alias(f"__a_{c}") for c in acc.columns])
    j = t.join(
        acc,
        (lower(t["database_name"]) == acc["__a_database_name"])
        & (lower(t["schema_name"]) == acc["__a_schema_name"])
        & (lower(t["table_name"]) == acc["__a_table_name"]),
        "left",
    )
    pct = F.round(F.col("small_files").cast("decimal(20,0)") * 100 / F.col("files"), 2).cast("decimal(5,2)")
    avg_pages = F.round(F.col("pages").cast("decimal(20,0)") / F.col("files"), 2).cast("decimal(10,2)")
    counts = [F.coalesce(F.col(f"__a_{c}"), F.lit(0)).cast("long").alias(c) for c in ("seeks", "scans", "lookups", "updates")]
    lasts = [F.col(f"__a_{c}").alias(c) for c in ("last_seek", "last_scan", "last_lookup", "last_update")]
    return j.select(
        F.lit(record_date).cast("date").alias("record_date"),
        *TABLE_KEYS,
        F.lit("files").alias("layout_name"),
        F.lit("parquet").alias("layout_type"),
        F.lit(0).cast("int").alias("layout_id"),
        pct.alias("fragmentation_pct"),
        F.col("files").cast("int").alias("fragment_count"),
        avg_pages.alias("avg_fragment_pages"),
        F.col("pages").cast("int").alias("page_count"),
        to_mb(F.col("total_bytes"), 10).alias("size_mb"),
        *counts,
        *lasts,
        _action(F.col("small_files"), F.col("files")).alias("action_required"),
    )


def fragmentation_report(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    report = fragmentation_from(_files(spark, tables_dir), read_table(spark, tables_dir, "table_access"))
    return keep_history(report, history or run_dir(spark, "fragmentation"))


def compaction_plan_from(inventory: DataFrame) -> DataFrame:
    """Tables to compact and how many files each should end with."""
    t = _table_files(inventory).withColumn("action", _action(F.col("small_files"), F.col("files")))
    target = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("total_bytes") / F.lit(BLOCK)).cast("long"))
    return t.filter(F.col("action") != "none").select(
        *TABLE_KEYS, "files", "total_bytes", "small_files", "small_bytes", target.alias("target_files"), "action"
    )


def compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compaction_plan_from(_files(spark, tables_dir))


BINS_SCHEMA = "database_name string, schema_name string, table_name string, bin int, file_path string, size_bytes bigint"


def compaction_bins_from(inventory: DataFrame, capacity: int = BLOCK) -> DataFrame:
    """Each flagged table's small files grouped into merge batches of at most ``capacity``
    bytes by first-fit decreasing; single-file batches are left out."""
    ensure_importable(inventory.sparkSession)
    plan = compaction_plan_from(inventory).select(*TABLE_KEYS)
    f = files(inventory, [*TABLE_KEYS, "size_bytes"]).filter((F.col("size_bytes") > 0) & (F.col("size_bytes") < SMALL))
    small = f.join(plan, TABLE_KEYS, "left_semi")

    def pack(pdf):
        return pack_group(pdf, capacity)[["database_name", "schema_name", "table_name", "bin", "file_path", "size_bytes"]]

    return small.groupBy(*TABLE_KEYS).applyInPandas(pack, BINS_SCHEMA)


def compaction_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compaction_bins_from(_files(spark, tables_dir))


# ---------------------------------------------------------------- distributions and growth

BUCKETS = [("empty", 1), ("lt_1mb", MB), ("lt_16mb", 16 * MB), ("lt_64mb", 64 * MB), ("lt_128mb", 128 * MB)]


def file_size_histogram_from(inventory: DataFrame) -> DataFrame:
    """Files and bytes per database and size bucket."""
    f = files(inventory, ["database_name", "size_bytes"])
    bucket = F.lit("ge_128mb")
    for name, limit in reversed(BUCKETS):
        bucket = F.when(F.col("size_bytes") < limit, name).otherwise(bucket)
    return f.groupBy("database_name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )


def file_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_size_histogram_from(_files(spark, tables_dir))


def file_size_quantiles_from(inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile file size per database (rank error
    1/accuracy, from a mergeable sketch)."""
    f = files(inventory, ["database_name", "size_bytes"])
    q = F.percentile_approx("size_bytes", [0.1, 0.5, 0.9], accuracy)
    return f.groupBy("database_name").agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "database_name", "files",
        F.col("q")[0].alias("p10_bytes"), F.col("q")[1].alias("p50_bytes"), F.col("q")[2].alias("p90_bytes"),
    )


def file_size_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_size_quantiles_from(_files(spark, tables_dir))


def table_growth_from(inventory: DataFrame) -> DataFrame:
    """Bytes written per table and month (by modification time) with the running total."""
    f = files(inventory, [*TABLE_KEYS, "size_bytes", "modified_at"])
    per = f.groupBy(*TABLE_KEYS, month_start("modified_at").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes_written")
    )
    w = Window.partitionBy(*TABLE_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_bytes", F.sum("bytes_written").over(w))


def table_growth_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_growth_from(_files(spark, tables_dir))


def storage_growth_forecast_from(inventory: DataFrame, base_year: int = 2024, target_x: int = 35) -> DataFrame:
    """Straight-line fit of each database's stored bytes by month, forecast for December 2026.

    x counts months from January of ``base_year``; y is the bytes of files modified before the
    next month. The per-month table is small (databases times months), so the fit is done
    from centred sums for numerical stability."""
    f = files(inventory, ["database_name", "size_bytes", "modified_at"])
    mx = (F.year("modified_at") - base_year) * 12 + F.month("modified_at") - 1
    monthly = f.groupBy("database_name", mx.alias("x")).agg(F.sum("size_bytes").alias("b"))
    span = monthly.groupBy("database_name").agg(F.min("x").alias("x0"), F.max("x").alias("x1"))
    grid = span.select("database_name", F.explode(F.sequence("x0", "x1")).alias("x"))
    w = Window.partitionBy("database_name").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    pts = (
        grid.join(monthly, ["database_name", "x"], "left")
        .withColumn("y", F.sum(F.coalesce(F.col("b"), F.lit(0))).over(w).cast("double"))
        .select("database_name", F.col("x").cast("double").alias("x"), "y")
    )
    means = pts.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("points"), F.avg("x").alias("mx"), F.avg("y").alias("my")
    ).filter(F.col("points") >= 3)
    c = pts.join(means, "database_name").withColumn("dx", F.col("x") - F.col("mx")).withColumn("dy", F.col("y") - F.col("my"))
    fit = c.groupBy("database_name", "points", "mx", "my").agg(
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"), F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    slope = F.col("sxy") / F.col("sxx")
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    res = c.join(fit.select("database_name", "slope", "intercept"), "database_name").groupBy("database_name").agg(
        F.sum(F.pow(F.col("y") - F.col("intercept") - F.col("slope") * F.col("x"), 2)).alias("ssr")
    )
    out = fit.join(res, "database_name")
    return out.select(
        "database_name", "points", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * target_x).alias("forecast_2026_12"),
        F.when(F.col("syy") > 0, 1 - F.col("ssr") / F.col("syy")).alias("r2"),
    )


def storage_growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage_growth_forecast_from(_files(spark, tables_dir))


# ---------------------------------------------------------------- unused and orphaned data

def unused_tables_from(catalog: DataFrame, inventory: DataFrame, access: DataFrame, as_of: str = "2026-07-01 00:00:00", days: int = 90) -> DataFrame:
    """Base tables that hold files but had no access in the last ``days`` days."""
    now = ts(as_of)
    tables = catalog.filter(F.col("table_type") == "BASE TABLE").select(*TABLE_KEYS).distinct()
    low = [lower(c).alias(f"__{c}") for c in TABLE_KEYS]
    lkeys = [f"__{c}" for c in TABLE_KEYS]
    fsize = files(inventory, [*TABLE_KEYS, "size_bytes"]).groupBy(*low).agg(F.sum("size_bytes").alias("b"))
    acc = access.select(*low, "accessed_at").groupBy(*lkeys).agg(
        F.max("accessed_at").alias("last_access"),
        F.count(F.when((F.col("accessed_at") >= now - F.expr(f"INTERVAL {days} DAYS")) & (F.col("accessed_at") < now), 1)).alias("recent"),
    )
    t = tables.select("*", *[lower(c).alias(f"__{c}") for c in TABLE_KEYS])
    j = t.join(fsize, lkeys, "inner").join(acc, lkeys, "left")
    return j.filter(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
        *TABLE_KEYS, (F.col("b") / F.lit(float(MB))).alias("size_mb"), "last_access"
    )


def unused_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unused_tables_from(
        read_table(spark, tables_dir, "catalog_columns"), _files(spark, tables_dir), read_table(spark, tables_dir, "table_access")
    )


def orphan_files_from(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Files whose table (names exactly as written) the catalog no longer lists."""
    f = files(inventory, [*TABLE_KEYS, "size_bytes"]).filter(
        F.col("database_name").isNotNull() & F.col("schema_name").isNotNull() & F.col("table_name").isNotNull()
    )
    known = catalog.select(*TABLE_KEYS).distinct()
    return f.join(known, TABLE_KEYS, "left_anti").select("file_path", *TABLE_KEYS, "size_bytes")


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_files_from(_files(spark, tables_dir), read_table(spark, tables_dir, "catalog_columns"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DISTINCT_FILES = "WITH f AS (SELECT DISTINCT ON (file_path) * FROM file_inventory)\n"

TABLE_SPACE_SQL = _DISTINCT_FILES + """
SELECT database_name, schema_name, table_name, CAST(sum(row_count) AS DECIMAL(18,0)) AS row_count,
       CAST(round(sum(ceil(size_bytes / 134217728) * 134217728) / 1048576, 2) AS DECIMAL(18,2)) AS reserved,
       CAST(round(sum(size_bytes) / 1048576, 2) AS DECIMAL(18,2)) AS used,
       CAST(round((sum(ceil(size_bytes / 134217728) * 134217728) - sum(size_bytes)) / 1048576, 2) AS DECIMAL(18,2)) AS unused,
       count(*) AS files, TIMESTAMP '2026-07-01 01:00:00' AS recorded_at, DATE '2026-07-01' AS record_date
FROM f GROUP BY ALL
"""

DATABASE_SPACE_SQL = _DISTINCT_FILES + """
SELECT database_name,
       CAST(round(sum(ceil(size_bytes / 134217728) * 134217728) / 1048576, 2) AS DECIMAL(18,2)) AS database_size,
       CAST(NULL AS DECIMAL(18,2)) AS unallocated,
       CAST(round(sum(ceil(size_bytes / 134217728) * 134217728) / 1048576, 2) AS DECIMAL(18,2)) AS reserved,
       CAST(round(sum(size_bytes) / 1048576, 2) AS DECIMAL(18,2)) AS data_size,
       CAST(NULL AS DECIMAL(18,2)) AS index_size,
       CAST(round((sum(ceil(size_bytes / 134217728) * 134217728) - sum(size_bytes)) / 1048576, 2) AS DECIMAL(18,2)) AS unused,
       CAST(NULL AS DECIMAL(18,2)) AS log_used, CAST(NULL AS DECIMAL(18,2)) AS log_unused,
       count(DISTINCT (schema_name, table_name)) AS tables,
       TIMESTAMP '2026-07-01 01:00:00' AS recorded_at, DATE '2026-07-01' AS record_date
FROM f GROUP BY ALL
"""

DATABASE_ASSESSMENT_SQL = _DISTINCT_FILES + """
, s AS (SELECT database_name, sum(size_bytes) AS b FROM f GROUP BY ALL)
SELECT i.server_name, i.database_name, i.compatibility, CAST(round(s.b / 1048576, 2) AS DECIMAL(18,2)) AS size_mb,
       i.status, i.server_version, i.server_edition
FROM db_inventory i LEFT JOIN s ON s.database_name = i.database_name
"""

_TABLE_FILES = _DISTINCT_FILES + """
, t AS (
  SELECT database_name, schema_name, table_name, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
         count(*) FILTER (WHERE size_bytes < 67108864) AS small_files,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 67108864), 0) AS BIGINT) AS small_bytes,
         CAST(sum(ceil(size_bytes / 8192)) AS BIGINT) AS pages
  FROM f GROUP BY ALL),
ta AS (SELECT *, CASE WHEN files = 1 OR 100.0 * small_files / files < 10 THEN 'none'
                      WHEN 100.0 * small_files / files < 30 THEN 'compact' ELSE 'rewrite' END AS action FROM t)
"""

COMPACTION_PLAN_SQL = _TABLE_FILES + """
SELECT database_name, schema_name, table_name, files, total_bytes, small_files, small_bytes,
       CAST(greatest(1, ceil(total_bytes / 134217728)) AS BIGINT) AS target_files, action
FROM ta WHERE action <> 'none'
"""

FRAGMENTATION_SQL = _TABLE_FILES + """
, a AS (
  SELECT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS n,
         count(*) FILTER (WHERE k = 'seek') AS seeks, count(*) FILTER (WHERE k = 'scan') AS scans,
         count(*) FILTER (WHERE k = 'lookup') AS lookups, count(*) FILTER (WHERE k = 'update') AS updates,
         max(accessed_at) FILTER (WHERE k = 'seek') AS last_seek, max(accessed_at) FILTER (WHERE k = 'scan') AS last_scan,
         max(accessed_at) FILTER (WHERE k = 'lookup') AS last_lookup, max(accessed_at) FILTER (WHERE k = 'update') AS last_update
  FROM (SELECT DISTINCT ON (access_id) *, lower(access_kind) AS k FROM table_access) GROUP BY ALL)
SELECT DATE '2026-07-01' AS record_date, ta.database_name, ta.schema_name, ta.table_name,
       'files' AS layout_name, 'parquet' AS layout_type, 0 AS layout_id,
       CAST(round(100.0 * small_files / files, 2) AS DECIMAL(5,2)) AS fragmentation_pct,
       CAST(files AS INTEGER) AS fragment_count,
       CAST(round(pages / files, 2) AS DECIMAL(10,2)) AS avg_fragment_pages,
       CAST(pages AS INTEGER) AS page_count,
       CAST(round(total_bytes / 1048576, 2) AS DECIMAL(10,2)) AS size_mb,
       coalesce(a.seeks, 0) AS seeks, coalesce(a.scans, 0) AS scans, coalesce(a.lookups, 0) AS lookups,
       coalesce(a.updates, 0) AS updates, a.last_seek, a.last_scan, a.last_lookup, a.last_update,
       ta.action AS action_required
FROM ta LEFT JOIN a ON a.d = lower(ta.database_name) AND a.s = lower(ta.schema_name) AND a.n = lower(ta.table_name)
"""

FILE_SIZE_HISTOGRAM_SQL = _DISTINCT_FILES + """
SELECT database_name,
       CASE WHEN size_bytes < 1 THEN 'empty' WHEN size_bytes < 1048576 THEN 'lt_1mb'
            WHEN size_bytes < 16777216 THEN 'lt_16mb' WHEN size_bytes < 67108864 THEN 'lt_64mb'
            WHEN size_bytes < 134217728 THEN 'lt_128mb' ELSE 'ge_128mb' END AS bucket,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM f GROUP BY ALL
"""

TABLE_GROWTH_SQL = _DISTINCT_FILES + """
, m AS (SELECT database_name, schema_name, table_name, CAST(date_trunc('month', modified_at) AS DATE) AS month,
               count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes_written FROM f GROUP BY ALL)
SELECT *, CAST(sum(bytes_written) OVER (PARTITION BY database_name, schema_name, table_name ORDER BY month) AS BIGINT) AS cumulative_bytes
FROM m
"""

STORAGE_GROWTH_FORECAST_SQL = _DISTINCT_FILES + """
, m AS (SELECT database_name, (year(modified_at) - 2024) * 12 + month(modified_at) - 1 AS x, sum(size_bytes) AS b
        FROM f GROUP BY ALL),
span AS (SELECT database_name, min(x) AS x0, max(x) AS x1 FROM m GROUP BY ALL),
g AS (SELECT s.database_name, gx.x FROM span s, LATERAL (SELECT unnest(generate_series(s.x0, s.x1)) AS x) gx),
p AS (SELECT g.database_name, g.x, CAST(sum(coalesce(m.b, 0)) OVER (PARTITION BY g.database_name ORDER BY g.x) AS DOUBLE) AS y
      FROM g LEFT JOIN m USING (database_name, x))
SELECT database_name, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + 35 * regr_slope(y, x) AS forecast_2026_12,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY ALL HAVING count(*) >= 3
"""

UNUSED_TABLES_SQL = """
WITH t AS (SELECT DISTINCT database_name, schema_name, table_name FROM catalog_columns WHERE table_type = 'BASE TABLE'),
f AS (SELECT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS n, sum(size_bytes) AS b
      FROM (SELECT DISTINCT ON (file_path) * FROM file_inventory) GROUP BY ALL),
a AS (SELECT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS n, max(accessed_at) AS last_access,
             count(*) FILTER (WHERE accessed_at >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY AND accessed_at < TIMESTAMP '2026-07-01') AS recent
      FROM table_access GROUP BY ALL)
SELECT t.database_name, t.schema_name, t.table_name, f.b / 1048576.0 AS size_mb, a.last_access
FROM t JOIN f ON f.d = lower(t.database_name) AND f.s = lower(t.schema_name) AND f.n = lower(t.table_name)
LEFT JOIN a ON a.d = lower(t.database_name) AND a.s = lower(t.schema_name) AND a.n = lower(t.table_name)
WHERE coalesce(a.recent, 0) = 0
"""

ORPHAN_FILES_SQL = _DISTINCT_FILES + """
SELECT file_path, database_name, schema_name, table_name, size_bytes FROM f
WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_columns c WHERE c.database_name = f.database_name
                  AND c.schema_name = f.schema_name AND c.table_name = f.table_name)
"""


# ---------------------------------------------------------------- space histories

def space_history_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table space rows whose parent row is missing from the database space history."""
    tables, databases = (read_table(spark, tables_dir, f"{n}_space_history") for n in ("table", "database"))
    parents = databases.select(F.col("space_id").alias("database_space_id"))
    orphans = tables.filter(F.col("database_space_id").isNotNull()).join(parents, "database_space_id", "left_anti")
    return orphans.select("table_space_id", "database_space_id", *TABLE_KEYS, "recorded_at")


SPACE_HISTORY_ORPHANS_SQL = """
SELECT table_space_id, database_space_id, database_name, schema_name, table_name, recorded_at
FROM table_space_history t
WHERE database_space_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM database_space_history d WHERE d.space_id = t.database_space_id)
"""
