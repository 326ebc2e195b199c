"""Copying a database: snapshots, restores, masked and purged environment refreshes, and
small test subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.names import lower
from fleetcare.plans.lifecycle import log_purge
from fleetcare.plans.masking import masking_projection
from fleetcare.session import run_dir
from fleetcare.sources.snapshot import SnapshotTable, read_manifest, snapshot_restore, snapshot_write
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TOOLS_DATABASE, TOOLS_SCHEMA, TOOLS_TABLES, read_table

SNAPSHOT_LABEL = "opsmeta full snapshot"


def database_tables(spark: SparkSession, tables_dir: str, catalog: DataFrame, database: str = TOOLS_DATABASE, schema: str = TOOLS_SCHEMA) -> dict[str, SnapshotTable]:
    """The physical tables the catalog lists for ``database`` and ``schema``, each with the
    identity column the catalog marks (one row per table reaches the driver)."""
    rows = (
        catalog.filter((F.col("database_name") == database) & (F.col("schema_name") == schema))
        .groupBy("table_name")
        .agg(F.min(F.when(F.col("is_identity"), F.col("column_name"))).alias("identity_column"))
        .collect()
    )
    ident = {r["table_name"]: r["identity_column"] for r in rows}
    return {n: SnapshotTable(read_table(spark, tables_dir, n), ident.get(n)) for n in TOOLS_TABLES if n in ident}


def database_snapshot_of(spark: SparkSession, tables_dir: str, root: str, database: str = TOOLS_DATABASE) -> DataFrame:
    """Snapshot ``database``'s tables under ``root``/``database`` and return the manifest."""
    tables = database_tables(spark, tables_dir, read_table(spark, tables_dir, "catalog_columns"), database)
    return snapshot_write(spark, tables, root, database, SNAPSHOT_LABEL if database == TOOLS_DATABASE else f"{database} full snapshot")


def database_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full, compressed, labelled snapshot of the tools database, with its manifest."""
    return database_snapshot_of(spark, tables_dir, f"{run_dir(spark, 'snapshots')}")


REFRESH_SCHEMA = (
    "source_table string, target_table string, rows_copied bigint, masked_columns array<string>, "
    "purged boolean, rows_after bigint, high_water bigint"
)


class RefreshRefused(RuntimeError):
    """The refresh target is denied or is the source itself."""


def environment_refresh_of(
    spark: SparkSession,
    tables_dir: str,
    work_root: str,
    target: str,
    deny: list[str],
    key: str,
    source: str = TOOLS_DATABASE,
) -> DataFrame:
    """Make a masked, log-free copy of ``source`` under the prefix ``target`` + '_'.

    Steps: refuse a denied target (ignoring case) or the source itself before writing
    anything; snapshot the source; restore under the prefix with every ruled column masked in
    the same projection, so no unmasked row is ever published in the target; check the copied
    row counts against the manifest; purge the allow-listed log tables keeping their counters.
    The first failing step raises and later steps do not run."""
    t = target.strip()
    if not t or t.lower() in {d.lower() for d in deny} or t.lower() == source.lower():
        raise RefreshRefused(f"refusing to refresh into {target!r}")
    catalog = read_table(spark, tables_dir, "catalog_columns")
    rules = [tuple(r) for r in read_table(spark, tables_dir, "mask_rules").collect()]
    snap_root = f"{work_root.rstrip('/')}/snapshots"
    snapshot_write(spark, database_tables(spark, tables_dir, catalog, source), snap_root, source, f"{source} full snapshot")
    prefix = f"{t}_"
    masked: dict[str, list[str]] = {}

    def mask(name: str, df: DataFrame) -> DataFrame:
        out, cols = masking_projection(df, name, rules, key)
        masked[name] = cols
        return out

    store = TableStore(spark, f"{work_root.rstrip('/')}/{t}")
    restored = snapshot_restore(spark, snap_root, source, store, prefix=prefix, replace=False, transform=mask).collect()
    manifest = read_manifest(spark, snap_root, source)
    expected = {e["table_name"]: e["row_count"] for e in manifest["tables"]}
    for r in restored:
        if r["rows_loaded"] != expected[r["source_table"]]:
            raise RuntimeError(f"{r['target_table']}: copied {r['rows_loaded']} rows, snapshot has {expected[r['source_table']]}")
    # The copies carry the catalog's description under their prefixed names.
    cat_copy = catalog.filter(F.col("database_name") == source).withColumn("table_name", F.concat(F.lit(prefix), "table_name"))
    allow = read_table(spark, tables_dir, "purge_list").withColumn("table_name", F.concat(F.lit(prefix), "table_name"))
    purge = {r["table_name"]: r for r in log_purge(store, cat_copy, allow, source).report.collect()}
    rows = []
    for r in restored:
        p = purge.get(r["target_table"])
        rows.append((
            r["source_table"], r["target_table"], int(r["rows_loaded"]), masked.get(r["source_table"], []),
            p is not None, 0 if p is not None else int(r["rows_loaded"]), int(p["high_water"]) if p is not None else None,
        ))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


REFRESH_TARGET = "dev"
REFRESH_DENY = ["prod", "PROD_main"]
REFRESH_KEY = "k"


def environment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the 'dev' environment from the tools database."""
    return environment_refresh_of(spark, tables_dir, run_dir(spark, "refresh"), REFRESH_TARGET, REFRESH_DENY, REFRESH_KEY)


SUBSET_SCHEMA = "table_name string, row_count bigint, logins bigint"


def subset_environment_of(trace: DataFrame, access: DataFrame, grants: DataFrame, out_root: str, modulus: int = 100, remainder: int = 7) -> DataFrame:
    """A small test copy: the trace executions whose trace_id falls in a fixed residue class
    (every copy kept), plus all access rows and grants of the logins they involve. The three
    subset tables are written under ``out_root``."""
    spark = trace.sparkSession
    t = trace.filter(F.pmod(F.col("trace_id"), F.lit(modulus)) == remainder)
    logins = t.select(lower("login_name").alias("__l")).filter(F.col("__l").isNotNull()).distinct()
    a = access.join(logins, lower(access["login_name"]) == logins["__l"], "left_semi")
    g = grants.join(logins, lower(grants["user_name"]) == logins["__l"], "left_semi")
    out = []
    for name, df, login in (("trace_log", t, "login_name"), ("table_access", a, "login_name"), ("access_grants", g, "user_name")):
        path = f"{out_root.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        stats = back.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(lower(login)).alias("l")).collect()[0]
        out.append((name, int(stats["n"]), int(stats["l"])))
    return spark.createDataFrame(out, SUBSET_SCHEMA)


def subset_environment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subset_environment_of(
        *[read_table(spark, tables_dir, n) for n in ("trace_log", "table_access", "access_grants")],
        out_root=f"{run_dir(spark, 'subset')}",
    )


SUBSET_ENVIRONMENT_SQL = """
WITH t AS (SELECT * FROM trace_log WHERE trace_id % 100 = 7),
l AS (SELECT DISTINCT lower(login_name) AS l FROM t WHERE login_name IS NOT NULL)
SELECT 'trace_log' AS table_name, count(*) AS row_count, count(DISTINCT lower(login_name)) AS logins FROM t
UNION ALL SELECT 'table_access', count(*), count(DISTINCT lower(login_name)) FROM table_access WHERE lower(login_name) IN (SELECT l FROM l)
UNION ALL SELECT 'access_grants', count(*), count(DISTINCT lower(user_name)) FROM access_grants WHERE lower(user_name) IN (SELECT l FROM l)
"""
