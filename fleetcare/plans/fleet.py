"""Fleet reconciliation: database names across registry, inventory, trace and storage,
per-server summaries, and key checks on the keyed inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.names import fold
from fleetcare.operators.constraints import primary_key_violations_of
from fleetcare.operators.dedup import executions, files
from fleetcare.sources.tables import read_table


def unregistered_databases_from(trace: DataFrame, registry: DataFrame) -> DataFrame:
    """Database spellings seen in the trace that no registry entry matches (ignoring case and
    trailing spaces), with their executions and first and last start."""
    ex = executions(trace, ["database_name", "start_time"])
    per = ex.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("executions"), F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")
    )
    reg = registry.select(fold("database_name").alias("__k")).distinct()
    return per.join(reg, fold(per["database_name"]) == reg["__k"], "left_anti")


def unregistered_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unregistered_databases_from(read_table(spark, tables_dir, "trace_log"), read_table(spark, tables_dir, "db_registry"))


def missing_databases(trace: DataFrame, registry: DataFrame) -> DataFrame:
    """Trace databases that the registry lacks (ignoring case and trailing spaces), once per folded
    name, spelled as first observed in binary order."""
    known = registry.select(fold("database_name").alias("__k")).distinct()
    seen = trace.select("database_name").filter(F.col("database_name").isNotNull()).distinct()
    missing = seen.join(known, fold(seen["database_name"]) == known["__k"], "left_anti")
    return missing.groupBy(fold("database_name").alias("__k")).agg(F.min("database_name").alias("database_name")).select("database_name")


def fleet_reconciliation_from(inventory: DataFrame, registry: DataFrame, trace: DataFrame, inventory_files: DataFrame) -> DataFrame:
    """One row per normalised database name found anywhere, with where it was found and its
    first problem: unregistered, missing from the inventory, online without files, or ok."""
    def names(df: DataFrame, flag: str) -> DataFrame:
        return df.select(fold("database_name").alias("database_name")).distinct().withColumn(flag, F.lit(True))

    inv = inventory.groupBy(fold("database_name").alias("database_name")).agg(F.min("status").alias("status")).withColumn(
        "in_inventory", F.lit(True)
    )
    parts = [inv, names(registry, "in_registry"), names(trace, "in_trace"), names(inventory_files, "has_files")]
    allj = reduce(lambda a, b: a.join(b, "database_name", "full"), parts)
    flags = ["in_inventory", "in_registry", "in_trace", "has_files"]
    allj = allj.select("database_name", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags], "status")
    issue = (
        F.when((F.col("in_inventory") | F.col("in_trace")) & ~F.col("in_registry"), "unregistered")
        .when((F.col("in_registry") | F.col("in_trace")) & ~F.col("in_inventory"), "missing")
        .when(F.col("in_inventory") & (F.col("status") == "ONLINE") & ~F.col("has_files"), "no_files")
        .otherwise("ok")
    )
    return allj.filter(F.col("database_name").isNotNull()).select(
        "database_name", *flags, "status", issue.alias("issue")
    )


def fleet_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_reconciliation_from(*[read_table(spark, tables_dir, n) for n in ("db_inventory", "db_registry", "trace_log", "file_inventory")])


def server_summary_from(inventory: DataFrame, inventory_files: DataFrame, trace: DataFrame) -> DataFrame:
    """Per server: its usual version and edition, databases by status, stored MB and
    executions."""
    def usual(col: str) -> DataFrame:
        c = inventory.groupBy("server_name", col).agg(F.count(F.lit(1)).alias("__n"))
        w = Window.partitionBy("server_name").orderBy(F.col("__n").desc(), F.col(col).asc_nulls_last())
        return c.withColumn("__r", F.row_number().over(w)).filter("__r = 1").select("server_name", col)

    counts = inventory.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("databases"), F.count(F.when(F.col("status") == "ONLINE", 1)).alias("online")
    )
    f = files(inventory_files, ["database_name", "size_bytes"]).groupBy("database_name").agg(F.sum("size_bytes").alias("b"))
    used = inventory.select("server_name", "database_name").join(f, "database_name").groupBy("server_name").agg(
        (F.sum("b") / F.lit(1_048_576.0)).alias("used_mb")
    )
    ex = executions(trace, ["server_name"]).groupBy("server_name").agg(F.count(F.lit(1)).alias("executions"))
    out = counts.join(usual("server_version"), "server_name").join(usual("server_edition"), "server_name")
    out = out.join(used, "server_name", "left").join(ex, "server_name", "left")
    return out.select(
        "server_name", "server_version", "server_edition", "databases", "online",
        F.coalesce(F.col("used_mb"), F.lit(0.0)).alias("used_mb"),
        F.coalesce(F.col("executions"), F.lit(0)).cast("long").alias("executions"),
    )


def server_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return server_summary_from(*[read_table(spark, tables_dir, n) for n in ("db_inventory", "file_inventory", "trace_log")])


def trace_inventory_check_from(trace: DataFrame, inventory: DataFrame) -> DataFrame:
    """Trace (database_id, database_name) pairs that the inventory does not confirm."""
    ex = executions(trace, ["database_id", "database_name", "start_time"])
    pairs = ex.groupBy("database_id", "database_name").agg(
        F.count(F.lit(1)).alias("executions"), F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")
    )
    exact = inventory.select("database_id", "database_name").distinct()
    bad = pairs.join(exact, ["database_id", "database_name"], "left_anti")
    by_id = inventory.groupBy("database_id").agg(F.min("database_name").alias("inventory_name"))
    out = bad.join(by_id, "database_id", "left")
    return out.select(
        "database_id", "database_name", "executions", "first_seen", "last_seen",
        F.when(F.col("inventory_name").isNull(), "unknown_id").otherwise("name_mismatch").alias("reason"),
        "inventory_name",
    )


def trace_inventory_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace_inventory_check_from(read_table(spark, tables_dir, "trace_log"), read_table(spark, tables_dir, "db_inventory"))


# Declared primary keys of the keyed inputs.
KEYED_INPUTS = {
    "trace_log": ["trace_id"],
    "table_access": ["access_id"],
    "access_grants": ["user_name", "database_name"],
    "db_registry": ["database_name"],
    "db_inventory": ["database_name"],
    "retention_rules": ["rule_id"],
}


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated or NULL primary keys in every keyed input, before anything is published."""
    parts = [
        primary_key_violations_of(read_table(spark, tables_dir, t), keys).select(F.lit(t).alias("table_name"), "*")
        for t, keys in KEYED_INPUTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

UNREGISTERED_DATABASES_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log)
SELECT database_name, count(*) AS executions, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM ex WHERE lower(rtrim(database_name)) NOT IN (SELECT lower(rtrim(database_name)) FROM db_registry)
GROUP BY ALL
"""

FLEET_RECONCILIATION_SQL = """
WITH inv AS (SELECT lower(rtrim(database_name)) AS n, min(status) AS status FROM db_inventory GROUP BY ALL),
reg AS (SELECT DISTINCT lower(rtrim(database_name)) AS n FROM db_registry),
tr AS (SELECT DISTINCT lower(rtrim(database_name)) AS n FROM trace_log),
fi AS (SELECT DISTINCT lower(rtrim(database_name)) AS n FROM file_inventory),
alln AS (SELECT n FROM inv UNION SELECT n FROM reg UNION SELECT n FROM tr UNION SELECT n FROM fi),
f AS (
  SELECT a.n AS database_name, inv.n IS NOT NULL AS in_inventory, reg.n IS NOT NULL AS in_registry,
         tr.n IS NOT NULL AS in_trace, fi.n IS NOT NULL AS has_files, inv.status
  FROM alln a LEFT JOIN inv ON inv.n = a.n LEFT JOIN reg ON reg.n = a.n LEFT JOIN tr ON tr.n = a.n LEFT JOIN fi ON fi.n = a.n
  WHERE a.n IS NOT NULL)
SELECT *, CASE WHEN (in_inventory OR in_trace) AND NOT in_registry THEN 'unregistered'
               WHEN (in_registry OR in_trace) AND NOT in_inventory THEN 'missing'
               WHEN in_inventory AND status = 'ONLINE' AND NOT has_files THEN 'no_files' ELSE 'ok' END AS issue
FROM f
"""

SERVER_SUMMARY_SQL = """
WITH v AS (SELECT server_name, server_version, row_number() OVER (PARTITION BY server_name ORDER BY count(*) DESC, server_version) AS r
           FROM db_inventory GROUP BY server_name, server_version),
e AS (SELECT server_name, server_edition, row_number() OVER (PARTITION BY server_name ORDER BY count(*) DESC, server_edition) AS r
      FROM db_inventory GROUP BY server_name, server_edition),
f AS (SELECT database_name, sum(size_bytes) AS b FROM (SELECT DISTINCT ON (file_path) * FROM file_inventory) GROUP BY ALL),
u AS (SELECT i.server_name, sum(f.b) / 1048576.0 AS used_mb FROM db_inventory i JOIN f USING (database_name) GROUP BY ALL),
x AS (SELECT server_name, count(DISTINCT trace_id) AS executions FROM trace_log GROUP BY ALL),
c AS (SELECT server_name, count(*) AS databases, count(*) FILTER (WHERE status = 'ONLINE') AS online FROM db_inventory GROUP BY ALL)
SELECT c.server_name, v.server_version, e.server_edition, c.databases, c.online,
       coalesce(u.used_mb, 0.0) AS used_mb, coalesce(x.executions, 0) AS executions
FROM c JOIN v ON v.server_name = c.server_name AND v.r = 1 JOIN e ON e.server_name = c.server_name AND e.r = 1
LEFT JOIN u ON u.server_name = c.server_name LEFT JOIN x ON x.server_name = c.server_name
"""

TRACE_INVENTORY_CHECK_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
p AS (SELECT database_id, database_name, count(*) AS executions, min(start_time) AS first_seen, max(start_time) AS last_seen
      FROM ex GROUP BY ALL),
byid AS (SELECT database_id, min(database_name) AS inventory_name FROM db_inventory GROUP BY ALL)
SELECT p.*, CASE WHEN b.inventory_name IS NULL THEN 'unknown_id' ELSE 'name_mismatch' END AS reason, b.inventory_name
FROM p LEFT JOIN byid b USING (database_id)
WHERE NOT EXISTS (SELECT 1 FROM db_inventory i WHERE i.database_id = p.database_id AND i.database_name = p.database_name)
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'trace_log' AS table_name, coalesce(CAST(trace_id AS VARCHAR), 'NULL') AS key_text, trace_id IS NULL AS has_null FROM trace_log
  UNION ALL SELECT 'table_access', coalesce(CAST(access_id AS VARCHAR), 'NULL'), access_id IS NULL FROM table_access
  UNION ALL SELECT 'access_grants', coalesce(user_name, 'NULL') || '|' || coalesce(database_name, 'NULL'),
                   user_name IS NULL OR database_name IS NULL FROM access_grants
  UNION ALL SELECT 'db_registry', coalesce(database_name, 'NULL'), database_name IS NULL FROM db_registry
  UNION ALL SELECT 'db_inventory', coalesce(database_name, 'NULL'), database_name IS NULL FROM db_inventory
  UNION ALL SELECT 'retention_rules', coalesce(CAST(rule_id AS VARCHAR), 'NULL'), rule_id IS NULL FROM retention_rules)
SELECT table_name, key_text, count(*) AS occurrences, bool_or(has_null) AS has_null
FROM k GROUP BY table_name, key_text HAVING count(*) > 1 OR bool_or(has_null)
"""
