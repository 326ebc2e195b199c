"""Reports over the table access log: usage counters per layout and table, daily usage, the
hottest tables and layouts that are maintained but never read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.names import lower
from fleetcare.functions.timeparts import day
from fleetcare.operators.dedup import accesses
from fleetcare.sources.tables import read_table

KINDS = {"seek": "seeks", "scan": "scans", "lookup": "lookups", "update": "updates"}
LAST = {"seek": "last_seek", "scan": "last_scan", "lookup": "last_lookup", "update": "last_update"}


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_access")


def normalised_accesses(access: DataFrame) -> DataFrame:
    """Distinct accesses with lower-cased names and kind."""
    ex = accesses(access)
    return ex.select(
        "access_id", "accessed_at", "rows_touched", "login_name",
        lower("database_name").alias("database_name"),
        lower("schema_name").alias("schema_name"),
        lower("table_name").alias("table_name"),
        lower("layout_name").alias("layout_name"),
        lower("access_kind").alias("kind"),
    )


def kind_counters(with_last: bool = True) -> list:
    """Aggregates: one count per access kind, and the latest time of each kind."""
    aggs = [F.count(F.when(F.col("kind") == k, 1)).alias(name) for k, name in KINDS.items()]
    if with_last:
        aggs += [F.max(F.when(F.col("kind") == k, F.col("accessed_at"))).alias(name) for k, name in LAST.items()]
    return aggs


def access_usage_from(access: DataFrame) -> DataFrame:
    """Seeks, scans, lookups and updates with their latest times, per table layout."""
    a = normalised_accesses(access)
    aggs = kind_counters()
    return a.groupBy("database_name", "schema_name", "table_name", "layout_name").agg(
        *aggs[:4], F.count(F.lit(1)).alias("total"), *aggs[4:]
    )


def access_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_usage_from(_access(spark, tables_dir))


def access_usage_daily_from(access: DataFrame) -> DataFrame:
    """Daily kind counts and rows touched per table, layouts merged."""
    a = normalised_accesses(access)
    return a.groupBy(day("accessed_at").alias("day"), "database_name", "schema_name", "table_name").agg(
        *kind_counters(with_last=False), F.sum("rows_touched").alias("rows_touched")
    )


def access_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_usage_daily_from(_access(spark, tables_dir))


def hot_tables_from(access: DataFrame, k: int = 5) -> DataFrame:
    """The k most accessed tables of each database with their share of its accesses."""
    a = normalised_accesses(access)
    per = a.groupBy("database_name", "schema_name", "table_name").agg(F.count(F.lit(1)).alias("accesses"))
    w = Window.partitionBy("database_name").orderBy(F.col("accesses").desc(), "schema_name", "table_name")
    total = F.sum("accesses").over(Window.partitionBy("database_name"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .withColumn("share", F.col("accesses") / total)
        .filter(F.col("rank") <= k)
        .select("database_name", "rank", "schema_name", "table_name", "accesses", "share")
    )


def hot_tables_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_tables_from(_access(spark, tables_dir))


def unused_layouts_from(access: DataFrame) -> DataFrame:
    """Layouts with updates but no seek, scan or lookup over the whole log."""
    usage = access_usage_from(access).filter(F.col("layout_name").isNotNull())
    return usage.filter(
        (F.col("updates") >= 1) & (F.col("seeks") + F.col("scans") + F.col("lookups") == 0)
    ).select("database_name", "schema_name", "table_name", "layout_name", "updates", "last_update")


def unused_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unused_layouts_from(_access(spark, tables_dir))


def access_unknown_tables_from(access: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tables named by the access log that the column catalog does not list (names compared
    ignoring case): a foreign-key check of the access log against the catalog. One row per
    such table with its distinct accesses and first and last access."""
    from fleetcare.operators.constraints import foreign_key_orphans

    keys = ["database_name", "schema_name", "table_name"]
    a = normalised_accesses(access)
    known = catalog.select(*[lower(k).alias(k) for k in keys])
    orphans = foreign_key_orphans(a, known, keys)
    return orphans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accesses"), F.min("accessed_at").alias("first_access"), F.max("accessed_at").alias("last_access")
    )


def access_unknown_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_unknown_tables_from(_access(spark, tables_dir), read_table(spark, tables_dir, "catalog_columns"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_NORMALISED = """
WITH a AS (
  SELECT access_id, accessed_at, rows_touched, lower(database_name) AS database_name,
         lower(schema_name) AS schema_name, lower(table_name) AS table_name,
         lower(layout_name) AS layout_name, lower(access_kind) AS kind
  FROM (SELECT DISTINCT ON (access_id) * FROM table_access))
"""

ACCESS_USAGE_SQL = _NORMALISED + """
SELECT database_name, schema_name, table_name, layout_name,
       count(*) FILTER (WHERE kind = 'seek') AS seeks, count(*) FILTER (WHERE kind = 'scan') AS scans,
       count(*) FILTER (WHERE kind = 'lookup') AS lookups, count(*) FILTER (WHERE kind = 'update') AS updates,
       count(*) AS total,
       max(accessed_at) FILTER (WHERE kind = 'seek') AS last_seek, max(accessed_at) FILTER (WHERE kind = 'scan') AS last_scan,
       max(accessed_at) FILTER (WHERE kind = 'lookup') AS last_lookup, max(accessed_at) FILTER (WHERE kind = 'update') AS last_update
FROM a GROUP BY ALL
"""

ACCESS_USAGE_DAILY_SQL = _NORMALISED + """
SELECT CAST(accessed_at AS DATE) AS day, database_name, schema_name, table_name,
       count(*) FILTER (WHERE kind = 'seek') AS seeks, count(*) FILTER (WHERE kind = 'scan') AS scans,
       count(*) FILTER (WHERE kind = 'lookup') AS lookups, count(*) FILTER (WHERE kind = 'update') AS updates,
       CAST(sum(rows_touched) AS BIGINT) AS rows_touched
FROM a GROUP BY ALL
"""

HOT_TABLES_SQL = _NORMALISED + """
, per AS (SELECT database_name, schema_name, table_name, count(*) AS accesses FROM a GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY database_name ORDER BY accesses DESC, schema_name, table_name) AS INTEGER) AS rank,
             accesses / sum(accesses) OVER (PARTITION BY database_name) AS share FROM per)
SELECT database_name, rank, schema_name, table_name, accesses, share FROM r WHERE rank <= 5
"""

UNUSED_LAYOUTS_SQL = _NORMALISED + """
SELECT database_name, schema_name, table_name, layout_name,
       count(*) FILTER (WHERE kind = 'update') AS updates, max(accessed_at) FILTER (WHERE kind = 'update') AS last_update
FROM a WHERE layout_name IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE kind = 'update') >= 1 AND count(*) FILTER (WHERE kind IN ('seek', 'scan', 'lookup')) = 0
"""

ACCESS_UNKNOWN_TABLES_SQL = _NORMALISED + """
SELECT database_name, schema_name, table_name, count(*) AS accesses, min(accessed_at) AS first_access, max(accessed_at) AS last_access
FROM a
WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_columns c WHERE lower(c.database_name) = a.database_name
                  AND lower(c.schema_name) = a.schema_name AND lower(c.table_name) = a.table_name)
GROUP BY ALL
"""
