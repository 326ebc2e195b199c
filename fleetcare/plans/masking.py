"""Masking jobs: masked views of the trace, access log and customers, checks of the masking
rules, and a check that masked logins still join across tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.functions.masking import mask_decimal, mask_integer, mask_text, mask_texts, spread_for_cpu
from fleetcare.functions.names import fold, lower
from fleetcare.sources.tables import read_table

MASK_KEY = "k"
MASK_KINDS = ("alphanumeric", "integer", "decimal")
KEY_COLUMNS = ("trace_id", "access_id", "c_custkey")


def mask_text_columns_from(trace: DataFrame, key: str = MASK_KEY) -> DataFrame:
    """Login, OS user and host of every trace row, masked (repeats kept)."""
    cols = ["login_name", "os_user", "host_name"]
    return mask_texts(spread_for_cpu(trace.select("trace_id", *cols)), cols, key)


def mask_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_text_columns_from(read_table(spark, tables_dir, "trace_log"))


def mask_integer_columns_from(access: DataFrame, key: str = MASK_KEY) -> DataFrame:
    """rows_touched of every access row, masked keeping sign and digit count."""
    return access.select("access_id", mask_integer("rows_touched", key).alias("rows_touched"))


def mask_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_integer_columns_from(read_table(spark, tables_dir, "table_access"))


def mask_decimal_columns_from(customer: DataFrame, key: str = MASK_KEY) -> DataFrame:
    """Customer account balances as DECIMAL(18,2), masked on their unscaled digits."""
    return customer.select("c_custkey", mask_decimal("c_acctbal", key, 18, 2).alias("c_acctbal"))


def mask_decimal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_decimal_columns_from(read_table(spark, tables_dir, "customer"))


def column_kinds(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, category) for the given tables' schemas: 'text', 'integer', 'numeric'
    (decimals and floating point) or 'other'. Only schema metadata is touched."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for t, df in tables.items():
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StringType):
                cat = "text"
            elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
                cat = "integer"
            elif isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
                cat = "numeric"
            else:
                cat = "other"
            rows.append((t, f.name, cat))
    return spark.createDataFrame(rows, "t string, c string, category string")


def mask_rule_check_from(rules: DataFrame, tables: dict[str, DataFrame], key_columns=KEY_COLUMNS) -> DataFrame:
    """Status of each masking rule: unknown table or column, bad kind, a key column, a kind
    that does not fit the column's type, or ok."""
    kinds = column_kinds(tables)
    known_tables = kinds.select(fold("t").alias("__t")).distinct().withColumn("__tk", F.lit(True))
    cols = kinds.select(fold("t").alias("__t"), fold("c").alias("__c"), "category")
    r = rules.withColumn("__t", fold("table_name")).withColumn("__c", fold("column_name")).withColumn("__k", lower("mask_kind"))
    r = r.join(known_tables, "__t", "left").join(cols, ["__t", "__c"], "left")
    status = (
        F.when(F.col("__tk").isNull(), "unknown_table")
        .when(F.col("category").isNull(), "unknown_column")
        .when(F.col("__k").isNull() | ~F.col("__k").isin(*MASK_KINDS), "bad_kind")
        .when(F.col("__k").isin("integer", "decimal") & F.col("__c").isin(*key_columns), "key_column")
        .when(
            ((F.col("__k") == "alphanumeric") & (F.col("category") != "text"))
            | ((F.col("__k") == "integer") & (F.col("category") != "integer"))
            | ((F.col("__k") == "decimal") & ~F.col("category").isin("integer", "numeric")),
            "type_mismatch",
        )
        .otherwise("ok")
    )
    return r.select("table_name", "column_name", "mask_kind", status.alias("status"))


def mask_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {n: read_table(spark, tables_dir, n) for n in ("trace_log", "table_access", "access_grants", "customer")}
    return mask_rule_check_from(read_table(spark, tables_dir, "mask_rules"), tables)


def masked_join_consistency_from(trace: DataFrame, access: DataFrame, grants: DataFrame, key: str = MASK_KEY) -> DataFrame:
    """Per masked login: rows carrying it in each table and how many originals map to it.

    Rows are first counted per original value (map-side combine), so the mask runs once per
    distinct login rather than once per row."""
    parts = [
        trace.groupBy(F.col("login_name").alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit("trace")),
        access.groupBy(F.col("login_name").alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit("access")),
        grants.groupBy(F.col("user_name").alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit("grant")),
    ]
    per = reduce(DataFrame.unionByName, parts).filter(F.col("v").isNotNull())
    per = per.withColumn("masked_login", mask_text("v", key))
    return per.groupBy("masked_login").agg(
        F.coalesce(F.sum(F.when(F.col("src") == "trace", F.col("n"))), F.lit(0)).cast("long").alias("trace_rows"),
        F.coalesce(F.sum(F.when(F.col("src") == "access", F.col("n"))), F.lit(0)).cast("long").alias("access_rows"),
        F.coalesce(F.sum(F.when(F.col("src") == "grant", F.col("n"))), F.lit(0)).cast("long").alias("grant_rows"),
        F.countDistinct("v").alias("originals"),
    )


def masked_join_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return masked_join_consistency_from(*[read_table(spark, tables_dir, n) for n in ("trace_log", "table_access", "access_grants")])


def masking_projection(df: DataFrame, table: str, rules: list[tuple[str, str, str]], key: str, kinds=("alphanumeric", "integer")) -> tuple[DataFrame, list[str]]:
    """Apply every matching rule (table and column equal ignoring case and trailing spaces,
    kind among ``kinds``) to ``df`` in one projection. Returns the masked frame and the sorted
    lower-case names of the masked columns."""
    by_col: dict[str, str] = {}
    for t, c, k in rules:
        if t is None or c is None or k is None:
            continue
        if t.rstrip().lower() != table.lower():
            continue
        kind = k.lower()
        if kind not in kinds:
            continue
        for f in df.schema.fields:
            if f.name.lower() == c.rstrip().lower():
                by_col.setdefault(f.name, kind)
    texts = [f.name for f in df.schema.fields if by_col.get(f.name) == "alphanumeric" and isinstance(f.dataType, T.StringType)]
    cols = []
    for f in df.schema.fields:
        kind = by_col.get(f.name)
        if f.name in texts:
            cols.append(F.col(f.name))
        elif kind == "integer" and isinstance(f.dataType, (T.IntegerType, T.LongType)):
            largest = 2_147_483_647 if isinstance(f.dataType, T.IntegerType) else 9_223_372_036_854_775_807
            cols.append(mask_integer(f.name, key, largest).cast(f.dataType).alias(f.name))
        elif kind == "decimal" and isinstance(f.dataType, T.DecimalType):
            cols.append(mask_decimal(f.name, key, f.dataType.precision, f.dataType.scale).alias(f.name))
        else:
            by_col.pop(f.name, None)
            cols.append(F.col(f.name))
    if texts:
        df = spread_for_cpu(df)
    return mask_texts(df.select(*cols), texts, key), sorted(c.lower() for c in by_col)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

MASK_INTEGER_SQL = """
WITH x AS (SELECT access_id, rows_touched AS v, CAST(rows_touched AS VARCHAR) AS t FROM table_access),
p AS (SELECT *, length(ltrim(t, '-')) AS d FROM x),
q AS (SELECT *, CASE WHEN d = 1 THEN CAST(0 AS HUGEINT) ELSE CAST(10 ** (d - 1) AS HUGEINT) END AS lo,
             least(CAST(10 ** d AS HUGEINT) - 1, CAST(9223372036854775807 AS HUGEINT)) AS hi,
             CAST(('0x' || substr(sha256('k:' || t), 1, 15)) AS HUGEINT) AS h FROM p)
SELECT access_id, CAST(CASE WHEN v IS NULL THEN NULL WHEN v < 0 THEN -(lo + h % (hi - lo + 1)) ELSE lo + h % (hi - lo + 1) END AS BIGINT) AS rows_touched
FROM q
"""
