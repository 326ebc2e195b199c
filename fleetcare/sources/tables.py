"""Declared shapes of the fleet's monitoring tables and a reader that applies them.

Reading with a declared schema keeps types stable across files and skips schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACE_LOG = _schema(
    ("trace_id", L), ("event_class", S), ("statement_text", S), ("application", S),
    ("database_id", I), ("database_name", S), ("object_name", S), ("login_name", S),
    ("os_user", S), ("host_name", S), ("server_name", S), ("start_time", TS), ("end_time", TS),
    ("duration_us", L), ("cpu_ms", L), ("reads", L), ("writes", L), ("row_count", L),
    ("captured_at", TS),
)
TABLE_ACCESS = _schema(
    ("access_id", L), ("accessed_at", TS), ("server_name", S), ("database_name", S),
    ("schema_name", S), ("table_name", S), ("layout_name", S), ("access_kind", S),
    ("login_name", S), ("rows_touched", L),
)
FILE_INVENTORY = _schema(
    ("file_path", S), ("database_name", S), ("schema_name", S), ("table_name", S),
    ("size_bytes", L), ("row_count", L), ("modified_at", TS), ("listed_at", TS),
)
CATALOG_COLUMNS = _schema(
    ("database_name", S), ("schema_name", S), ("table_name", S), ("table_type", S),
    ("column_name", S), ("ordinal", I), ("data_type", S), ("max_length", I),
    ("numeric_precision", I), ("numeric_scale", I), ("is_nullable", B), ("is_identity", B),
)
OBJECT_DEFS = _schema(
    ("database_name", S), ("schema_name", S), ("object_name", S), ("object_type", S),
    ("definition", S), ("modified_at", TS),
)
ACCESS_GRANTS = _schema(
    ("user_name", S), ("database_name", S), ("access_type", S), ("valid_from", TS), ("valid_to", TS),
)
DB_REGISTRY = _schema(("database_name", S))
DB_INVENTORY = _schema(
    ("database_name", S), ("server_name", S), ("database_id", I), ("compatibility", S),
    ("status", S), ("server_version", S), ("server_edition", S), ("recovery_model", S),
    ("created_at", TS),
)
RETENTION_RULES = _schema(
    ("rule_id", L), ("database_name", S), ("table_name", S), ("filter_column", S),
    ("months_to_keep", I), ("min_table_mb", I),
)
PURGE_LIST = _schema(("schema_name", S), ("table_name", S))
MASK_RULES = _schema(("table_name", S), ("column_name", S), ("mask_kind", S))
LOGGED_EXECUTIONS = _schema(
    ("log_id", L), ("trace_id", L), ("database_name", S), ("object_name", S), ("start_time", TS),
    ("cpu_ms", L), ("reads", L), ("writes", L), ("inserted_at", TS),
)
DATABASE_SPACE_HISTORY = _schema(
    ("space_id", L), ("database_name", S), ("reserved", T.DoubleType()), ("data_size", T.DoubleType()),
    ("unused", T.DoubleType()), ("recorded_at", TS),
)
TABLE_SPACE_HISTORY = _schema(
    ("table_space_id", L), ("database_space_id", L), ("database_name", S), ("schema_name", S), ("table_name", S),
    ("row_count", L), ("reserved", T.DoubleType()), ("used", T.DoubleType()), ("unused", T.DoubleType()), ("recorded_at", TS),
)
CUSTOMER = _schema(
    ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", T.DoubleType()),
    ("c_mktsegment", S),
)

DECLARED: dict[str, T.StructType] = {
    "trace_log": TRACE_LOG,
    "table_access": TABLE_ACCESS,
    "file_inventory": FILE_INVENTORY,
    "catalog_columns": CATALOG_COLUMNS,
    "object_defs": OBJECT_DEFS,
    "access_grants": ACCESS_GRANTS,
    "db_registry": DB_REGISTRY,
    "db_inventory": DB_INVENTORY,
    "retention_rules": RETENTION_RULES,
    "purge_list": PURGE_LIST,
    "mask_rules": MASK_RULES,
    "logged_executions": LOGGED_EXECUTIONS,
    "database_space_history": DATABASE_SPACE_HISTORY,
    "table_space_history": TABLE_SPACE_HISTORY,
    "customer": CUSTOMER,
}

# The tools database's own log tables, as the column catalog lists them under schema 'ops'.
TOOLS_DATABASE = "opsmeta"
TOOLS_SCHEMA = "ops"
TOOLS_TABLES = ("trace_log", "table_access", "retention_rules", "file_inventory")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir``; declared tables get their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))
