"""Creating empty tables in the session's catalog from a stored column catalog, and reading the live
catalog back as relations in the same shape."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERVER_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "nvarchar": T.StringType(), "varchar": T.StringType(), "char": T.StringType(),
    "float": T.DoubleType(), "bit": T.BooleanType(), "date": T.DateType(), "datetime": T.TimestampNTZType(),
}
TABLES = "database_name string, schema_name string, table_name string, table_type string"
COLUMNS = "schema_name string, table_name string, column_name string, ordinal int, column_type string, is_nullable boolean, is_identity boolean"


def spark_type(data_type: str, precision: int | None, scale: int | None) -> T.DataType:
    if data_type == "decimal":
        return T.DecimalType(18 if precision is None else precision, 0 if scale is None else scale)
    return SERVER_TYPES[data_type]


def create_tables(spark: SparkSession, columns: DataFrame, database: str, prefix: str) -> str:
    """Create every table of ``database`` without rows in the namespace ``prefix`` + ``database``,
    which is returned. ``columns`` is a stored column catalog; views are left out.

    Tables that are there with the same columns stay, so a run can be repeated; other columns under
    the same name are an error. Only the columns of this one database reach the driver."""
    target = f"{prefix}{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.replace('`', '``')}`")
    tables: dict[tuple[str, str], list] = {}
    for r in columns.filter((F.col("database_name") == database) & (F.col("table_type") != "VIEW")).orderBy("schema_name", "table_name", "ordinal").collect():
        tables.setdefault((r["schema_name"], r["table_name"]), []).append(r)
    for (schema_name, table_name), found in tables.items():
        # The catalog keeps no NOT NULL for file tables, so each column carries the mark itself.
        schema = T.StructType([
            T.StructField(r["column_name"], spark_type(r["data_type"], r["numeric_precision"], r["numeric_scale"]), True, {"identity": r["is_identity"], "nullable": r["is_nullable"]})
            for r in found
        ])
        name = f"`{target.replace('`', '``')}`.`{f'{schema_name}__{table_name}'.replace('`', '``')}`"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, source="parquet", schema=schema, description=json.dumps([schema_name, table_name]))
        elif spark.table(name).schema != schema:
            raise ValueError(f"{name} exists with other columns")
    return target


def live_catalog(spark: SparkSession, namespace: str) -> tuple[DataFrame, DataFrame]:
    """The tables of a namespace and their columns as the session's catalog reports them, under the
    names they have in the database they were created from."""
    tables, columns = [], []
    for t in spark.catalog.listTables(f"`{namespace.replace('`', '``')}`"):
        if t.isTemporary:
            continue
        schema_name, table_name = json.loads(t.description)
        tables.append((namespace, schema_name, table_name, "VIEW" if t.tableType == "VIEW" else "BASE TABLE"))
        for i, f in enumerate(spark.table(f"`{namespace.replace('`', '``')}`.`{t.name.replace('`', '``')}`").schema, 1):
            columns.append((schema_name, table_name, f.name, i, f.dataType.simpleString().upper(), f.metadata["nullable"], f.metadata["identity"]))
    return spark.createDataFrame(tables, TABLES), spark.createDataFrame(columns, COLUMNS)
