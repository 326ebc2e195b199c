"""Jobs over the monitoring tables as a whole: rebuilding all of them in one step, holding their
values to the declared shapes, and publishing new content only if its keys and parents hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators.constraints import foreign_key_orphans, value_problems
from fleetcare.operators.identity import assign_identity
from fleetcare.plans.catalog import IMPACT_NAMES, impacted_objects_from
from fleetcare.plans.fleet import missing_databases
from fleetcare.plans.storage import database_assessment_from, database_space_from, fragmentation_from, table_space_from
from fleetcare.plans.workload import execution_details_from, execution_summary_from
from fleetcare.session import run_dir, shared_dir
from fleetcare.sources.snapshot import each_table
from fleetcare.sources.store import TableState, TableStore
from fleetcare.sources.tables import read_table

# ---------------------------------------------------------------- rebuilding all tables

#: Each monitoring table with the column whose sum describes it.
REBUILT = {
    "execution_details": "exec_count", "execution_summary": "exec_count", "database_space": "data_size", "table_space": "used",
    "fragmentation_history": "size_mb", "database_assessment": "size_mb", "impacted_objects": None, "registered_databases": None,
}
RAW_INPUTS = ["trace_log", "table_access", "file_inventory", "db_inventory", "db_registry", "object_defs"]


def rebuild_monitoring(store: TableStore, raw: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the eight monitoring tables from the raw inputs and publish all of them at once.

    ``raw`` holds the tables of ``RAW_INPUTS``. Every table space row carries the ``space_id`` of its
    database's row. Tables are written side by side; if one fails, its error is raised and all eight
    keep their earlier content. Returns one row per table: its name, rows and describing total."""
    shared_dir(store.spark)
    files, registry = raw["file_inventory"], raw["db_registry"]
    space = assign_identity(database_space_from(files), "space_id", ["database_name"])
    new = missing_databases(raw["trace_log"], registry)
    content: dict[str, Callable[[], DataFrame]] = {
        "execution_details": lambda: execution_details_from(raw["trace_log"]),
        "execution_summary": lambda: execution_summary_from(raw["trace_log"]),
        "database_space": lambda: space,
        "table_space": lambda: table_space_from(files).join(space.select("database_name", F.col("space_id").alias("database_space_id")), "database_name"),
        "fragmentation_history": lambda: fragmentation_from(files, raw["table_access"]),
        "database_assessment": lambda: database_assessment_from(raw["db_inventory"], files),
        "impacted_objects": lambda: impacted_objects_from(raw["object_defs"], IMPACT_NAMES),
        "registered_databases": lambda: registry.select("database_name", F.lit(False).alias("added")).unionByName(new.withColumn("added", F.lit(True))),
    }

    def write(name: str) -> TableState:
        return store.prepare(name, content[name]())

    store.publish_together(dict(zip(content, each_table(write, list(content)))))
    report = None
    for name, column in REBUILT.items():
        total = F.sum(column).cast("double") if column else F.lit(None).cast("double")
        row = store.read(name).agg(F.count(F.lit(1)).alias("row_count"), total.alias("total")).select(F.lit(name).alias("table_name"), "row_count", "total")
        report = row if report is None else report.unionByName(row)
    return report


def monitoring_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All monitoring tables rebuilt from the raw inputs in a new store."""
    return rebuild_monitoring(TableStore(spark, run_dir(spark, "monitoring")), {n: read_table(spark, tables_dir, n) for n in RAW_INPUTS})


# ---------------------------------------------------------------- declared shapes

NAME_LIMIT = 128
SPACE = (18, 2)
#: Declared text lengths, required columns and number ranges, and the columns that name a row.
SHAPES: dict[str, dict] = {
    "access_grants": {"key": ["user_name", "database_name"], "required": ["user_name", "database_name"], "limits": {"user_name": NAME_LIMIT, "database_name": NAME_LIMIT, "access_type": 50}},
    "db_registry": {"key": ["database_name"], "required": ["database_name"], "limits": {"database_name": NAME_LIMIT}},
    "retention_rules": {"key": ["rule_id"], "limits": {"database_name": NAME_LIMIT, "table_name": NAME_LIMIT, "filter_column": NAME_LIMIT}},
    "db_inventory": {"key": ["database_name"], "limits": {"server_name": 100, "database_name": 100, "server_version": 100, "server_edition": 100, "compatibility": 50, "status": 50}},
    "database_space_history": {"key": ["space_id"], "limits": {"database_name": NAME_LIMIT}, "decimals": {"reserved": SPACE, "data_size": SPACE, "unused": SPACE}},
    "table_space_history": {
        "key": ["table_space_id"], "limits": {"database_name": NAME_LIMIT, "schema_name": NAME_LIMIT, "table_name": NAME_LIMIT},
        "decimals": {"row_count": (18, 0), "reserved": SPACE, "used": SPACE, "unused": SPACE},
    },
}


def declared_shape_check_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of the given tables that does not fit the declared shape, with its table, row and
    problem. A row with several such values gives several rows; repeated rows count each."""
    found = None
    for name, df in tables.items():
        shape = SHAPES[name]
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in shape["key"]]) if len(shape["key"]) > 1 else F.col(shape["key"][0]).cast("string")
        rows = value_problems(df, key, shape.get("required", []), shape["limits"], shape.get("decimals")).select(F.lit(name).alias("table_name"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


def declared_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return declared_shape_check_from({n: read_table(spark, tables_dir, n) for n in SHAPES})


# ---------------------------------------------------------------- publishing checked loads

#: Tables by their primary key; the parent table and key that a column refers to. Parents come first.
PRIMARY_KEYS = {
    "trace_log": ["trace_id"], "table_access": ["access_id"], "access_grants": ["user_name", "database_name"], "db_registry": ["database_name"],
    "retention_rules": ["rule_id"], "logged_executions": ["log_id"], "upkeep_runs": ["run_id"], "database_space_history": ["space_id"], "table_space_history": ["table_space_id"],
}
PARENTS = {"table_space_history": ("database_space_id", "database_space_history", "space_id")}
LOAD_SCHEMA = "table_name string, row_count bigint, key_violations bigint, orphans bigint, published boolean, readable_rows bigint"


def publish_checked(store: TableStore, loads: dict[str, DataFrame]) -> DataFrame:
    """Replace each table by its load if the load's keys are unique and not null and its parents
    exist; otherwise the earlier table stays readable and the other loads go on.

    The rows are written first, and the written rows are checked and published as they are. Parents are
    looked up in the parent table as it stands after its own load. Returns one row per load."""
    out = []
    for name in sorted(loads, key=lambda n: n in PARENTS):
        state, keys = store.prepare(name, loads[name]), PRIMARY_KEYS[name]
        rows = store.read_batches(name, state.schema, state.batches)
        has_null = F.greatest(*[F.col(k).isNull() for k in [*keys, keys[0]]])
        counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count_if((F.col("n") > 1) | has_null).alias("bad")
        ).first()
        orphans = 0
        if name in PARENTS:
            column, parent, key = PARENTS[name]
            orphans = foreign_key_orphans(rows.select(column), store.read(parent).select(F.col(key).alias(column)), [column]).count()
        good = counts["bad"] == 0 and orphans == 0
        if good:
            store.publish_together({name: state})
        out.append((name, int(counts["rows"]), int(counts["bad"]), orphans, good, int(counts["rows"]) if good else store.read(name).count()))
    return store.spark.createDataFrame(out, LOAD_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _shape_sql() -> str:
    parts = []
    for name, shape in SHAPES.items():
        key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in shape["key"])
        checks = [(c, f"{c} IS NULL", "null") for c in shape.get("required", [])]
        checks += [(c, f"length({c}) + length(regexp_replace({c}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')) > {n}", "too_long") for c, n in shape["limits"].items()]
        checks += [(c, f"TRY_CAST({c} AS DECIMAL({p},{s})) IS NULL AND {c} IS NOT NULL", "out_of_range") for c, (p, s) in shape.get("decimals", {}).items()]
        parts += [f"SELECT '{name}' AS table_name, {key} AS row_key, '{c}' AS column_name, '{problem}' AS problem FROM {name} WHERE {bad}" for c, bad, problem in checks]
    return "\nUNION ALL ".join(parts)


DECLARED_SHAPE_SQL = _shape_sql()
