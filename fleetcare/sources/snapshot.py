"""Labelled, compressed snapshots of a database's tables and their restore.

Layout: ``<root>/<database>/gen-000001-<attempt>/<table>/`` holds one Parquet folder per table and
the newest ``_manifest.<number>.json`` names the current generation with each table's schema,
row count, identity column and next id. A new snapshot writes a new generation and publishes
its manifest only after every table is written, so a stopped run leaves the previous snapshot
readable. The previous generation is then no longer referenced (retired) but left on disk.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.sources import fs
from fleetcare.sources.store import TableStore

MANIFEST_SCHEMA = "table_name string, row_count bigint, column_count int, identity_column string, next_id bigint, label string"


@dataclass
class SnapshotTable:
    df: DataFrame
    identity_column: str | None = None


TABLE_JOBS = 4


def each_table(fn, items: list, workers: int = TABLE_JOBS) -> list:
    """``fn`` over ``items`` with up to ``workers`` tables in flight at once, in input order.

    Each table is its own Spark job; running a few side by side keeps the cluster busy while
    small tables finish, and a large table's job still spreads over every executor. The first
    exception is raised once the running jobs end."""
    if len(items) <= 1 or workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def _folder(root: str, database: str) -> str:
    return f"{root.rstrip('/')}/{database}"


def read_manifest(spark: SparkSession, root: str, database: str) -> dict | None:
    text = fs.newest(spark, _folder(root, database), "_manifest")
    return json.loads(text) if text else None


def snapshot_write(spark: SparkSession, tables: dict[str, SnapshotTable], root: str, database: str, label: str, compression: str = "zstd") -> DataFrame:
    """Write a full snapshot of ``tables`` as a new generation and publish its manifest.

    Row counts and identity maxima are observed while the rows are written, so each table is
    read once."""
    if not database:
        raise ValueError("a database name is required")
    old = read_manifest(spark, root, database)
    gen = (old["generation"] if old else 0) + 1
    base = f"{_folder(root, database)}/gen-{gen:06d}-{uuid.uuid4().hex}"

    def write_one(item: tuple[str, SnapshotTable]) -> dict:
        name, t = item
        obs = Observation(f"snapshot_{name}_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if t.identity_column:
            metrics.append(F.max(F.col(t.identity_column)).cast("long").alias("hw"))
        path = f"{base}/{name}"
        t.df.observe(obs, *metrics).write.mode("errorifexists").option("compression", compression).parquet(path)
        m = obs.get
        hw = m.get("hw")
        next_id = None if not t.identity_column else (1 if hw is None else int(hw) + 1)
        return {
            "table_name": name, "path": path, "schema": t.df.schema.jsonValue(),
            "row_count": int(m["rows"]), "column_count": len(t.df.columns),
            "identity_column": t.identity_column, "next_id": next_id,
        }

    entries = each_table(write_one, list(tables.items()))
    manifest = {
        "database": database, "label": label, "generation": gen, "compression": compression,
        "tables": entries, "retired": (old.get("retired", []) + [old["generation"]]) if old else [],
    }
    fs.publish(spark, _folder(root, database), "_manifest", json.dumps(manifest, sort_keys=True))
    return manifest_frame(spark, manifest)


def manifest_frame(spark: SparkSession, manifest: dict) -> DataFrame:
    rows = [
        (e["table_name"], e["row_count"], e["column_count"], e["identity_column"], e["next_id"], manifest["label"])
        for e in manifest["tables"]
    ]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def snapshot_read(spark: SparkSession, root: str, database: str, table: str) -> DataFrame:
    """One table of the current snapshot, read with its recorded schema."""
    m = read_manifest(spark, root, database)
    if m is None:
        raise FileNotFoundError(f"no snapshot of {database} under {root}")
    for e in m["tables"]:
        if e["table_name"] == table:
            return spark.read.schema(T.StructType.fromJson(e["schema"])).parquet(e["path"])
    raise KeyError(table)


def checksum_columns(df: DataFrame) -> list:
    cols = [F.col(c) for c in df.columns]
    return [
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce(F.sum(F.hash(*cols).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("h2"),
    ]


def checksum(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint of a multiset of rows: the row count and the sums of two
    independent 64-bit row hashes. One pass, no shuffle."""
    return df.agg(*checksum_columns(df))


RESTORE_SCHEMA = "source_table string, target_table string, rows_expected bigint, rows_loaded bigint, matches boolean"


def snapshot_restore(
    spark: SparkSession,
    root: str,
    database: str,
    target: TableStore,
    prefix: str = "",
    replace: bool = False,
    transform=None,
) -> DataFrame:
    """Load every table of the current snapshot into ``target`` as prefix + name.

    Fails before writing anything if a target exists and ``replace`` is false. ``transform``
    (table name, DataFrame) -> DataFrame is applied on the way in, so masked data is the only
    data the target ever publishes. Each target keeps the manifest's next id. Loaded row counts
    are checked against the manifest; ``matches`` compares row checksums of target and
    snapshot (or of the transformed snapshot)."""
    m = read_manifest(spark, root, database)
    if m is None:
        raise FileNotFoundError(f"no snapshot of {database} under {root}")
    names = [e["table_name"] for e in m["tables"]]
    if not replace:
        existing = [prefix + n for n in names if target.exists(prefix + n)]
        if existing:
            raise FileExistsError(f"targets exist: {existing}")

    def load_one(e: dict) -> tuple:
        src = spark.read.schema(T.StructType.fromJson(e["schema"])).parquet(e["path"])
        if transform is not None:
            src = transform(e["table_name"], src)
        props = {"identity_column": e["identity_column"], "next_id": e["next_id"], "restored_from": f"{database}@{m['generation']}"}
        # The checksum of what is written is observed during the write itself, so the
        # (possibly masked) source is computed once.
        obs = Observation(f"restore_{e['table_name']}_{uuid.uuid4().hex}")
        target.replace(prefix + e["table_name"], src.observe(obs, *checksum_columns(src)), properties=props)
        loaded = target.read(prefix + e["table_name"])
        a = checksum(loaded).collect()[0]
        w = obs.get
        b = (w["n"], w["h1"], w["h2"])
        if a["n"] != e["row_count"]:
            raise RuntimeError(f"{prefix + e['table_name']}: loaded {a['n']} rows, manifest says {e['row_count']}")
        return (e["table_name"], prefix + e["table_name"], e["row_count"], int(a["n"]), tuple(int(x) for x in a) == tuple(int(x) for x in b))

    rows = each_table(load_one, m["tables"])
    return spark.createDataFrame(rows, RESTORE_SCHEMA)
