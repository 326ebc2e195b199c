"""A folder of Parquet tables that can be replaced, appended to and emptied safely.

Each table lives in ``<root>/<name>/``. Its rows are in generation folders (``g000001/``,
each holding one or more batch folders), and the newest ``_table.<number>.json`` names the
current generation, its batches, the schema and table properties such as the identity counter.
A change writes its rows to a folder of its own first and then publishes a new metadata file, so
a reader always sees the previous or the next state, and a write that failed or was stopped can
be run again.
Earlier generations are left in place (unreferenced) rather than deleted.

Several tables can change in one step: their rows are written first, and then one
``_together.<number>.json`` in the store's folder holds the new metadata of all of them. For each
table, the metadata with the higher number counts, whether it came alone or together with others.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.sources import fs


DAY = "stored_day"  # names the folders of tables that are kept by day


@dataclass
class TableState:
    generation: int
    batches: list[str]
    schema: T.StructType
    properties: dict


class TableStore:
    def __init__(self, spark: SparkSession, root: str, compression: str = "zstd"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compression = compression

    # -------------------------------------------------------------- metadata
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _together(self) -> dict:
        """Metadata that was published for several tables at once, with its number for each."""
        text = fs.newest(self.spark, self.root, "_together")
        return json.loads(text) if text else {}

    def state(self, name: str) -> TableState | None:
        m = self._together().get(name)
        if not m or m["version"] <= fs.newest_version(self.spark, self.path(name), "_table"):
            text = fs.newest(self.spark, self.path(name), "_table")
            m = json.loads(text) if text else None
        return TableState(m["generation"], m["batches"], T.StructType.fromJson(m["schema"]), m.get("properties", {})) if m else None

    def _body(self, st: TableState) -> dict:
        return {"generation": st.generation, "batches": st.batches, "schema": st.schema.jsonValue(), "properties": st.properties}

    def _publish(self, name: str, st: TableState) -> None:
        after = self._together().get(name, {}).get("version", 0)
        fs.publish(self.spark, self.path(name), "_table", json.dumps(self._body(st), sort_keys=True), after)

    def publish_together(self, states: dict[str, TableState]) -> None:
        """Make prepared states the current ones of all their tables in a single step."""
        known = self._together()
        for name, st in states.items():
            version = max(known.get(name, {}).get("version", 0), fs.newest_version(self.spark, self.path(name), "_table")) + 1
            known[name] = self._body(st) | {"version": version}
        fs.publish(self.spark, self.root, "_together", json.dumps(known, sort_keys=True))

    def exists(self, name: str) -> bool:
        return self.state(name) is not None

    def tables(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self.root) if not n.startswith("_") and self.exists(n)]

    def properties(self, name: str) -> dict:
        st = self.state(name)
        return dict(st.properties) if st else {}

    def set_properties(self, name: str, **props) -> None:
        st = self.state(name)
        if st is None:
            raise KeyError(name)
        st.properties.update(props)
        self._publish(name, st)

    # -------------------------------------------------------------- rows
    def read(self, name: str) -> DataFrame:
        st = self.state(name)
        if st is None:
            raise KeyError(f"table {name} does not exist in {self.root}")
        return self.read_batches(name, st.schema, st.batches)

    def read_batches(self, name: str, schema: T.StructType, batches: list[str]) -> DataFrame:
        """The rows of some batches of a table."""
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path(name)}/{b}" for b in batches])

    def file_listing(self, name: str) -> DataFrame:
        """One row per data file of the table's current generation: file_path, size_bytes,
        modified_at and row_count. Sizes come from a ``binaryFile`` listing that never reads
        file contents; row counts from a scan of no columns grouped by the file the row came
        from. A file with no rows has no row to count and gets 0."""
        st = self.state(name)
        if st is None:
            raise KeyError(f"table {name} does not exist in {self.root}")
        schema = "file_path string, size_bytes bigint, modified_at timestamp_ntz, row_count bigint"
        if not st.batches:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/{b}" for b in st.batches]
        listing = (
            self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
            .load(paths)
            .select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
        )
        counts = self.read(name).select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        return listing.join(counts, "file_path", "left").select(
            "file_path", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
            F.coalesce(F.col("row_count"), F.lit(0).cast("long")).alias("row_count"),
        )

    def _write_batch(self, name: str, df: DataFrame, folder: str) -> None:
        df.write.mode("errorifexists").option("compression", self.compression).parquet(f"{self.path(name)}/{folder}")

    def _write_split(self, name: str, df: DataFrame, folder: str, label: str, key: Column) -> list[str]:
        """Write ``df`` as one batch for each value of ``key``, in folders ``<label>=<value>``."""
        split = df.withColumn(label, key).hint("rebalance", label)
        split.write.mode("errorifexists").option("compression", self.compression).partitionBy(label).parquet(f"{self.path(name)}/{folder}")
        return [f"{folder}/{n}" for n in fs.list_names(self.spark, f"{self.path(name)}/{folder}") if n.startswith(f"{label}=")]

    def replace(self, name: str, df: DataFrame, properties: dict | None = None, keep_properties: bool = True) -> TableState:
        """Make ``df`` the table's content as a new generation, then publish it."""
        st = self.prepare(name, df, properties, keep_properties)
        self._publish(name, st)
        return st

    def prepare(self, name: str, df: DataFrame, properties: dict | None = None, keep_properties: bool = True) -> TableState:
        """Write ``df`` as the table's next generation without publishing it."""
        old = self.state(name)
        gen = (old.generation if old else 0) + 1
        folder = f"g{gen:06d}/b-{uuid.uuid4().hex}"
        self._write_batch(name, df, folder)
        props = dict(old.properties) if (old and keep_properties) else {}
        props.update(properties or {})
        return TableState(gen, [folder], df.schema, props)

    def prepare_days(self, name: str, df: DataFrame, column: str, properties: dict | None = None) -> TableState:
        """Write ``df`` in place of the table's rows of the same days, without publishing it.

        ``column`` is a date or timestamp. Such a table has one batch for each day, so that a day is
        replaced by exchanging its batch while the files of other days stay as they are. Rows of a
        table that was not yet kept by day are sorted into days once."""
        old = self.state(name) or TableState(0, [], df.schema, {})
        df = df.select(*[c.name for c in old.schema.fields])
        day = F.coalesce(F.to_date(column).cast("string"), F.lit("none"))
        mixed = [b for b in old.batches if f"/{DAY}=" not in b]
        if mixed:
            rows = self.read_batches(name, old.schema, mixed)
            days = df.select(day.alias(DAY)).distinct()
            df = rows.withColumn(DAY, day).join(days, DAY, "left_anti").drop(DAY).unionByName(df)
        generation = max(old.generation, 1)
        folder = f"g{generation:06d}/b-{uuid.uuid4().hex}"
        new = self._write_split(name, df, folder, DAY, day)
        days = {b.rsplit("/", 1)[1] for b in new}
        kept = [b for b in old.batches if b not in mixed and b.rsplit("/", 1)[1] not in days]
        return TableState(generation, kept + new, old.schema, old.properties | (properties or {}))

    def replace_days(self, name: str, df: DataFrame, column: str, properties: dict | None = None) -> TableState:
        """Replace the table's rows of the days that ``df`` has, and publish the result."""
        st = self.prepare_days(name, df, column, properties)
        self._publish(name, st)
        return st

    def append(self, name: str, df: DataFrame, properties: dict | None = None, split: tuple[str, Column] | None = None) -> TableState:
        """Add ``df``'s rows as a new batch of the current generation; the batch and any
        property changes (such as an id counter or load mark) are published together. ``split``
        (a label and an expression) makes one batch for each value, in a folder named after it."""
        old = self.state(name) or TableState(1, [], df.schema, {})
        folder, df = f"g{old.generation:06d}/b-{uuid.uuid4().hex}", df.select(*[c.name for c in old.schema.fields])
        if split:
            new = self._write_split(name, df, folder, *split)
        else:
            self._write_batch(name, df, folder)
            new = [folder]
        st = TableState(old.generation, old.batches + new, old.schema, old.properties | (properties or {}))
        self._publish(name, st)
        return st

    def truncate(self, name: str, properties: dict | None = None) -> TableState:
        """Empty the table, keeping its schema and properties."""
        old = self.state(name)
        if old is None:
            raise KeyError(name)
        props = dict(old.properties)
        props.update(properties or {})
        st = TableState(old.generation + 1, [], old.schema, props)
        self._publish(name, st)
        return st

    def create(self, name: str, schema: T.StructType, properties: dict | None = None) -> TableState:
        if self.exists(name):
            raise FileExistsError(name)
        st = TableState(1, [], schema, dict(properties or {}))
        self._publish(name, st)
        return st
