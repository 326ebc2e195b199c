"""Table store, snapshots and restores: round trips, replacement, refusals."""

import pytest
from pyspark.sql import functions as F

from fleetcare.sources.snapshot import SnapshotTable, checksum, read_manifest, snapshot_read, snapshot_restore, snapshot_write
from fleetcare.sources.store import TableStore


def same_rows(a, b):
    return tuple(checksum(a).collect()[0]) == tuple(checksum(b).collect()[0])


def test_store_replace_append_truncate(spark, scratch):
    st = TableStore(spark, scratch + "/db")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, s string")
    st.replace("t", df, properties={"next_id": 3})
    st.append("t", spark.createDataFrame([(3, "c")], "id long, s string"), properties={"next_id": 4})
    assert st.read("t").count() == 3 and st.properties("t")["next_id"] == 4
    st.truncate("t")
    assert st.read("t").count() == 0
    assert st.read("t").schema == df.schema
    assert st.properties("t")["next_id"] == 4


def test_snapshot_round_trip_and_replace(spark, scratch, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    empty = spark.createDataFrame([], "id long, note string")
    dup = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "id long, note string")
    tables = {"embeddings": SnapshotTable(emb, "vec_id"), "empty_log": SnapshotTable(empty, "id"), "dup": SnapshotTable(dup, "id")}
    m = {r["table_name"]: r for r in snapshot_write(spark, tables, scratch, "db1", "db1 full").collect()}
    assert m["empty_log"]["row_count"] == 0 and m["empty_log"]["next_id"] == 1
    assert m["dup"]["row_count"] == 3 and m["dup"]["next_id"] == 2
    back = snapshot_read(spark, scratch, "db1", "embeddings")
    assert back.schema == emb.schema and same_rows(back, emb)
    # A smaller snapshot replaces the earlier one; only the new generation is readable.
    snapshot_write(spark, {"dup": SnapshotTable(dup.limit(1), "id")}, scratch, "db1", "db1 full")
    man = read_manifest(spark, scratch, "db1")
    assert man["generation"] == 2 and [t["table_name"] for t in man["tables"]] == ["dup"]
    with pytest.raises(KeyError):
        snapshot_read(spark, scratch, "db1", "embeddings")


def test_interrupted_snapshot_leaves_previous(spark, scratch):
    good = spark.createDataFrame([(1,)], "id long")
    snapshot_write(spark, {"t": SnapshotTable(good, "id")}, scratch, "db2", "x")
    bad = spark.createDataFrame([(1,), (0,)], "id long").select((F.lit(1) / F.col("id")).cast("long").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        snapshot_write(spark, {"t": SnapshotTable(bad, "id")}, scratch, "db2", "x")
    assert snapshot_read(spark, scratch, "db2", "t").count() == 1


def test_restore_refuses_existing_unless_replace(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, s string")
    snapshot_write(spark, {"t": SnapshotTable(df, "id")}, scratch + "/snap", "db", "db full")
    target = TableStore(spark, scratch + "/target")
    r = snapshot_restore(spark, scratch + "/snap", "db", target, prefix="qa_").collect()[0]
    assert (r["rows_expected"], r["rows_loaded"], r["matches"]) == (2, 2, True)
    assert target.properties("qa_t")["next_id"] == 3
    with pytest.raises(FileExistsError):
        snapshot_restore(spark, scratch + "/snap", "db", target, prefix="qa_")
    again = snapshot_restore(spark, scratch + "/snap", "db", target, prefix="qa_", replace=True).collect()[0]
    assert again["matches"] and same_rows(target.read("qa_t"), df)
