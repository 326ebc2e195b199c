"""Purges, reseeds, retention, layout, refresh refusals, loads and upserts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fleetcare.plans.lifecycle import clustered_write, compact_with_audit, compaction_run_of, file_layout, log_purge, store_inventory, truncate_reseed
from fleetcare.plans.loads import LOG_TABLE, incremental_load, quarantine_load, registry_upsert, summary_upsert, SUMMARY_TABLE
from fleetcare.plans.refresh import RefreshRefused, environment_refresh_of
from fleetcare.plans.workload import execution_summary_from
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import CATALOG_COLUMNS, PURGE_LIST, read_table


def catalog_rows(spark):
    rows = [
        ("db", "ops", "log_a", "BASE TABLE", "id", 1, "bigint", None, 19, 0, False, True),
        ("db", "ops", "log_a", "BASE TABLE", "at", 2, "datetime", None, None, None, True, False),
        ("db", "ops", "log_b", "BASE TABLE", "rid", 1, "int", None, 10, 0, False, True),
        ("db", "ops", "plain", "BASE TABLE", "x", 1, "int", None, 10, 0, True, False),
        ("db", "ops", "v_log", "VIEW", "id", 1, "bigint", None, 19, 0, False, True),
    ]
    return spark.createDataFrame(rows, CATALOG_COLUMNS)


def test_log_purge_twice_keeps_counters(spark, scratch):
    st = TableStore(spark, scratch)
    st.replace("log_a", spark.createDataFrame([(5, None), (9, None), (9, None)], "id long, at timestamp_ntz"))
    st.replace("log_b", spark.createDataFrame([], "rid int"))
    st.replace("plain", spark.createDataFrame([(1,)], "x int"))
    st.set_properties("log_b", next_id=40)
    allow = spark.createDataFrame([("OPS", "Log_A "), ("ops", "log_a"), ("ops", "log_b"), ("ops", "plain"), ("ops", "v_log"), (None, "log_a")], PURGE_LIST)
    res = log_purge(st, catalog_rows(spark), allow, "db")
    first = {r["table_name"]: r for r in res.report.collect()}
    assert set(first) == {"log_a", "log_b"}
    assert (first["log_a"]["rows_removed"], first["log_a"]["high_water"], first["log_a"]["next_id"]) == (3, 9, 10)
    assert first["log_b"]["next_id"] == 40
    assert [r["table_name"] for r in res.skipped.collect()] == ["plain"]
    assert st.read("log_a").count() == 0 and st.read("plain").count() == 1
    second = {r["table_name"]: r for r in log_purge(st, catalog_rows(spark), allow, "db").report.collect()}
    assert second["log_a"]["rows_removed"] == 0 and second["log_a"]["next_id"] == 10


def test_truncate_reseed_never_lowers(spark, scratch):
    st = TableStore(spark, scratch)
    st.replace("t", spark.createDataFrame([(1,), (2,)], "id long"), properties={"next_id": 100})
    r = truncate_reseed(st, "t", 3).collect()[0]
    assert (r["rows_before"], r["rows_after"], r["next_id"]) == (2, 0, 100)
    assert truncate_reseed(st, "t", 3).collect()[0]["rows_before"] == 0


def test_clustered_layout_laws(spark, scratch, sf001):
    trace = read_table(spark, sf001, "trace_log")
    clustered_write(trace, scratch + "/t", ["start_time", "trace_id"], partitions=4)
    layout = file_layout(spark, scratch + "/t").collect()
    assert sum(r["row_count"] for r in layout) == trace.count()
    for a, b in zip(layout, layout[1:]):
        assert a["last_start_time"] <= b["first_start_time"]
    for f in spark.read.parquet(scratch + "/t").select(F.col("_metadata.file_path")).distinct().collect():
        t = pq.read_table(f[0].replace("file:", ""), columns=["start_time", "trace_id"]).to_pylist()
        keys = [(r["start_time"], r["trace_id"]) for r in t]
        assert keys == sorted(keys)


def test_refresh_refuses_denied_or_source(spark, scratch, sf001):
    for target in ("PROD", "prod_MAIN", "OpsMeta"):
        with pytest.raises(RefreshRefused):
            environment_refresh_of(spark, sf001, scratch + "/r", target, ["prod", "PROD_main"], "k")
    import os
    assert not os.path.exists(scratch + "/r")


def test_incremental_loads_equal_one_full_load(spark, scratch, sf001):
    raw = read_table(spark, sf001, "trace_log")
    run = dt.datetime(2026, 7, 1)
    one = TableStore(spark, scratch + "/one")
    incremental_load(one, raw, dt.datetime(2026, 5, 1), 0, run)
    two = TableStore(spark, scratch + "/two")
    incremental_load(two, raw.filter(F.col("start_time") < F.lit("2026-06-01").cast("timestamp_ntz")), dt.datetime(2026, 5, 1), 0, run)
    incremental_load(two, raw, None, 0, run)
    incremental_load(two, raw, None, 0, run)  # a rerun loads nothing more
    a = one.read(LOG_TABLE).drop("inserted_at", "log_date")
    b = two.read(LOG_TABLE).drop("inserted_at", "log_date")
    assert a.count() == b.count() == a.select("trace_id").distinct().count()
    assert a.exceptAll(b).count() == 0
    ids = sorted(r[0] for r in b.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_quarantine_load_rerun_changes_nothing(spark, scratch, odd_dir):
    raw = read_table(spark, odd_dir, "trace_log")
    st = TableStore(spark, scratch)
    first = quarantine_load(st, raw).select("id", "trace_id").collect()
    second = quarantine_load(st, raw).select("id", "trace_id").collect()
    assert sorted(first) == sorted(second)
    q = st.read("trace_quarantine").select("trace_id").distinct().count()
    assert len(first) + q >= raw.select("trace_id").distinct().count()


def test_summary_upsert_equals_full_and_is_idempotent(spark, scratch, sf001):
    trace = read_table(spark, sf001, "trace_log")
    st = TableStore(spark, scratch)
    st.replace(SUMMARY_TABLE, execution_summary_from(trace.filter(F.col("captured_at") < F.lit("2026-06-15").cast("timestamp_ntz"))))
    for _ in range(2):
        got = summary_upsert(st, trace, dt.date(2026, 6, 1), dt.date(2026, 6, 30))
    full = execution_summary_from(trace)
    assert got.count() == full.count() and got.exceptAll(full.select(*got.columns)).count() == 0


def test_registry_upsert_idempotent(spark, scratch):
    st = TableStore(spark, scratch)
    st.replace("db_registry", spark.createDataFrame([("Ledger",), ("crm ",)], "database_name string"))
    trace = spark.createDataFrame([("ledger",), ("CRM",), ("new_db",), ("New_DB ",), (None,)], "database_name string")
    first = {r["database_name"]: r["added"] for r in registry_upsert(st, trace).collect()}
    assert first == {"Ledger": False, "crm ": False, "New_DB ": True}
    second = {r["database_name"]: r["added"] for r in registry_upsert(st, trace).collect()}
    assert set(second) == set(first) and not any(second.values())


def test_compaction_lowers_file_count_keeps_rows(spark, scratch, sf001):
    st = TableStore(spark, scratch)
    trace = read_table(spark, sf001, "trace_log")
    st.replace("trace_log", trace.repartition(40))
    plan = [{"table_name": "trace_log", "target_files": 2}, {"table_name": "missing", "target_files": 1}]
    audit = {r["table_name"]: r for r in compact_with_audit(st, plan, "2026-07-01 00:00:00", "opsmeta", "ops", {"trace_log": ["start_time", "trace_id"]}).collect()}
    assert audit["trace_log"]["status"] == "ok" and audit["missing"]["status"] == "failed"
    assert sorted(r["id"] for r in audit.values()) == [1, 2]
    files = st.read("trace_log").select(F.col("_metadata.file_path")).distinct().count()
    assert files <= 2 and st.read("trace_log").exceptAll(trace).count() == 0 and st.read("trace_log").count() == trace.count()


def test_store_inventory_matches_the_files(spark, scratch, sf001):
    st = TableStore(spark, scratch)
    st.replace("t", spark.range(1000).repartition(7))
    st.append("t", spark.range(1000, 1010).coalesce(1))
    inv = store_inventory(st, "db", "ops", ["t"]).collect()
    # Brute force: every Parquet file of the current batches, with sizes and row counts read
    # straight from the file system and the Parquet footers.
    want = {}
    for b in st.state("t").batches:
        folder = os.path.join(scratch, "t", b)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                full = os.path.join(folder, f)
                want[os.path.realpath(full)] = (os.path.getsize(full), pq.ParquetFile(full).metadata.num_rows)
    got = {os.path.realpath(r["file_path"].replace("file:", "", 1)): (r["size_bytes"], r["row_count"]) for r in inv}
    assert got == want
    assert {(r["database_name"], r["schema_name"], r["table_name"]) for r in inv} == {("db", "ops", "t")}


def test_compaction_run_plans_from_real_files(spark, scratch, sf001):
    st = TableStore(spark, scratch)
    trace = read_table(spark, sf001, "trace_log")
    st.replace("trace_log", trace.repartition(40))
    st.replace("one_file", trace.coalesce(1))
    audit = compaction_run_of(st, "opsmeta", "ops", "2026-07-01 00:00:00", {"trace_log": ["start_time", "trace_id"]}).collect()
    assert [(r["table_name"], r["status"]) for r in audit] == [("trace_log", "ok")]
    assert st.read("trace_log").select(F.col("_metadata.file_path")).distinct().count() == 1
    assert st.read("trace_log").exceptAll(trace).count() == 0 and st.read("trace_log").count() == trace.count()
    # A second run finds nothing left to compact and adds no audit rows.
    again = compaction_run_of(st, "opsmeta", "ops", "2026-07-02 00:00:00").collect()
    assert [r["id"] for r in again] == [1]


def test_apply_defaults_keeps_explicit_nulls(spark):
    from fleetcare.operators.constraints import apply_defaults

    df = spark.createDataFrame([(1, None)], "id long, inserted_at timestamp_ntz")
    out = apply_defaults(df, {"inserted_at": F.lit("2026-01-01").cast("timestamp_ntz"), "log_date": F.lit("2026-01-01").cast("date")})
    r = out.collect()[0]
    assert r["inserted_at"] is None and str(r["log_date"]) == "2026-01-01"
