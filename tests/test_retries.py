"""Writes that fail or stop half way can be run again, and results survive odd moments."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetcare.functions.fingerprint import fingerprint
from fleetcare.plans.lifecycle import retention_archive
from fleetcare.plans.loads import QUARANTINE_TABLE, incremental_load
from fleetcare.plans.refresh import environment_refresh_of
from fleetcare.plans.storage import table_space_report
from fleetcare.plans.workload import concurrency_peak_from, duration_anomalies_from
from fleetcare.sources import fs
from fleetcare.sources.backups import back_up, backup_contents, restore
from fleetcare.sources.snapshot import SnapshotTable, snapshot_read, snapshot_write
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TABLE_ACCESS, TRACE_LOG, read_table
from fleetcare.streaming.jobs import add_changes, run_access_usage, run_summary_upsert, run_trace_hourly, run_trace_ingest, stream_table


def failing(spark):
    """Rows whose computation raises."""
    return spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


@pytest.mark.parametrize("change", ["replace", "append", "changes"])
def test_store_write_can_be_retried(spark, scratch, change):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(1))
    write = {"replace": store.replace, "append": store.append, "changes": lambda name, df: add_changes(store, name, df)}[change]
    with pytest.raises(Exception):
        write("t", failing(spark))
    assert ids(store.read("t")) == [0]
    write("t", spark.range(5, 7))
    assert ids(store.read("t")) == ([5, 6] if change == "replace" else [0, 5, 6])


def test_stop_between_writing_and_publishing(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(fs, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace("t", spark.range(9))
    assert ids(store.read("t")) == [0]
    store.append("t", spark.range(1, 2))
    assert ids(store.read("t")) == [0, 1]


def test_snapshot_can_be_retried(spark, scratch):
    snapshot_write(spark, {"t": SnapshotTable(spark.range(1), "id")}, scratch, "db", "first")
    with pytest.raises(Exception):
        snapshot_write(spark, {"t": SnapshotTable(failing(spark), "id")}, scratch, "db", "failed")
    assert ids(snapshot_read(spark, scratch, "db", "t")) == [0]
    snapshot_write(spark, {"t": SnapshotTable(spark.range(4), "id")}, scratch, "db", "second")
    assert ids(snapshot_read(spark, scratch, "db", "t")) == [0, 1, 2, 3]


def test_archive_stopped_before_its_commit_holds_each_row_once(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/db")
    store.replace("log", spark.createDataFrame([(i, dt.datetime(2025, 1, 1 + i)) for i in range(6)], "id long, at timestamp_ntz"))
    rules = spark.createDataFrame([(1, "db", "log", "at", "apply", dt.datetime(2025, 1, 5))], "rule_id long, database_name string, table_name string, filter_column string, status string, cutoff timestamp_ntz")
    with monkeypatch.context() as m:
        m.setattr(fs, "rename", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            retention_archive(store, rules, f"{scratch}/archive", "db")
    done = retention_archive(store, rules, f"{scratch}/archive", "db").collect()[0]
    assert (done["rows_kept"], done["rows_archived"]) == (2, 4)
    assert ids(TableStore(spark, f"{scratch}/archive").read("log")) == [0, 1, 2, 3]


def trace_rows(spark, *rows):
    """Trace rows with the given fields; the others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in TRACE_LOG) for r in rows], TRACE_LOG)


def test_rejected_rows_are_stored_once_even_if_nothing_loads(spark, scratch):
    store, mark = TableStore(spark, scratch), dt.datetime(2026, 1, 1)
    bad = [{"trace_id": i, "start_time": dt.datetime(2026, 1, 2, i), "host_name": "h" * 200} for i in range(3)]
    for seen in (bad[:1], bad[:2], bad):
        incremental_load(store, trace_rows(spark, *seen), mark)
    assert sorted(r[0] for r in store.read(QUARANTINE_TABLE).select("trace_id").collect()) == [0, 1, 2]
    good = {"trace_id": 9, "start_time": dt.datetime(2026, 1, 2, 1, 30), "host_name": "h"}
    assert incremental_load(store, trace_rows(spark, *bad, good), mark).count() == 1
    assert incremental_load(store, trace_rows(spark, *bad, good), mark).count() == 1
    assert store.read(QUARANTINE_TABLE).count() == 3


def test_streams_read_a_folder_of_part_files_like_one_file(spark, scratch, sf001):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = lambda df: sorted(map(str, df.collect()))
    found = {}
    for form, files in (("file", 1), ("folder", 4)):
        root = f"{scratch}/{form}"
        for name in ("trace_log", "table_access"):
            source = read_table(spark, sf001, name)
            source.repartition(files).write.parquet(f"{root}/{name}.parquet")
        if form == "file":
            for name in ("trace_log", "table_access"):
                part = next(f for f in os.listdir(f"{root}/{name}.parquet") if f.startswith("part-"))
                os.makedirs(f"{root}/single", exist_ok=True)
                os.link(f"{root}/{name}.parquet/{part}", f"{root}/single/{name}.parquet")
            folder = f"{root}/single"
        else:
            folder = root
        trace = lambda: stream_table(spark, folder, "trace_log", TRACE_LOG)
        store = TableStore(spark, f"{root}/tables")
        found[form] = [
            rows(run_trace_ingest(spark, trace(), f"{root}/c1", f"{root}/sink").select("trace_id")),
            rows(run_trace_hourly(spark, trace(), f"{root}/c2", store)),
            rows(run_summary_upsert(spark, trace(), f"{root}/c3", store)),
            rows(run_access_usage(spark, stream_table(spark, folder, "table_access", TABLE_ACCESS), f"{root}/c4", store)),
        ]
    assert found["file"] == found["folder"] and all(found["file"])


def test_fingerprint_of_long_literals(spark):
    texts = ["select 'x'", f"select '{'y' * 25_000}'", f"select '{chr(39) * 2 * 12_000}'"]
    found = spark.createDataFrame([(t,) for t in texts], "s string").select(fingerprint("s")).distinct().collect()
    assert [r[0] for r in found] == ["select ?"]


def test_call_ending_at_midnight_is_over_on_later_days(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    calls = [(day(1, 23), day(2)), (day(2, 5), day(2, 6)), (day(3, 5), day(3, 6))]
    trace = trace_rows(spark, *[{"trace_id": i, "server_name": "s", "start_time": a, "end_time": b} for i, (a, b) in enumerate(calls)])
    assert {r["day"].day: r["peak_running"] for r in concurrency_peak_from(trace).collect()} == {1: 1, 2: 1, 3: 1}


def test_small_deviation_of_long_calls_is_not_lost(spark):
    base = 3_600_000_000
    calls = [(dt.datetime(2026, 1, 1 + i % 20, i // 20), base + (i % 3 - 1) * 7) for i in range(60)] + [(dt.datetime(2026, 1, 21), base + 10), (dt.datetime(2026, 1, 21, 1), base + 60)]
    trace = trace_rows(spark, *[{"trace_id": i, "database_name": "d", "object_name": "p", "start_time": t, "duration_us": v} for i, (t, v) in enumerate(calls)])
    found = [r for r in duration_anomalies_from(trace).collect() if r["start_time"].day == 21]
    assert [r["duration_us"] for r in found] == [base + 60]
    assert found[0]["baseline_std"] == pytest.approx(5.715, abs=0.01)


def test_space_history_keeps_one_run_per_date(spark, scratch, sf001):
    first = table_space_report(spark, sf001, scratch).count()
    assert table_space_report(spark, sf001, scratch).count() == first == TableStore(spark, scratch).read("history").count()


def test_refresh_masks_copies_and_purges_only_listed_tables(spark, scratch, sf001):
    tables = f"{scratch}/tables"
    os.makedirs(tables)
    for name in os.listdir(sf001):
        if name != "purge_list.parquet":
            os.symlink(f"{sf001}/{name}", f"{tables}/{name}")
    spark.createDataFrame([("ops", " trace_log"), ("ops", "TABLE_ACCESS")], "schema_name string, table_name string").write.parquet(f"{tables}/purge_list.parquet")
    rows = {r["source_table"]: r for r in environment_refresh_of(spark, tables, scratch, "dev", ["prod"], "k").collect()}
    store = TableStore(spark, f"{scratch}/dev")
    assert {name for name, r in rows.items() if r["purged"]} == {"table_access"}
    high = read_table(spark, sf001, "table_access").agg(F.max("access_id")).first()[0]
    assert store.read("dev_table_access").count() == 0 and store.properties("dev_table_access")["next_id"] == rows["table_access"]["high_water"] + 1 == high + 1
    source, copy = read_table(spark, sf001, "trace_log"), store.read("dev_trace_log")
    assert copy.count() == source.count() == rows["trace_log"]["rows_after"]
    assert rows["trace_log"]["masked_columns"]
    for column in rows["trace_log"]["masked_columns"]:
        known = source.select(column).filter(F.length(column) > 3).distinct()
        assert copy.join(known, column, "left_semi").count() < copy.count() / 10


def test_stopped_backup_leaves_earlier_states(spark, scratch):
    store = TableStore(spark, scratch)
    states = {"mon": [(1, "a"), (2, None), (None, "c")], "tue": [(1, "b"), (2, None), (4, "d")], "wed": [], "thu": [(1, "b"), (None, None)]}
    frame = lambda label: spark.createDataFrame(states[label], "id int, value string")
    broken = frame("tue").withColumn("value", F.when(F.col("id") < 4, F.col("value")).otherwise(F.raise_error(F.lit("stopped"))))
    back_up(store, "t", "mon", frame("mon"), ["id"])
    with pytest.raises(Exception):
        back_up(store, "t", "tue", broken, ["id"])
    with pytest.raises(KeyError):
        restore(store, "t", "tue")
    assert sorted(map(tuple, restore(store, "t", "mon").collect()), key=str) == sorted(states["mon"], key=str)
    assert [back_up(store, "t", label, frame(label), ["id"]) for label in states] == [False, True, True, True]
    for label, rows in states.items():
        assert sorted(map(tuple, restore(store, "t", label).collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, backup_contents(store, "t").collect())) == [(0, 3, 0, 0), (1, 1, 1, 1), (2, 0, 0, 3), (3, 2, 0, 0)]
