"""Streaming jobs survive restarts: a second run over more arriving files neither loses nor
doubles rows."""

import os

from pyspark.sql import functions as F

from fleetcare.plans.access import access_usage_from
from fleetcare.plans.workload import execution_summary_from
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TABLE_ACCESS, TRACE_LOG, read_table
from fleetcare.streaming.jobs import add_changes, newest_groups, run_access_usage, run_summary_upsert, run_trace_hourly, run_trace_ingest, settle_changes, stream_table


def _arrive(df, folder, name, part):
    df.coalesce(1).write.parquet(f"{folder}/tmp_{part}")
    src = [f for f in os.listdir(f"{folder}/tmp_{part}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/tmp_{part}/{src}", f"{folder}/{name}_{part}.parquet")


def test_trace_ingest_restart(spark, scratch, sf001):
    trace = read_table(spark, sf001, "trace_log")
    src = f"{scratch}/in"
    os.makedirs(src)
    cut = F.lit("2026-01-01").cast("timestamp_ntz")
    _arrive(trace.filter(F.col("captured_at") < cut), src, "trace_log", 1)
    run_trace_ingest(spark, stream_table(spark, src, "trace_log", TRACE_LOG), f"{scratch}/ck", f"{scratch}/sink")
    # Later arrivals include copies of rows already ingested.
    _arrive(trace.filter(F.col("captured_at") >= cut).unionByName(trace.limit(50)), src, "trace_log", 2)
    out = run_trace_ingest(spark, stream_table(spark, src, "trace_log", TRACE_LOG), f"{scratch}/ck", f"{scratch}/sink")
    assert out.count() == out.select("trace_id").distinct().count() == trace.select("trace_id").distinct().count()


def test_access_usage_stream_restart(spark, scratch, sf001):
    acc = read_table(spark, sf001, "table_access")
    src = f"{scratch}/in"
    os.makedirs(src)
    _arrive(acc.filter(F.col("access_id") % 2 == 0), src, "table_access", 1)
    store = TableStore(spark, f"{scratch}/tables")
    run_access_usage(spark, stream_table(spark, src, "table_access", TABLE_ACCESS), f"{scratch}/ck", store)
    _arrive(acc, src, "table_access", 2)
    got = run_access_usage(spark, stream_table(spark, src, "table_access", TABLE_ACCESS), f"{scratch}/ck", store)
    batch = access_usage_from(acc).groupBy("database_name", "schema_name", "table_name").agg(F.sum("total").alias("total"))
    assert sorted((r[0], r[1], r[2], r[3]) for r in got.select("database_name", "schema_name", "table_name", "total").collect()) == sorted(
        tuple(r) for r in batch.collect()
    )


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_summary_upsert_across_runs_matches_batch_result(spark, scratch, sf001):
    # Odd ids arrive first, then every row (copies included): the second run updates groups
    # already stored.
    trace = read_table(spark, sf001, "trace_log")
    src = f"{scratch}/in"
    os.makedirs(src)
    _arrive(trace.filter(F.col("trace_id") % 2 == 1), src, "trace_log", 1)
    sums = TableStore(spark, f"{scratch}/sums")
    run_summary_upsert(spark, stream_table(spark, src, "trace_log", TRACE_LOG), f"{scratch}/ck", sums)
    _arrive(trace, src, "trace_log", 2)
    got = run_summary_upsert(spark, stream_table(spark, src, "trace_log", TRACE_LOG), f"{scratch}/ck", sums)
    want = execution_summary_from(trace)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_hourly_stream_across_runs_matches_batch_result(spark, scratch, sf001):
    # Rows arrive in time order, cut in the middle of a day, so the day of the cut gets hours
    # from both runs; the second file also repeats rows of the first.
    trace = read_table(spark, sf001, "trace_log")
    src = f"{scratch}/in"
    os.makedirs(src)
    cut = F.lit("2026-01-15 12:30:00").cast("timestamp_ntz")
    _arrive(trace.filter(F.col("start_time") < cut), src, "trace_log", 1)
    hourly = TableStore(spark, f"{scratch}/hourly")
    run_trace_hourly(spark, stream_table(spark, src, "trace_log", TRACE_LOG), f"{scratch}/ck", hourly)
    _arrive(trace.filter(F.col("start_time") >= cut).unionByName(trace.limit(50)), src, "trace_log", 2)
    got = run_trace_hourly(spark, stream_table(spark, src, "trace_log", TRACE_LOG), f"{scratch}/ck", hourly)
    ex = trace.dropDuplicates(["trace_id"])
    want = ex.groupBy("database_name", F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("executions"), F.sum("cpu_ms").alias("cpu_ms"), F.max("duration_us").alias("max_duration_us")
    )
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_changed_groups_are_added_and_the_newest_counts(spark, scratch):
    store, batch = TableStore(spark, scratch), lambda *rows: spark.createDataFrame(list(rows), "k string, n long")
    add_changes(store, "t", batch(("a", 1), (None, 1)))
    first = store.state("t").batches
    for _ in range(2):  # the second time is a replay
        add_changes(store, "t", batch(("a", None), ("b", 2)))
    assert store.state("t").batches[:1] == first
    want = [("a", None), ("b", 2), (None, 1)]
    assert _rows(newest_groups(store, "t", ["k"]), ["k", "n"]) == sorted(want, key=repr)
    settle_changes(store, "t", ["k"])
    assert len(store.state("t").batches) == 1 and store.read("t").count() == 3
    add_changes(store, "t", batch(("b", 3)))
    assert _rows(newest_groups(store, "t", ["k"]), ["k", "n"]) == sorted([("a", None), ("b", 3), (None, 1)], key=repr)
