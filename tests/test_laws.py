"""Jobs without reference SQL, checked against brute-force Python or their stated bounds on
the sf0.01 tables."""

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetcare.operators import dedup
from fleetcare.plans import masking, refresh, storage, workload
from fleetcare.plans.loads import trace_conform_from
from fleetcare.sources.tables import read_table

from .test_functions import py_fingerprint


@pytest.fixture(scope="module")
def trace_rows(spark, sf001):
    rows = {r["trace_id"]: r for r in read_table(spark, sf001, "trace_log").collect()}
    return list(rows.values())


def test_login_sessions_brute_force(spark, sf001, trace_rows):
    by = defaultdict(list)
    for r in trace_rows:
        by[r["login_name"].lower()].append(r)
    expect = set()
    gap = 30 * 60
    for login, rs in by.items():
        rs.sort(key=lambda r: (r["start_time"], r["trace_id"]))
        cur = None
        for r in rs:
            end = max(r["end_time"] or r["start_time"], r["start_time"])
            if cur is None or (r["start_time"] - cur["end"]).total_seconds() > gap:
                if cur:
                    expect.add((login, cur["start"], cur["end"], cur["n"], len(cur["dbs"])))
                cur = {"start": r["start_time"], "end": end, "n": 0, "dbs": set()}
            cur["end"] = max(cur["end"], end)
            cur["n"] += 1
            cur["dbs"].add(r["database_name"])
        expect.add((login, cur["start"], cur["end"], cur["n"], len(cur["dbs"])))
    got = {tuple(r) for r in workload.login_sessions(spark, sf001).collect()}
    assert got == expect


def test_ordinary_and_large_groups_give_the_same_summaries(spark, sf001, monkeypatch):
    # Made-up rows: a statement that ran on and on, one with missing values, and copies of each row.
    trace = read_table(spark, sf001, "trace_log").dropDuplicates(["trace_id"]).orderBy("trace_id").limit(40)
    many = trace.limit(1).withColumn("trace_id", F.explode(F.sequence(F.lit(-50).cast("long"), F.lit(-1).cast("long")))).withColumns({"cpu_ms": -F.col("trace_id"), "duration_us": F.lit(5000).cast("long")})
    empty = ["application", "object_name", "os_user", "end_time", "duration_us", "cpu_ms", "reads", "writes", "row_count"]
    missing = many.filter(F.col("trace_id") >= -3).withColumn("trace_id", F.col("trace_id") - 100).withColumns({c: F.lit(None).cast(trace.schema[c].dataType) for c in empty})
    rows = trace.unionByName(many).unionByName(missing)
    rows = spark.createDataFrame(rows.collect() * 2, trace.schema)
    for job, groups in ((workload.execution_details_from, workload.DETAIL_KEYS), (workload.execution_summary_from, workload.SUMMARY_KEYS)):
        got = []
        for most in (10_000, 5, 0):
            monkeypatch.setattr(dedup, "LARGE_ROWS", most)
            got.append(sorted(map(repr, job(rows).collect())))
        assert got[0] == got[1] == got[2]
        calls = rows.dropDuplicates(["trace_id"]).withColumn("log_date", F.to_date("start_time"))
        want = calls.groupBy(*groups).agg(F.count(F.lit(1)), F.sum("row_count"))
        assert sorted(map(repr, map(tuple, job(rows).select(*groups, "exec_count", "row_count").collect()))) == sorted(map(repr, map(tuple, want.collect())))
        assert job(rows.limit(0)).count() == 0


def test_top_statements_and_regressions_brute_force(spark, sf001, trace_rows):
    agg = defaultdict(lambda: [0, 0])
    for r in trace_rows:
        a = agg[(r["database_name"], py_fingerprint(r["statement_text"]))]
        a[0] += r["cpu_ms"] or 0
        a[1] += 1
    per_db = defaultdict(list)
    for (db, fp), (cpu, n) in agg.items():
        per_db[db].append((-cpu, fp, n))
    expect = set()
    for db, items in per_db.items():
        for rank, (ncpu, fp, n) in enumerate(sorted(items)[:10], start=1):
            expect.add((db, rank, fp, -ncpu, n))
    got = {tuple(r) for r in workload.top_statements_by_cpu(spark, sf001).collect()}
    assert got == expect

    import datetime as dt

    weeks = defaultdict(list)
    for r in trace_rows:
        if r["duration_us"] is None:
            continue
        d = r["start_time"].date()
        weeks[(r["database_name"], py_fingerprint(r["statement_text"]), d - dt.timedelta(days=d.weekday()))].append(r["duration_us"])
    exp_reg = set()
    for (db, fp, w), vals in weeks.items():
        prev = weeks.get((db, fp, w - dt.timedelta(days=7)))
        if prev and len(vals) >= 20 and len(prev) >= 20 and sum(vals) / len(vals) > 2 * sum(prev) / len(prev):
            exp_reg.add((db, fp, w))
    got_reg = {(r["database_name"], r["fingerprint"], r["week_start"]) for r in workload.statement_regressions(spark, sf001).collect()}
    assert got_reg == exp_reg


def test_approximate_jobs_meet_their_bounds(spark, sf001, trace_rows):
    groups = defaultdict(list)
    for r in trace_rows:
        if r["object_name"] is not None and r["duration_us"] is not None:
            groups[(r["database_name"], r["object_name"], r["start_time"].date().replace(day=1))].append(r["duration_us"])
    for row in workload.duration_percentiles_approx(spark, sf001).collect():
        vals = sorted(groups[(row["database_name"], row["object_name"], row["month"])])
        n = len(vals)
        assert row["n"] == n and row["max_us"] == vals[-1]
        for col, p in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n
    logins = defaultdict(set)
    for r in read_table(spark, sf001, "trace_log").collect():
        if r["login_name"] is not None:
            logins[(r["database_name"], r["start_time"].date().replace(day=1))].add(r["login_name"].lower())
    got = {(r["database_name"], r["month"]): r["logins"] for r in workload.distinct_logins_approx(spark, sf001).collect()}
    assert set(got) == set(logins)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in logins.items())
    counts = defaultdict(int)
    for r in trace_rows:
        counts[py_fingerprint(r["statement_text"])] += 1
    n = len(trace_rows)
    heavy = {r["fingerprint"]: r["est_executions"] for r in workload.heavy_statements_approx(spark, sf001).collect()}
    assert all(fp in heavy for fp, c in counts.items() if c > 0.005 * n)
    assert all(counts[fp] >= 0.004 * n and abs(c - counts[fp]) <= 0.001 * n for fp, c in heavy.items())


def test_file_size_quantiles_bounds(spark, sf001):
    files = {r["file_path"]: r for r in read_table(spark, sf001, "file_inventory").collect()}
    by = defaultdict(list)
    for r in files.values():
        by[r["database_name"]].append(r["size_bytes"])
    for row in storage.file_size_quantiles_approx(spark, sf001).collect():
        vals = sorted(by[row["database_name"]])
        n = len(vals)
        assert row["files"] == n
        for col, p in (("p10_bytes", 0.1), ("p50_bytes", 0.5), ("p90_bytes", 0.9)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n


def test_mask_rule_check_statuses(spark, sf001):
    got = [(r["table_name"], r["column_name"], r["mask_kind"], r["status"]) for r in masking.mask_rule_check(spark, sf001).collect()]
    status = {(t, c, k): s for t, c, k, s in got}
    assert status[("customer", "c_custkey", "integer")] == "key_column"
    assert status[("customer", "c_phone", "alphanumeric")] == "unknown_column"
    assert status[("trace_log", "reads", None)] == "bad_kind"
    assert status[("Customer", "C_ACCTBAL", "decimal")] == "ok"
    assert len(got) == read_table(spark, sf001, "mask_rules").count()


def test_masked_join_consistency_laws(spark, sf001):
    got = masking.masked_join_consistency(spark, sf001).collect()
    for tbl, col, field in (("trace_log", "login_name", "trace_rows"), ("table_access", "login_name", "access_rows"), ("access_grants", "user_name", "grant_rows")):
        assert sum(r[field] for r in got) == read_table(spark, sf001, tbl).filter(f"{col} IS NOT NULL").count()


def test_trace_conform_partitions_input(spark, sf001):
    trace = read_table(spark, sf001, "trace_log")
    valid, rejected = trace_conform_from(trace)
    assert valid.count() + rejected.count() == trace.count()
    assert all(r["reasons"] == sorted(r["reasons"]) for r in rejected.collect())


def test_snapshot_manifest_matches_sources(spark, sf001):
    m = {r["table_name"]: r for r in refresh.database_snapshot(spark, sf001).collect()}
    assert m["trace_log"]["row_count"] == read_table(spark, sf001, "trace_log").count()
    top = read_table(spark, sf001, "trace_log").agg({"trace_id": "max"}).collect()[0][0]
    assert m["trace_log"]["next_id"] == top + 1 and m["file_inventory"]["next_id"] is None
