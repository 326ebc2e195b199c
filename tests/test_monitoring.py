"""Jobs over all monitoring tables: repairs, captures and rebuilds that publish everything or nothing,
checked against plain versions and stopped at each commit."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetcare.operators.constraints import value_problems
from fleetcare.plans import monitoring
from fleetcare.plans.lifecycle import retention_archive
from fleetcare.plans.loads import LOGGED_TABLE, MEASURES, REPAIRS_TABLE, backfill_log
from fleetcare.plans.storage import DATABASE_HISTORY, TABLE_HISTORY, capture_space, database_space_from, table_space_from
from fleetcare.sources import fs
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import TRACE_LOG, read_table

from . import oracle

LOG = "log_id long, trace_id long, database_name string, object_name string, start_time timestamp_ntz, cpu_ms long, reads long, writes long, inserted_at timestamp_ntz"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stop(*_):
    raise KeyboardInterrupt


def trace_rows(spark, found):
    return spark.createDataFrame([tuple(r.get(f.name) for f in TRACE_LOG) for r in found], TRACE_LOG)


# ---------------------------------------------------------------- several tables in one step


def test_tables_published_together_and_alone(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace("a", spark.range(1))
    with monkeypatch.context() as m:
        m.setattr(fs, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish_together({"a": store.prepare("a", spark.range(2)), "b": store.prepare("b", spark.range(3))})
    assert store.read("a").count() == 1 and not store.exists("b")
    store.publish_together({"a": store.prepare("a", spark.range(2)), "b": store.prepare("b", spark.range(3))})
    assert (store.read("a").count(), store.read("b").count(), store.tables()) == (2, 3, ["a", "b"])
    store.append("a", spark.range(5))
    assert store.read("a").count() == 7
    store.publish_together({"b": store.prepare("b", spark.range(4))})
    assert (store.read("a").count(), store.read("b").count()) == (7, 4)
    store.replace("a", spark.range(1))
    assert store.read("a").count() == 1


def test_replacing_a_day_leaves_the_files_of_other_days(spark, scratch):
    store, schema = TableStore(spark, scratch), "id long, at timestamp_ntz"
    day = lambda d, *ids: spark.createDataFrame([(i, dt.datetime(2026, 1, d, i % 24)) for i in ids], schema)
    store.replace("h", day(1, 1, 2).unionByName(day(2, 3)).unionByName(spark.createDataFrame([(9, None)], schema)))
    store.replace_days("h", day(2, 4, 5), "at")
    before = store.state("h").batches
    assert len(before) == 3 and sorted(r[0] for r in store.read("h").collect()) == [1, 2, 4, 5, 9]
    store.replace_days("h", day(2, 6).unionByName(day(3, 7)), "at")
    after = store.state("h").batches
    assert len(set(before) & set(after)) == 2 and sorted(r[0] for r in store.read("h").collect()) == [1, 2, 6, 7, 9]


# ---------------------------------------------------------------- retention archive

RULES = "rule_id long, database_name string, table_name string, filter_column string, status string, cutoff timestamp_ntz"


@pytest.mark.parametrize("later", [dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 2)])
def test_archive_stopped_half_way_and_run_with_another_cutoff(spark, scratch, monkeypatch, later):
    store = TableStore(spark, f"{scratch}/db")
    row = lambda i: (i, dt.datetime(2025, 1, 1 + i) if i < 8 else None)
    store.replace("log", spark.createDataFrame([row(i) for i in range(9)], "id long, at timestamp_ntz"))
    rule = lambda cutoff: spark.createDataFrame([(1, "db", "log", "at", "apply", cutoff)], RULES)
    with monkeypatch.context() as m:
        m.setattr(TableStore, "replace", stop)
        with pytest.raises(KeyboardInterrupt):
            retention_archive(store, rule(dt.datetime(2025, 1, 4)), f"{scratch}/archive", "db")
    store.append("log", spark.createDataFrame([(20, dt.datetime(2025, 1, 1))], "id long, at timestamp_ntz"))
    retention_archive(store, rule(later), f"{scratch}/archive", "db")
    archived = [r["id"] for r in TableStore(spark, f"{scratch}/archive").read("log").collect()]
    kept = [r["id"] for r in store.read("log").collect()]
    assert sorted(archived + kept) == [*range(9), 20]
    assert set(archived) == ({0, 1, 2, 3, 4, 20} if later.day == 6 else {0, 1, 2, 20})


# ---------------------------------------------------------------- log repair


def plain_backfill(log, trace, since, run_time):
    """The repaired log by dictionaries."""
    due = {r["trace_id"]: tuple(r[c] for c in MEASURES) for r in trace if r["captured_at"] >= since and all(r[c] is None or len(r[c].encode("utf-16-le")) <= 256 for c in ("application", "database_name", "host_name", "login_name", "os_user", "object_name", "server_name"))}
    by_id, out = defaultdict(list), []
    for r in sorted(log, key=lambda r: r["log_id"]):
        by_id[r["trace_id"]].append(r)
    for trace_id, found in by_id.items():
        for i, r in enumerate(found):
            old = tuple(r[c] for c in MEASURES)
            if trace_id not in due:
                out.append((r["log_id"], trace_id, *old, r["inserted_at"], "kept"))
            elif i == 0:
                out.append((r["log_id"], trace_id, *due[trace_id], r["inserted_at"], "kept" if old == due[trace_id] else "corrected"))
    top = max((r["log_id"] for r in log), default=0)
    new = sorted((v[2], t) for t, v in due.items() if t not in by_id)
    return out + [(top + i, t, *due[t], run_time, "added") for i, (_, t) in enumerate(new, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_repairs_the_log_once(spark, scratch, data_root, folder, monkeypatch):
    trace, log = (read_table(spark, f"{data_root}/{folder}", n) for n in ("trace_log", "logged_executions"))
    store, run_time = TableStore(spark, scratch), dt.datetime(2026, 7, 2)
    store.replace(LOGGED_TABLE, log)
    with monkeypatch.context() as m:
        m.setattr(fs, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            backfill_log(store, trace, run_time=run_time)
    assert store.read(LOGGED_TABLE).count() == log.count() and not store.exists(REPAIRS_TABLE)
    found = rows(backfill_log(store, trace, run_time=run_time))
    assert found == sorted(plain_backfill(log.collect(), trace.collect(), dt.datetime(2026, 1, 1), run_time), key=repr)
    assert {"added", "corrected", "kept"} <= {r[-1] for r in found}
    assert store.properties(LOGGED_TABLE)["next_id"] == max(r[0] for r in found) + 1
    again = rows(backfill_log(store, trace, run_time=dt.datetime(2026, 7, 3)))
    assert again == sorted(((*r[:-1], "kept") for r in found), key=repr)


def test_backfill_of_an_empty_log(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(LOGGED_TABLE, spark.createDataFrame([], LOG))
    assert backfill_log(store, trace_rows(spark, [])).count() == 0
    late = {"trace_id": 5, "captured_at": dt.datetime(2026, 2, 1), "start_time": dt.datetime(2025, 1, 1)}
    assert [(r["log_id"], r["action"]) for r in backfill_log(store, trace_rows(spark, [late, late])).collect()] == [(1, "added")]


# ---------------------------------------------------------------- space histories


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_space_capture_links_rows_and_replaces_the_day(spark, scratch, data_root, folder, monkeypatch):
    inputs = {n: read_table(spark, f"{data_root}/{folder}", n) for n in (DATABASE_HISTORY, TABLE_HISTORY, "file_inventory")}
    store, as_of = TableStore(spark, scratch), dt.datetime(2026, 7, 1, 1)
    for n in (DATABASE_HISTORY, TABLE_HISTORY):
        store.replace(n, inputs[n])
    with monkeypatch.context() as m:
        m.setattr(fs, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            capture_space(store, inputs["file_inventory"])
    assert store.read(TABLE_HISTORY).count() == inputs[TABLE_HISTORY].count()
    found = capture_space(store, inputs["file_inventory"]).collect()

    high = {n: max(r[0] for r in inputs[n].collect()) for n in (DATABASE_HISTORY, TABLE_HISTORY)}
    other_days = lambda n: [r for r in inputs[n].collect() if r["recorded_at"].date() != as_of.date()]
    parents = {r["database_name"]: high[DATABASE_HISTORY] + i for i, r in enumerate(sorted(database_space_from(inputs["file_inventory"]).collect(), key=lambda r: r["database_name"].encode()), 1)}
    tables = sorted(table_space_from(inputs["file_inventory"]).collect(), key=lambda r: [r[c].encode() for c in ("database_name", "schema_name", "table_name")])
    want = [tuple(r) for r in other_days(TABLE_HISTORY)] + [
        (high[TABLE_HISTORY] + i, parents[r["database_name"]], r["database_name"], r["schema_name"], r["table_name"], None if r["row_count"] is None else int(r["row_count"]), float(r["reserved"]), float(r["used"]), float(r["unused"]), as_of)
        for i, r in enumerate(tables, 1)
    ]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert store.read(DATABASE_HISTORY).count() == len(other_days(DATABASE_HISTORY)) + len(parents)
    days = set(store.state(TABLE_HISTORY).batches)
    assert capture_space(store, inputs["file_inventory"]).count() == len(found)
    assert len(days - set(store.state(TABLE_HISTORY).batches)) == 1


# ---------------------------------------------------------------- rebuilding everything


def test_rebuild_publishes_all_tables_or_none(spark, scratch, sf001, monkeypatch):
    store, raw = TableStore(spark, scratch), {n: read_table(spark, sf001, n) for n in monitoring.RAW_INPUTS}
    first = {r["table_name"]: r for r in monitoring.rebuild_monitoring(store, raw).collect()}
    ids = raw["trace_log"].select("trace_id").distinct().count()
    assert set(first) == set(monitoring.REBUILT) == set(store.tables())
    assert first["execution_details"]["total"] == first["execution_summary"]["total"] == ids
    assert first["registered_databases"]["total"] is None
    orphans = store.read("table_space").join(store.read("database_space").withColumnRenamed("space_id", "database_space_id"), ["database_space_id", "database_name"], "left_anti")
    assert orphans.count() == 0
    before = {n: store.state(n) for n in store.tables()}
    with monkeypatch.context() as m:
        m.setattr(monitoring, "database_assessment_from", lambda *_: spark.range(1).select(F.raise_error(F.lit("no inventory")).alias("x")))
        with pytest.raises(Exception, match="no inventory"):
            monitoring.rebuild_monitoring(store, raw)
    assert before == {n: store.state(n) for n in store.tables()}
    assert rows(monitoring.rebuild_monitoring(store, raw)) == sorted(map(tuple, first.values()), key=repr)


# ---------------------------------------------------------------- shapes and checked loads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_declared_shapes_match_reference_sql(spark, data_root, folder):
    oracle.assert_same(monitoring.declared_shape_check(spark, f"{data_root}/{folder}"), oracle.duck(f"{data_root}/{folder}"), monitoring.DECLARED_SHAPE_SQL)


def test_odd_values_against_their_shape(spark):
    made = [
        ("fits", "a" * 4, 10**18 - 1, 9_999_999_999_999_998.0), ("pairs", "\U0001f600" * 2 + "a", 1, 0.0), ("nan", None, 1, float("nan")), ("inf", "", 1, float("-inf")),
        ("big", "a", 10**18, 1e16), ("least", "a", -(2**63), -1e300), (None, None, None, None),
    ]
    df = spark.createDataFrame(made, "name string, text string, n long, size double")
    found = value_problems(df, F.col("name"), ["name"], {"text": 4}, {"n": (18, 0), "size": (18, 2)})
    assert rows(found) == sorted([
        ("pairs", "text", "too_long"), ("nan", "size", "out_of_range"), ("inf", "size", "out_of_range"), ("big", "n", "out_of_range"), ("big", "size", "out_of_range"),
        ("least", "n", "out_of_range"), ("least", "size", "out_of_range"), (None, "name", "null"),
    ], key=repr)


def test_a_load_with_bad_keys_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    spaces = lambda *ids: spark.createDataFrame([(i,) for i in ids], "space_id long")
    children = lambda *pairs: spark.createDataFrame(list(pairs), "table_space_id long, database_space_id long")
    registry = lambda *names: spark.createDataFrame([(n,) for n in names], "database_name string")
    for name, df in (("database_space_history", spaces(7)), ("table_space_history", children((1, 7))), ("db_registry", registry("old"))):
        store.replace(name, df)
    found = monitoring.publish_checked(store, {"table_space_history": children((1, 1), (2, None), (3, 7)), "database_space_history": spaces(1, 2), "db_registry": registry("a", "a", None, "b")})
    assert rows(found) == [("database_space_history", 2, 0, 0, True, 2), ("db_registry", 4, 2, 0, False, 1), ("table_space_history", 3, 0, 1, False, 1)]
    assert [r[0] for r in store.read("db_registry").collect()] == ["old"]
    assert rows(monitoring.publish_checked(store, {"table_space_history": children()})) == [("table_space_history", 0, 0, 0, True, 0)]


# ---------------------------------------------------------------- empty copies in the live catalog


@pytest.fixture(scope="module")
def fresh_prefix():
    return f"copy_{dt.datetime.now():%H%M%S%f}_"


# ---------------------------------------------------------------- change risk


def plain_risk(edges, tables, trace):
    """A search from each table."""
    callers, work = defaultdict(set), defaultdict(dict)
    for e in edges:
        callers[e["ref_kind"] == "table", e["ref_database"], e["ref_name"]].add((e["database_name"], e["object_name"]))
    for r in trace:
        work[r["database_name"], r["object_name"]][r["trace_id"]] = (r["cpu_ms"] or 0, r["start_time"])
    for table in tables:
        direct = callers.get((True, *table), set())
        seen, todo = set(direct), list(direct)
        while todo:
            for caller in callers.get((False, *todo.pop()), set()) - seen:
                seen.add(caller)
                todo.append(caller)
        runs = [v for o in seen if o[1] is not None for v in work.get(o, {}).values()]
        yield (*table, len(direct), len(seen), len({o[0] for o in seen}), len(runs), sum(c for c, _ in runs), max((s for _, s in runs), default=None))
