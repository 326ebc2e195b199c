"""Reports from the log of upkeep runs, on small histories made up for these tests."""

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st

from fleetcare.plans.upkeep import first_reached, storage_reconciliation_from, upkeep_effect_from

RUNS = (
    "run_id bigint, database_name string, schema_name string, table_name string, run_kind string, finished_at timestamp_ntz, status string, "
    "files array<struct<file_path:string,change:string,size_bytes:bigint,row_count:bigint>>"
)
INVENTORY = "file_path string, database_name string, schema_name string, table_name string, size_bytes bigint, modified_at timestamp_ntz"
MB = 1 << 20


def run(number, kind, day, files, status="ok"):
    return (number, "shop", "dbo", "orders", kind, day and dt.datetime(2026, 6, day), status, files)


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5))))
def test_first_reached_equals_plain_search(pairs):
    after, wanted = [a for a, _ in pairs], [w for _, w in pairs]
    plain = [next((j for j in range(i + 1, len(after)) if after[j] >= wanted[i]), -1) for i in range(len(after))]
    assert first_reached(after, wanted) == plain


def test_effect_of_a_compaction_and_when_small_files_are_back(spark):
    runs = [
        run(1, "load", 1, [("a", "added", 5 * MB, 10), ("b", "added", 6 * MB, None)]),
        # The last entry of a file counts; entries without a path, change or size do not.
        run(2, "compaction", 2, [("c", "removed", 9 * MB, 1), ("a", "removed", 5 * MB, 10), ("b", "removed", 6 * MB, None), ("c", "added", 100 * MB, 20), (None, "added", 1, 1), ("d", "added", None, 1)]),
        run(3, "compaction", 3, [("c", "removed", 100 * MB, 20)], "failed"),
        run(4, "load", 4, [("e", "added", 1 * MB, 1)]),
        run(5, "archive", 5, []),
        run(6, "load", 6, [("f", "added", 1 * MB, 1)]),
        run(7, "compaction", None, [("f", "removed", 1 * MB, 1)], None),
    ]
    got = {r["run_id"]: r for r in upkeep_effect_from(spark.createDataFrame(runs, RUNS)).collect()}
    assert set(got) == {2, 5}
    first, second = got[2], got[5]
    assert (first["files_before"], first["files_after"], first["bytes_before"], first["bytes_after"]) == (2, 1, 11 * MB, 100 * MB)
    assert (first["small_before"], first["small_after"], first["rows_added"], first["rows_removed"]) == (2, 0, 20, None)
    assert first["refilled_at"] == dt.datetime(2026, 6, 6)
    assert (second["files_before"], second["files_after"], second["rows_added"], second["rows_removed"], second["refilled_at"]) == (2, 2, 0, 0, dt.datetime(2026, 6, 6))


def test_files_on_which_storage_and_log_disagree(spark):
    listed = lambda path, day: (path, "shop", "dbo", "orders", 7, dt.datetime(2026, 6, day))
    inventory = [listed("live", 1), listed("removed", 1), listed("removed late", 1), listed("failed", 2), listed("failed late", 29), listed("unknown", 3), listed("unknown late", 29), listed("unknown", 3)]
    runs = [
        run(1, "load", 1, [(p, "added", 5, 1) for p in ("live", "removed", "removed late", "vanished")]),
        run(2, "compaction", 2, [("removed", "removed", 5, 1), (None, "added", 5, 1)]),
        run(3, "compaction", 28, [("removed late", "removed", 5, 1)]),
        run(4, "compaction", 2, [("failed", "added", 5, 1), ("live", "removed", 5, 1)], "failed"),
        run(5, "compaction", None, [("failed late", "added", 5, 1)], None),
    ]
    got = storage_reconciliation_from(spark.createDataFrame(inventory, INVENTORY), spark.createDataFrame(runs, RUNS))
    assert sorted((r["file_path"], r["problem"], r["run_id"], r["size_bytes"]) for r in got.collect()) == [
        ("failed", "uncommitted", None, 7), ("removed", "removed", 2, 7), ("unknown", "unlogged", None, 7), ("vanished", "missing", 1, 5),
    ]


def test_empty_tables_give_no_rows(spark):
    runs, inventory = spark.createDataFrame([], RUNS), spark.createDataFrame([], INVENTORY)
    assert upkeep_effect_from(runs).count() == storage_reconciliation_from(inventory, runs).count() == 0
