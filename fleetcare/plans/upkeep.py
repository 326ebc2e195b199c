"""What the log of upkeep runs says about storage: how each compaction or archive run changed its
table, and where the files on storage and the log disagree.

A run lists the files that it ``added`` to its table or ``removed`` from it. Only runs that ended
with status ``ok`` changed anything; failed and dead runs list what they tried.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.timeparts import ts
from fleetcare.operators.dedup import files
from fleetcare.plans.storage import SMALL, TABLE_KEYS
from fleetcare.session import ensure_importable
from fleetcare.sources.tables import read_table

RECONCILED_AS_OF = "2026-07-01 01:00:00"
GRACE_DAYS = 7  # younger files may belong to a run that has not finished or a reader that still needs them


def file_changes(runs: DataFrame, columns: list[str], usable: Column) -> DataFrame:
    """The last ``usable`` entry of each run for each file: ``columns`` of the run with file_path,
    change, size_bytes and row_count. ``usable`` is a condition on the entry ``f``."""
    entries = runs.select("run_id", *columns, F.posexplode("files").alias("place", "f")).filter(usable)
    last = F.max(F.struct("place", "f.change", "f.size_bytes", "f.row_count")).alias("last")
    return entries.groupBy("run_id", *columns, F.col("f.file_path").alias("file_path")).agg(last).select(
        "run_id", *columns, "file_path", "last.change", "last.size_bytes", "last.row_count"
    )


# ---------------------------------------------------------------- effect of runs

EFFECT = (
    "run_id bigint, database_name string, schema_name string, table_name string, run_kind string, finished_at timestamp_ntz, "
    "files_before bigint, files_after bigint, bytes_before bigint, bytes_after bigint, small_before bigint, small_after bigint, "
    "rows_added bigint, rows_removed bigint, refilled_at timestamp_ntz"
)


def first_reached(after: list[int], wanted: list[int]) -> list[int]:
    """For each place i, the first later place whose ``after`` is at least ``wanted[i]``, or -1.

    From the end on, only places that exceed all nearer ones can be an answer, so they are kept in
    order of size and searched by halves."""
    found, places, negated = [-1] * len(after), [], []
    for i in range(len(after) - 1, -1, -1):
        at = bisect_right(negated, -wanted[i])
        if at:
            found[i] = places[at - 1]
        while negated and -negated[-1] <= after[i]:
            negated.pop()
            places.pop()
        negated.append(-after[i])
        places.append(i)
    return found


def follow_table(runs: pd.DataFrame) -> pd.DataFrame:
    """Totals of one table before and after each of its runs, from what each run changed."""
    runs = runs.sort_values(["finished_at", "run_id"], ignore_index=True)
    for total in ("files", "bytes", "small"):
        runs[f"{total}_after"] = runs[total].cumsum()
        runs[f"{total}_before"] = runs[f"{total}_after"] - runs[total]
    at = pd.Series(first_reached(runs["small_after"].tolist(), runs["small_before"].tolist()))
    runs["refilled_at"] = runs["finished_at"].reindex(at.where(at >= 0, len(runs))).to_numpy()
    return runs.loc[runs["run_kind"].isin(["compaction", "archive"]), [c.split()[0] for c in EFFECT.split(", ")]]


def upkeep_effect_from(runs: DataFrame) -> DataFrame:
    """One row per finished compaction or archive run: files, bytes and small files of its table
    before and after it, rows in the files it added and removed, and when the table first had as many
    small files again as before the run (NULL if it never did).

    A file's history is followed on its own, which gives each run's change of the totals. Only these
    sums, one short row per run, are brought together by table."""
    ensure_importable(runs.sparkSession)
    done = runs.filter((F.col("status") == "ok") & F.col("finished_at").isNotNull())
    changes = file_changes(done, [*TABLE_KEYS, "finished_at"], F.col("f.file_path").isNotNull() & F.col("f.change").isNotNull() & F.col("f.size_bytes").isNotNull())
    earlier = Window.partitionBy(*TABLE_KEYS, "file_path").orderBy("finished_at", "run_id")
    was = F.lag(F.when(F.col("change") == "added", F.col("size_bytes"))).over(earlier)
    now = F.when(F.col("change") == "added", F.col("size_bytes"))
    held = lambda size, amount: F.coalesce(F.when(size.isNotNull(), amount), F.lit(0))
    small = lambda size: (size < SMALL).cast("long")
    rows = lambda change: F.when(F.count_if((F.col("change") == change) & F.col("row_count").isNull()) == 0, F.coalesce(F.sum(F.when(F.col("change") == change, F.col("row_count"))), F.lit(0)))
    sums = changes.withColumn("was", was).withColumn("now", now).groupBy("run_id").agg(
        F.sum(held(F.col("now"), F.lit(1)) - held(F.col("was"), F.lit(1))).cast("long").alias("files"),
        F.sum(held(F.col("now"), F.col("now")) - held(F.col("was"), F.col("was"))).alias("bytes"),
        F.sum(held(F.col("now"), small(F.col("now"))) - held(F.col("was"), small(F.col("was")))).alias("small"),
        rows("added").alias("rows_added"), rows("removed").alias("rows_removed"), F.lit(True).alias("listed"),
    )
    # A run without usable entries changed nothing; unknown row counts stay NULL.
    zero = lambda name: F.when(F.col("listed").isNull(), F.lit(0)).otherwise(F.col(name)).cast("long").alias(name)
    steps = done.select("run_id", *TABLE_KEYS, "run_kind", "finished_at").join(sums, "run_id", "left").select(
        "run_id", *TABLE_KEYS, "run_kind", "finished_at", *[zero(c) for c in ("files", "bytes", "small")],
        # As text, since pandas would turn numbers beside a NULL into floats.
        *[zero(c).cast("string").alias(c) for c in ("rows_added", "rows_removed")],
    )
    followed = EFFECT.replace("rows_added bigint, rows_removed bigint", "rows_added string, rows_removed string")
    effect = steps.groupBy(*TABLE_KEYS).applyInPandas(follow_table, followed)
    return effect.withColumns({c: F.col(c).cast("long") for c in ("rows_added", "rows_removed")})


def upkeep_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep_effect_from(read_table(spark, tables_dir, "upkeep_runs"))


# ---------------------------------------------------------------- files against the log

def storage_reconciliation_from(inventory: DataFrame, runs: DataFrame, as_of: str = RECONCILED_AS_OF) -> DataFrame:
    """One row per file on which storage and the log of runs disagree.

    ``missing``: the log says that the table holds it, but it is not on storage. The others are on
    storage and can be deleted: ``removed`` by a run, ``uncommitted`` leftovers of runs that never
    ended well, and ``unlogged`` files of no run, each only after ``GRACE_DAYS``. A file that was
    added last is never offered for deletion."""
    limit = ts(as_of) - F.expr(f"INTERVAL {GRACE_DAYS} DAYS")
    counts = (F.col("status") == "ok") & (F.col("finished_at") <= ts(as_of))
    entries = runs.withColumn("counts", counts).select("run_id", "finished_at", *TABLE_KEYS, "counts", F.posexplode("files").alias("place", "f")).filter("f.file_path is not null")
    last = F.max(F.when(F.col("counts"), F.struct("finished_at", "run_id", "place", "f.change", "f.size_bytes", *TABLE_KEYS)))
    logged = entries.groupBy(F.col("f.file_path").alias("file_path")).agg(last.alias("last"), F.lit(True).alias("logged"))
    stored = files(inventory, [*TABLE_KEYS, "size_bytes", "modified_at"]).withColumn("stored", F.lit(True))
    both = stored.join(logged, "file_path", "full")
    old = F.col("modified_at") < limit
    problem = (
        F.when(F.col("stored").isNull(), F.when(F.col("last.change") == "added", "missing"))
        .when(F.col("logged").isNull(), F.when(old, "unlogged"))
        .when(F.col("last").isNull(), F.when(old, "uncommitted"))
        .when((F.col("last.change") == "removed") & (F.col("last.finished_at") < limit), "removed")
    )
    known = lambda name: F.when(F.col("stored"), both[name]).otherwise(F.col(f"last.{name}")).alias(name)
    return both.withColumn("problem", problem).filter("problem is not null").select(
        "file_path", "problem", F.col("last.run_id").alias("run_id"), *[known(c) for c in (*TABLE_KEYS, "size_bytes")]
    )


def storage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage_reconciliation_from(read_table(spark, tables_dir, "file_inventory"), read_table(spark, tables_dir, "upkeep_runs"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

UPKEEP_EFFECT_SQL = """
WITH runs AS (SELECT * FROM upkeep_runs WHERE status = 'ok' AND finished_at IS NOT NULL),
entries AS (SELECT run_id, unnest(files) AS f, generate_subscripts(files, 1) AS place FROM runs),
changes AS (SELECT DISTINCT ON (run_id, f.file_path) run_id, f.file_path AS file_path, f.change AS change, f.size_bytes AS size_bytes, f.row_count AS row_count
            FROM entries WHERE f.file_path IS NOT NULL AND f.change IS NOT NULL AND f.size_bytes IS NOT NULL ORDER BY run_id, f.file_path, place DESC),
spans AS (SELECT c.*, r.database_name, r.schema_name, r.table_name, r.finished_at,
                 lead(r.finished_at) OVER w AS until, lead(c.run_id) OVER w AS until_run
          FROM changes c JOIN runs r USING (run_id)
          WINDOW w AS (PARTITION BY r.database_name, r.schema_name, r.table_name, c.file_path ORDER BY r.finished_at, c.run_id)),
after AS (SELECT r.run_id, r.database_name, r.schema_name, r.table_name, r.run_kind, r.finished_at, count(s.run_id) AS files_after,
                 coalesce(sum(s.size_bytes), 0) AS bytes_after, count(*) FILTER (WHERE s.size_bytes < 67108864) AS small_after
          FROM runs r LEFT JOIN spans s ON s.change = 'added' AND s.database_name = r.database_name AND s.schema_name = r.schema_name AND s.table_name = r.table_name
               AND (s.finished_at, s.run_id) <= (r.finished_at, r.run_id) AND (s.until IS NULL OR (s.until, s.until_run) > (r.finished_at, r.run_id))
          GROUP BY ALL),
both_sides AS (SELECT *, coalesce(lag(files_after) OVER w, 0) AS files_before, coalesce(lag(bytes_after) OVER w, 0) AS bytes_before, coalesce(lag(small_after) OVER w, 0) AS small_before
               FROM after WINDOW w AS (PARTITION BY database_name, schema_name, table_name ORDER BY finished_at, run_id)),
moved AS (SELECT run_id, CASE WHEN count(*) FILTER (WHERE change = 'added' AND row_count IS NULL) = 0 THEN coalesce(sum(row_count) FILTER (WHERE change = 'added'), 0) END AS rows_added,
                 CASE WHEN count(*) FILTER (WHERE change = 'removed' AND row_count IS NULL) = 0 THEN coalesce(sum(row_count) FILTER (WHERE change = 'removed'), 0) END AS rows_removed
          FROM changes GROUP BY run_id)
SELECT b.*, CASE WHEN m.run_id IS NULL THEN 0 ELSE m.rows_added END AS rows_added, CASE WHEN m.run_id IS NULL THEN 0 ELSE m.rows_removed END AS rows_removed,
       (SELECT min(l.finished_at) FROM after l WHERE l.database_name = b.database_name AND l.schema_name = b.schema_name AND l.table_name = b.table_name
          AND (l.finished_at, l.run_id) > (b.finished_at, b.run_id) AND l.small_after >= b.small_before) AS refilled_at
FROM both_sides b LEFT JOIN moved m ON m.run_id = b.run_id WHERE b.run_kind IN ('compaction', 'archive')
"""

STORAGE_RECONCILIATION_SQL = """
WITH entries AS (SELECT * EXCLUDE (files), unnest(files) AS f, generate_subscripts(files, 1) AS place FROM upkeep_runs),
named AS (SELECT * FROM entries WHERE f.file_path IS NOT NULL),
last AS (SELECT DISTINCT ON (f.file_path) f.file_path AS file_path, f.change AS change, f.size_bytes AS size_bytes, run_id, finished_at, database_name, schema_name, table_name
         FROM named WHERE status = 'ok' AND finished_at <= TIMESTAMP '2026-07-01 01:00:00' ORDER BY f.file_path, finished_at DESC, run_id DESC, place DESC),
stored AS (SELECT DISTINCT ON (file_path) * FROM file_inventory),
found AS (
  SELECT s.file_path, l.run_id, s.database_name, s.schema_name, s.table_name, s.size_bytes,
         CASE WHEN l.change = 'removed' AND l.finished_at < TIMESTAMP '2026-06-24 01:00:00' THEN 'removed'
              WHEN l.run_id IS NOT NULL OR s.modified_at >= TIMESTAMP '2026-06-24 01:00:00' THEN NULL
              WHEN s.file_path IN (SELECT f.file_path FROM named) THEN 'uncommitted' ELSE 'unlogged' END AS problem
  FROM stored s LEFT JOIN last l USING (file_path)
  UNION ALL
  SELECT file_path, run_id, database_name, schema_name, table_name, size_bytes, 'missing' FROM last
  WHERE change = 'added' AND file_path NOT IN (SELECT file_path FROM stored))
SELECT * FROM found WHERE problem IS NOT NULL
"""
