"""Who held which access when: grants matched to traced executions and table accesses, grant
hygiene, dormant and orphan grants, and daily and monthly grant coverage.

A grant matches an activity row when its user and database equal the row's login and database
ignoring case and its period [valid_from, valid_to) contains the row's time (a NULL bound is
open; an inverted period contains nothing). The grant table is far smaller than the activity it
is matched to; the equi-join on the folded names lets Spark broadcast it when its measured size
allows and otherwise shuffle-join with adaptive skew splitting for hot logins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.names import fold, lower
from fleetcare.functions.timeparts import day, month_start, ts
from fleetcare.operators.dedup import accesses, executions
from fleetcare.session import run_dir
from fleetcare.sources.backups import back_up, backup_contents, restore, side_by_side
from fleetcare.sources.snapshot import each_table
from fleetcare.sources.store import TableStore
from fleetcare.sources.tables import read_table

AS_OF = "2026-07-01 00:00:00"
# Order of access types when several grants match: NULL < read < write < admin.
ACCESS_ORDER = {"read": 1, "write": 2, "admin": 3}


def _rank(c: Column) -> Column:
    expr = F.lit(0)
    for name, r in ACCESS_ORDER.items():
        expr = F.when(c == name, r).otherwise(expr)
    return expr


def _unrank(c: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, r in ACCESS_ORDER.items():
        out = F.when(c == r, F.lit(name)).otherwise(out)
    return out


def valid_period(valid_from: Column, valid_to: Column) -> Column:
    """False for inverted periods (both bounds set and valid_to <= valid_from)."""
    return ~(valid_from.isNotNull() & valid_to.isNotNull() & (valid_to <= valid_from))


def grant_keys(grants: DataFrame) -> DataFrame:
    g = grants.filter(valid_period(F.col("valid_from"), F.col("valid_to")))
    return g.select(
        lower("user_name").alias("__u"), lower("database_name").alias("__d"),
        F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
        _rank(F.col("access_type")).alias("__rank"),
    )


def match_grants(rows: DataFrame, row_id: str, login: str, database: str, at: str, grants: DataFrame) -> DataFrame:
    """``rows`` with ``__matched`` (any grant matches) and ``__best`` (highest matching access
    type, NULL when none or only untyped grants match), one output row per input row."""
    g = grant_keys(grants)
    cond = (
        (lower(F.col(login)) == F.col("__u"))
        & (lower(F.col(database)) == F.col("__d"))
        & (F.col("__from").isNull() | (F.col("__from") <= F.col(at)))
        & (F.col("__to").isNull() | (F.col(at) < F.col("__to")))
    )
    joined = rows.join(g, cond, "left")
    keep = [c for c in rows.columns]
    return joined.groupBy(*keep).agg(
        F.max(F.col("__u").isNotNull()).alias("__matched"),
        F.max("__rank").alias("__best_rank"),
    ).withColumn("__best", _unrank(F.col("__best_rank"))).drop("__best_rank")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def trace_permission_audit_from(trace: DataFrame, grants: DataFrame) -> DataFrame:
    """The access each execution's login held on its database at its start time."""
    ex = executions(trace, ["login_name", "database_name", "start_time"])
    m = match_grants(ex, "trace_id", "login_name", "database_name", "start_time", grants)
    return m.select(
        "trace_id", "login_name", "database_name", "start_time",
        F.col("__best").alias("access_type"), F.col("__matched").alias("permitted"),
    )


def trace_permission_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace_permission_audit_from(*_tables(spark, tables_dir, "trace_log", "access_grants"))


def access_without_grant_from(access: DataFrame, grants: DataFrame) -> DataFrame:
    """Daily counts of accesses without a valid grant, and of updates made under grants that
    allow reading only."""
    a = accesses(access, ["login_name", "database_name", "accessed_at", "access_kind"])
    m = match_grants(a, "access_id", "login_name", "database_name", "accessed_at", grants)
    is_update = lower("access_kind") == "update"
    weak = F.coalesce(F.col("__best"), F.lit("")).isin("", "read")
    m = m.withColumn("__ro_update", F.col("__matched") & is_update & weak)
    m = m.withColumn("__bad", ~F.col("__matched") | F.col("__ro_update"))
    return (
        m.filter("__bad")
        .groupBy("database_name", lower("login_name").alias("login_name"), day("accessed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("accesses"),
            F.count(F.when(F.col("__ro_update"), 1)).alias("updates_without_write"),
        )
    )


def access_without_grant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_without_grant_from(*_tables(spark, tables_dir, "table_access", "access_grants"))


def grant_coverage_monthly_from(trace: DataFrame, grants: DataFrame) -> DataFrame:
    """Share of each database's monthly executions that ran under a valid grant."""
    audit = trace_permission_audit_from(trace, grants)
    return audit.groupBy(month_start("start_time").alias("month"), "database_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count(F.when(F.col("permitted"), 1)).alias("permitted"),
    ).withColumn("coverage", F.col("permitted") / F.col("executions"))


def grant_coverage_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grant_coverage_monthly_from(*_tables(spark, tables_dir, "trace_log", "access_grants"))


def grant_hygiene_from(grants: DataFrame, inventory: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Grants with problems: inverted, expired, expiring within 30 days, untyped, open-ended
    admin, or naming a database no server lists."""
    known = inventory.select(fold("database_name").alias("__k")).distinct()
    g = grants.join(known, fold(grants["database_name"]) == F.col("__k"), "left")
    now = ts(as_of)
    vf, vt = F.col("valid_from"), F.col("valid_to")
    checks = [
        ("expired", vt <= now),
        ("expiring", (vt > now) & (vt <= now + F.expr("INTERVAL 30 DAYS"))),
        ("inverted", vf.isNotNull() & vt.isNotNull() & (vt <= vf)),
        ("no_type", F.col("access_type").isNull()),
        ("open_admin", (F.col("access_type") == "admin") & vt.isNull()),
        ("unknown_database", F.col("__k").isNull()),
    ]
    issues = F.array_sort(
        F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    )
    return (
        g.select("user_name", "database_name", issues.alias("issues"))
        .filter(F.size("issues") > 0)
    )


def grant_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grant_hygiene_from(*_tables(spark, tables_dir, "access_grants", "db_inventory"))


def dormant_grants_from(grants: DataFrame, trace: DataFrame, access: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Grants in force whose user has not touched the database in the last ``days`` days."""
    now = ts(as_of)
    since = now - F.expr(f"INTERVAL {days} DAYS")
    act = trace.select(lower("login_name").alias("__u"), lower("database_name").alias("__d"), F.col("start_time").alias("t")).unionByName(
        access.select(lower("login_name").alias("__u"), lower("database_name").alias("__d"), F.col("accessed_at").alias("t"))
    ).filter(F.col("t") < now)
    per = act.groupBy("__u", "__d").agg(
        F.max("t").alias("last_activity"),
        F.count(F.when(F.col("t") >= since, 1)).alias("__recent"),
    )
    vf, vt = F.col("valid_from"), F.col("valid_to")
    in_force = grants.filter((vf.isNull() | (vf <= now)) & (vt.isNull() | (vt > now)))
    joined = in_force.join(
        per, (lower(in_force["user_name"]) == per["__u"]) & (lower(in_force["database_name"]) == per["__d"]), "left"
    )
    return joined.filter(F.coalesce(F.col("__recent"), F.lit(0)) == 0).select(
        "user_name", "database_name", "access_type", "last_activity"
    )


def dormant_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dormant_grants_from(*_tables(spark, tables_dir, "access_grants", "trace_log", "table_access"))


def active_grants_daily_from(grants: DataFrame, first_day: str = "2025-07-01", last_day: str = "2026-06-30") -> DataFrame:
    """Grants in force on each day for each database: each valid period is expanded into the
    days it overlaps within the reporting range."""
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    g = grants.filter(valid_period(F.col("valid_from"), F.col("valid_to")))
    start = F.greatest(lo, F.coalesce(F.to_date("valid_from"), lo))
    end = F.least(hi, F.coalesce(F.to_date(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")), hi))
    days = g.filter(start <= end).select(
        "database_name", "access_type", F.explode(F.sequence(start, end)).alias("day")
    )
    return days.groupBy("day", "database_name").agg(
        F.count(F.lit(1)).alias("active_grants"),
        F.count(F.when(F.col("access_type").isin("write", "admin"), 1)).alias("writers"),
    )


def active_grants_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_grants_daily_from(read_table(spark, tables_dir, "access_grants"))


def orphan_grants_from(grants: DataFrame, inventory: DataFrame) -> DataFrame:
    """Grants on databases that no server lists (names ignoring case and trailing spaces)."""
    known = inventory.select(fold("database_name").alias("__k")).distinct()
    g = grants.filter(F.col("database_name").isNotNull())
    return g.join(known, fold(g["database_name"]) == F.col("__k"), "left_anti").select(
        "user_name", "database_name", "access_type", "valid_from", "valid_to"
    )


def orphan_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_grants_from(*_tables(spark, tables_dir, "access_grants", "db_inventory"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_AUDIT = """
WITH ex AS (SELECT DISTINCT ON (trace_id) trace_id, login_name, database_name, start_time FROM trace_log),
g AS (SELECT lower(user_name) AS u, lower(database_name) AS d, valid_from, valid_to,
             CASE access_type WHEN 'read' THEN 1 WHEN 'write' THEN 2 WHEN 'admin' THEN 3 ELSE 0 END AS rk
      FROM access_grants WHERE NOT (valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to <= valid_from)),
audit AS (
  SELECT ex.trace_id, ex.login_name, ex.database_name, ex.start_time,
         CASE max(g.rk) WHEN 1 THEN 'read' WHEN 2 THEN 'write' WHEN 3 THEN 'admin' END AS access_type,
         count(g.u) > 0 AS permitted
  FROM ex LEFT JOIN g ON lower(ex.login_name) = g.u AND lower(ex.database_name) = g.d
       AND (g.valid_from IS NULL OR g.valid_from <= ex.start_time) AND (g.valid_to IS NULL OR ex.start_time < g.valid_to)
  GROUP BY ALL)
"""

TRACE_PERMISSION_AUDIT_SQL = _AUDIT + "SELECT * FROM audit"

GRANT_COVERAGE_MONTHLY_SQL = _AUDIT + """
SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, database_name, count(*) AS executions,
       count(*) FILTER (WHERE permitted) AS permitted, count(*) FILTER (WHERE permitted) / count(*) AS coverage
FROM audit GROUP BY ALL
"""

ACCESS_WITHOUT_GRANT_SQL = """
WITH a AS (SELECT DISTINCT ON (access_id) access_id, login_name, database_name, accessed_at, access_kind FROM table_access),
g AS (SELECT lower(user_name) AS u, lower(database_name) AS d, valid_from, valid_to,
             CASE access_type WHEN 'read' THEN 1 WHEN 'write' THEN 2 WHEN 'admin' THEN 3 ELSE 0 END AS rk
      FROM access_grants WHERE NOT (valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to <= valid_from)),
m AS (
  SELECT a.access_id, a.login_name, a.database_name, a.accessed_at, lower(a.access_kind) = 'update' AS is_update,
         count(g.u) > 0 AS matched, coalesce(max(g.rk), 0) AS best
  FROM a LEFT JOIN g ON lower(a.login_name) = g.u AND lower(a.database_name) = g.d
       AND (g.valid_from IS NULL OR g.valid_from <= a.accessed_at) AND (g.valid_to IS NULL OR a.accessed_at < g.valid_to)
  GROUP BY ALL),
f AS (SELECT *, matched AND coalesce(is_update, false) AND best <= 1 AS ro FROM m)
SELECT database_name, lower(login_name) AS login_name, CAST(accessed_at AS DATE) AS day,
       count(*) AS accesses, count(*) FILTER (WHERE ro) AS updates_without_write
FROM f WHERE NOT matched OR ro GROUP BY ALL
"""

GRANT_HYGIENE_SQL = """
WITH k AS (SELECT DISTINCT lower(rtrim(database_name)) AS k FROM db_inventory),
g AS (
  SELECT user_name, database_name,
         list_sort(list_filter([
           CASE WHEN valid_to <= TIMESTAMP '2026-07-01' THEN 'expired' END,
           CASE WHEN valid_to > TIMESTAMP '2026-07-01' AND valid_to <= TIMESTAMP '2026-07-31' THEN 'expiring' END,
           CASE WHEN valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to <= valid_from THEN 'inverted' END,
           CASE WHEN access_type IS NULL THEN 'no_type' END,
           CASE WHEN access_type = 'admin' AND valid_to IS NULL THEN 'open_admin' END,
           CASE WHEN lower(rtrim(database_name)) NOT IN (SELECT k FROM k) THEN 'unknown_database' END], lambda x: x IS NOT NULL)) AS issues
  FROM access_grants)
SELECT * FROM g WHERE len(issues) > 0
"""

DORMANT_GRANTS_SQL = """
WITH act AS (
  SELECT lower(login_name) AS u, lower(database_name) AS d, start_time AS t FROM trace_log
  UNION ALL SELECT lower(login_name), lower(database_name), accessed_at FROM table_access),
per AS (SELECT u, d, max(t) AS last_activity, count(*) FILTER (WHERE t >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY) AS recent
        FROM act WHERE t < TIMESTAMP '2026-07-01' GROUP BY ALL)
SELECT g.user_name, g.database_name, g.access_type, p.last_activity
FROM access_grants g LEFT JOIN per p ON lower(g.user_name) = p.u AND lower(g.database_name) = p.d
WHERE (g.valid_from IS NULL OR g.valid_from <= TIMESTAMP '2026-07-01')
  AND (g.valid_to IS NULL OR g.valid_to > TIMESTAMP '2026-07-01')
  AND coalesce(p.recent, 0) = 0
"""

ACTIVE_GRANTS_DAILY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, database_name, count(*) AS active_grants,
       count(*) FILTER (WHERE access_type IN ('write', 'admin')) AS writers
FROM days JOIN access_grants g
  ON (g.valid_from IS NULL OR g.valid_from < CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)
 AND (g.valid_to IS NULL OR g.valid_to > CAST(day AS TIMESTAMP))
 AND NOT (g.valid_from IS NOT NULL AND g.valid_to IS NOT NULL AND g.valid_to <= g.valid_from)
GROUP BY ALL
"""

ORPHAN_GRANTS_SQL = """
SELECT user_name, database_name, access_type, valid_from, valid_to FROM access_grants
WHERE database_name IS NOT NULL
  AND lower(rtrim(database_name)) NOT IN (SELECT lower(rtrim(database_name)) FROM db_inventory)
"""


# ---------------------------------------------------------------- grants over time

GRANT = ["user_name", "database_name"]
GRANT_VALUES = ["access_type", "valid_from", "valid_to"]
BACKUPS = "grant_backups"


def grant_changes_from(before: DataFrame, after: DataFrame) -> DataFrame:
    """Grants added, removed or changed between two states, with their values in both. Names are
    compared exactly as written; NULL equals NULL."""
    side = lambda df, tag: df.select(*GRANT, F.struct(*GRANT_VALUES).alias(tag))
    both = side(before, "old").join(side(after, "new"), GRANT, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *GRANT, "change", *[F.col(f"{tag}.{v}").alias(f"{tag}_{v}") for tag in ("old", "new") for v in GRANT_VALUES]
    )


def grant_changes(spark: SparkSession, tables_dir: str, since: str = "2026-06-01 00:00:00") -> DataFrame:
    """Changes from the grant snapshot taken at ``since`` to the grants as they stand."""
    before = read_table(spark, tables_dir, "grant_snapshots").filter(F.col("snapshot_at") == F.lit(since).cast("timestamp_ntz"))
    return grant_changes_from(before, read_table(spark, tables_dir, "access_grants"))


def grant_history_from(snapshots: DataFrame) -> DataFrame:
    """One row per grant version: a longest run of consecutive snapshots that hold the grant with
    the same values. ``seen_until`` is the snapshot after the run, NULL if the run is still open."""
    times = snapshots.select("snapshot_at").distinct()  # one row per snapshot taken
    order = Window.orderBy("snapshot_at")
    numbered = times.select("snapshot_at", F.row_number().over(order).alias("number"), F.lead("snapshot_at").over(order).alias("following"))
    of_grant = Window.partitionBy(*GRANT).orderBy("number")
    values = F.struct(*GRANT_VALUES)
    goes_on = (F.lag("number").over(of_grant) == F.col("number") - 1) & F.lag(values).over(of_grant).eqNullSafe(values)
    marked = snapshots.join(numbered, "snapshot_at").withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("starts").over(of_grant))
    return runs.groupBy(*GRANT, *GRANT_VALUES, "run").agg(
        F.min("snapshot_at").alias("seen_from"), F.max_by("following", "number").alias("seen_until"), F.count(F.lit(1)).alias("snapshots")
    ).drop("run")


def grant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grant_history_from(read_table(spark, tables_dir, "grant_snapshots"))


def back_up_grants(store: TableStore, states: dict[str, DataFrame]) -> DataFrame:
    """Back up the states of the grants, by time and in that order, and prove that each can be restored.

    One row per state: the kind of its backup, the rows that it added, changed and removed, and
    whether the rows restored from the backups are exactly those of the state."""
    for at, rows in states.items():
        back_up(store, BACKUPS, at, rows.select(*GRANT, *GRANT_VALUES), GRANT)

    def restored(at: str) -> tuple:
        both = side_by_side(restore(store, BACKUPS, at), states[at].select(*GRANT, *GRANT_VALUES), GRANT)
        return at, *both.agg(F.count("old"), F.coalesce(F.bool_and(F.col("old").eqNullSafe(F.col("new"))), F.lit(True))).first()

    checks = [(number, *check) for number, check in enumerate(each_table(restored, list(states)))]
    found = store.spark.createDataFrame(checks, "number int, state_at string, restored_rows long, matches boolean")
    return found.join(backup_contents(store, BACKUPS), "number", "left").select(
        F.col("state_at").cast("timestamp_ntz").alias("state_at"), F.when(F.col("number") == 0, "full").otherwise("difference").alias("backup_kind"),
        *[F.coalesce(change, F.lit(0)).alias(change) for change in ("added", "changed", "removed")], "restored_rows", "matches",
    )


def incremental_backup(spark: SparkSession, tables_dir: str, now: str = "2026-07-01 00:00:00") -> DataFrame:
    """All grant snapshots and the grants as they stand ``now``, backed up one after the other."""
    snapshots = read_table(spark, tables_dir, "grant_snapshots")
    times = [r[0] for r in snapshots.select(F.col("snapshot_at").cast("string")).distinct().orderBy("snapshot_at").collect()]
    states = {at: snapshots.filter(F.col("snapshot_at") == F.lit(at).cast("timestamp_ntz")) for at in times}
    states[now] = read_table(spark, tables_dir, "access_grants")
    return back_up_grants(TableStore(spark, run_dir(spark, "incremental_backup")), states)


INCREMENTAL_BACKUP_SQL = """
WITH s AS (SELECT * FROM grant_snapshots UNION ALL BY NAME SELECT TIMESTAMP '2026-07-01' AS snapshot_at, * FROM access_grants),
t AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS before FROM (SELECT DISTINCT snapshot_at FROM s)),
n AS (SELECT t.snapshot_at AS state_at, any_value(t.before) AS before, count(*) AS restored_rows, count(*) FILTER (o.user_name IS NULL) AS added,
        count(*) FILTER (o.user_name IS NOT NULL AND (s.access_type IS DISTINCT FROM o.access_type
          OR s.valid_from IS DISTINCT FROM o.valid_from OR s.valid_to IS DISTINCT FROM o.valid_to)) AS changed
      FROM t JOIN s USING (snapshot_at)
      LEFT JOIN s o ON o.snapshot_at = t.before AND o.user_name = s.user_name AND o.database_name = s.database_name GROUP BY 1)
SELECT state_at, CASE WHEN before IS NULL THEN 'full' ELSE 'difference' END AS backup_kind, added, changed,
       coalesce(lag(restored_rows) OVER (ORDER BY state_at), 0) + added - restored_rows AS removed, restored_rows, true AS matches
FROM n
"""

GRANT_CHANGES_SQL = """
WITH o AS (SELECT * FROM grant_snapshots WHERE snapshot_at = TIMESTAMP '2026-06-01')
SELECT coalesce(o.user_name, n.user_name) AS user_name, coalesce(o.database_name, n.database_name) AS database_name,
       CASE WHEN o.user_name IS NULL THEN 'added' WHEN n.user_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.access_type AS old_access_type, o.valid_from AS old_valid_from, o.valid_to AS old_valid_to,
       n.access_type AS new_access_type, n.valid_from AS new_valid_from, n.valid_to AS new_valid_to
FROM o FULL JOIN access_grants n ON o.user_name = n.user_name AND o.database_name = n.database_name
WHERE o.user_name IS NULL OR n.user_name IS NULL OR o.access_type IS DISTINCT FROM n.access_type
   OR o.valid_from IS DISTINCT FROM n.valid_from OR o.valid_to IS DISTINCT FROM n.valid_to
"""

GRANT_HISTORY_SQL = """
WITH t AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS k, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS following
           FROM (SELECT DISTINCT snapshot_at FROM grant_snapshots)),
g AS (SELECT s.*, t.k, t.following, t.k - row_number() OVER (
        PARTITION BY user_name, database_name, access_type, valid_from, valid_to ORDER BY t.k) AS run
      FROM grant_snapshots s JOIN t USING (snapshot_at))
SELECT user_name, database_name, access_type, valid_from, valid_to, seen_from, following AS seen_until, snapshots
FROM (SELECT user_name, database_name, access_type, valid_from, valid_to, min(snapshot_at) AS seen_from, max(k) AS k, count(*) AS snapshots
      FROM g GROUP BY user_name, database_name, access_type, valid_from, valid_to, run) JOIN t USING (k)
"""
