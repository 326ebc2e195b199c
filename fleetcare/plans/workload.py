"""Workload reports over the statement trace.

Most reports first keep one row per trace_id (copies are identical), shuffling on that
near-unique key, and then aggregate with map-side combine, so the procedure that carries a
large share of all calls is folded into partial sums before any shuffle on report keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.functions.fingerprint import fingerprint
from fleetcare.functions.names import lower
from fleetcare.functions.timeparts import day, hour_start, month_start, week_start, weekday
from fleetcare.operators.dedup import by_group_size, executions
from fleetcare.operators.ranks import nearest_rank
from fleetcare.operators.running import bucketed_running
from fleetcare.operators.trend import arithmetic_sums, ols_from_sums
from fleetcare.sources.tables import read_table


def _trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trace_log")


# ---------------------------------------------------------------- execution details / summary

DETAIL_KEYS = [
    "log_date", "statement_text", "application", "database_id", "database_name",
    "host_name", "login_name", "os_user", "object_name", "server_name",
]


def execution_details_from(trace: DataFrame) -> DataFrame:
    """Repeated statements collapsed by start day and caller: first start, last end, cost
    totals, mean duration and call count.

    Most statements are long and ran once or a few times. Their copies are dropped and their totals taken over
    the same sorted rows, so the texts are shuffled once and no table of them is held in memory."""
    totals = {
        "start_time": F.min("start_time"),
        "end_time": F.max("end_time"),
        "duration_ms": F.sum("duration_us"),
        "avg_duration_ms": F.avg(F.col("duration_us") / 1000.0),
        "read_count": F.sum("reads"),
        "write_count": F.sum("writes"),
        "cpu_ms": F.sum("cpu_ms"),
        "row_count": F.sum("row_count"),
        "exec_count": F.count(F.lit(1)),
    }
    ordinary, large = by_group_size(trace.withColumn("log_date", day("start_time")), DETAIL_KEYS)
    group = Window.partitionBy(*DETAIL_KEYS)
    each = executions(ordinary, window=group.orderBy("trace_id"))
    each = each.select(*DETAIL_KEYS, "trace_id", F.min("trace_id").over(group).alias("__first"), *[c.over(group).alias(n) for n, c in totals.items()])
    few = each.filter(F.col("trace_id").eqNullSafe(F.col("__first"))).drop("trace_id", "__first")
    many = executions(large).groupBy(*DETAIL_KEYS).agg(*[c.alias(n) for n, c in totals.items()])
    return few.unionByName(many).withColumn("duration_ms", F.col("duration_ms") / 1000.0)


def execution_details_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return execution_details_from(_trace(spark, tables_dir))


SUMMARY_KEYS = ["log_date", "object_name", "application", "database_id", "database_name"]
SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "avg_duration", "avg_reads", "avg_writes", "avg_cpu", "row_count", "exec_count",
]


def summary_sums(ex: DataFrame) -> DataFrame:
    """Additive pieces of the daily summary (sums and non-NULL counts) of executions with their
    ``log_date``, so that partial results of disjoint executions can be merged exactly."""
    return ex.groupBy(*SUMMARY_KEYS).agg(
        F.sum("duration_us").alias("s_duration"), F.count("duration_us").alias("n_duration"),
        F.sum("reads").alias("s_reads"), F.count("reads").alias("n_reads"),
        F.sum("writes").alias("s_writes"), F.count("writes").alias("n_writes"),
        F.sum("cpu_ms").alias("s_cpu"), F.count("cpu_ms").alias("n_cpu"),
        F.sum("row_count").alias("row_count"),
        F.count(F.lit(1)).alias("exec_count"),
    )


def summary_from_sums(sums: DataFrame) -> DataFrame:
    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))

    return sums.select(
        *SUMMARY_KEYS,
        mean("s_duration", "n_duration").alias("avg_duration"),
        mean("s_reads", "n_reads").alias("avg_reads"),
        mean("s_writes", "n_writes").alias("avg_writes"),
        mean("s_cpu", "n_cpu").alias("avg_cpu"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("exec_count").cast("long").alias("exec_count"),
    )


def execution_summary_from(trace: DataFrame) -> DataFrame:
    """Daily means of duration, reads, writes and CPU with row and call totals per object,
    application and database, computed from the raw executions."""
    ordinary, large = by_group_size(trace.withColumn("log_date", day("start_time")), SUMMARY_KEYS)
    few = executions(ordinary, window=Window.partitionBy(*SUMMARY_KEYS).orderBy("trace_id"))
    return summary_from_sums(summary_sums(few).unionByName(summary_sums(executions(large))))


def execution_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return execution_summary_from(_trace(spark, tables_dir))


# ---------------------------------------------------------------- cost and activity

def application_cost_share_from(trace: DataFrame) -> DataFrame:
    """Each application's share of a database's daily CPU."""
    app = F.lower(F.regexp_replace(F.col("application"), r"^\s+|\s+$", ""))
    ex = executions(trace, ["start_time", "database_name", "application", "cpu_ms"])
    per = ex.groupBy(
        day("start_time").alias("day"), "database_name", F.coalesce(app, F.lit("(none)")).alias("application")
    ).agg(F.sum("cpu_ms").alias("cpu_ms"))
    total = F.sum("cpu_ms").over(Window.partitionBy("day", "database_name"))
    return per.withColumn("share", F.when(total != 0, F.col("cpu_ms") / total))


def application_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return application_cost_share_from(_trace(spark, tables_dir))


def database_activity_rank_from(trace: DataFrame) -> DataFrame:
    """Databases ranked by monthly CPU (dense rank, highest first)."""
    ex = executions(trace, ["start_time", "database_name", "cpu_ms"])
    per = ex.groupBy(month_start("start_time").alias("month"), "database_name").agg(
        F.sum("cpu_ms").alias("cpu_ms"), F.count(F.lit(1)).alias("executions")
    )
    w = Window.partitionBy("month").orderBy(F.col("cpu_ms").desc())
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


def database_activity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return database_activity_rank_from(_trace(spark, tables_dir))


def workload_heatmap_from(trace: DataFrame) -> DataFrame:
    """Executions, CPU and mean duration per database by weekday (1 = Monday) and hour."""
    ex = executions(trace, ["start_time", "database_name", "cpu_ms", "duration_us"])
    return ex.groupBy(
        "database_name", weekday("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("cpu_ms").alias("cpu_ms"),
        F.avg("duration_us").alias("avg_duration_us"),
    )


def workload_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload_heatmap_from(_trace(spark, tables_dir))


def login_activity_daily_from(trace: DataFrame) -> DataFrame:
    """Daily executions, databases and hosts touched, and CPU per login (lower-cased)."""
    ex = executions(trace, ["start_time", "login_name", "database_name", "host_name", "cpu_ms"])
    return ex.groupBy(lower("login_name").alias("login_name"), day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.countDistinct("database_name").alias("databases"),
        F.countDistinct(lower("host_name")).alias("hosts"),
        F.sum("cpu_ms").alias("cpu_ms"),
    )


def login_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_activity_daily_from(_trace(spark, tables_dir))


def late_arrival_from(trace: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """How late rows reach the collector, per server and start day. The lag is captured_at
    minus end_time (start_time for aborted calls), in whole seconds rounded down."""
    ex = executions(trace, ["server_name", "start_time", "end_time", "captured_at"])
    micros = F.expr("timestampdiff(MICROSECOND, coalesce(end_time, start_time), captured_at)")
    lag = F.floor(micros / F.lit(1_000_000)).cast("long")
    ex = ex.withColumn("lag", lag)
    return ex.groupBy("server_name", day("start_time").alias("start_date")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum(F.when(F.col("lag") > late_after_s, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("lag").alias("max_lag_s"),
    ).withColumn("late_share", F.col("late_rows") / F.col("executions"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_from(_trace(spark, tables_dir))


# ---------------------------------------------------------------- statement fingerprints

def _fingerprinted(trace: DataFrame) -> DataFrame:
    ex = executions(trace, ["database_name", "statement_text", "cpu_ms", "duration_us", "start_time"])
    return ex.withColumn("fingerprint", fingerprint("statement_text")).drop("statement_text")


def statement_fingerprints_from(trace: DataFrame) -> DataFrame:
    """Executions grouped by statement shape per database, with their cost."""
    return _fingerprinted(trace).groupBy("database_name", "fingerprint").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("cpu_ms").alias("cpu_ms"),
        F.sum("duration_us").alias("duration_us"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def statement_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_fingerprints_from(_trace(spark, tables_dir))


def top_statements_by_cpu_from(trace: DataFrame, k: int = 10) -> DataFrame:
    """The k statement shapes with most CPU in each database (ties: binary order)."""
    fp = statement_fingerprints_from(trace)
    w = Window.partitionBy("database_name").orderBy(F.col("cpu_ms").desc_nulls_last(), F.col("fingerprint"))
    return (
        fp.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("database_name", "rank", "fingerprint", "cpu_ms", "executions")
    )


def top_statements_by_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_statements_by_cpu_from(_trace(spark, tables_dir))


def heavy_statements_from(trace: DataFrame, share: float = 0.005) -> DataFrame:
    """Statement shapes above ``share`` of all executions, with their counts.

    Fingerprints are few compared with executions, so the exact count per fingerprint is one
    partially-aggregated group-by; the grand total is a scalar subquery over the same counts
    (partial sums, one value), so no step gathers the fingerprints into one partition. The
    counts are exact, which meets any stated approximation bound."""
    counts = _fingerprinted(trace).groupBy("fingerprint").agg(F.count(F.lit(1)).alias("est_executions"))
    total = counts.select(F.sum("est_executions")).scalar()
    return counts.filter(F.col("est_executions") > total * F.lit(share))


def heavy_statements_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_statements_from(_trace(spark, tables_dir))


def statement_regressions_from(trace: DataFrame, min_n: int = 20, factor: float = 2.0) -> DataFrame:
    """Statement shapes whose mean duration more than doubled from one week to the next."""
    fp = _fingerprinted(trace).filter(F.col("duration_us").isNotNull())
    weekly = fp.groupBy("database_name", "fingerprint", week_start("start_time").alias("week_start")).agg(
        F.avg("duration_us").alias("mean_us"), F.count(F.lit(1)).alias("n")
    )
    prev = weekly.select(
        "database_name", "fingerprint",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("mean_us").alias("prev_mean_us"), F.col("n").alias("prev_n"),
    )
    return (
        weekly.join(prev, ["database_name", "fingerprint", "week_start"], "inner")
        .filter((F.col("n") >= min_n) & (F.col("prev_n") >= min_n) & (F.col("mean_us") > factor * F.col("prev_mean_us")))
        .select(
            "database_name", "fingerprint", "week_start", "prev_mean_us", "mean_us",
            (F.col("mean_us") / F.col("prev_mean_us")).alias("ratio"), "prev_n", "n",
        )
    )


def statement_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_regressions_from(_trace(spark, tables_dir))


# ---------------------------------------------------------------- durations

PERCENTILES = {"p50_us": Fraction(1, 2), "p95_us": Fraction(95, 100), "p99_us": Fraction(99, 100)}
CALL_KEYS = ["database_name", "object_name", "month"]


def _calls(trace: DataFrame) -> DataFrame:
    ex = executions(trace, ["database_name", "object_name", "start_time", "duration_us"])
    return ex.filter(F.col("object_name").isNotNull() & F.col("duration_us").isNotNull()).withColumn(
        "month", month_start("start_time")
    )


def duration_percentiles_from(trace: DataFrame) -> DataFrame:
    """Exact monthly nearest-rank median, 95th and 99th percentile durations per procedure."""
    calls = _calls(trace)
    ranks = nearest_rank(calls, CALL_KEYS, "duration_us", PERCENTILES)
    mx = calls.groupBy(*CALL_KEYS).agg(F.max("duration_us").alias("max_us"))
    return ranks.join(mx, CALL_KEYS).select(*CALL_KEYS, "n", "p50_us", "p95_us", "p99_us", "max_us")


def duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_percentiles_from(_trace(spark, tables_dir))


def duration_percentiles_approx_from(trace: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly percentiles per procedure from a mergeable sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    agg = _calls(trace).groupBy(*CALL_KEYS).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("duration_us").alias("max_us")
    )
    return agg.select(
        *CALL_KEYS, "n",
        F.col("q")[0].alias("p50_us"), F.col("q")[1].alias("p95_us"), F.col("q")[2].alias("p99_us"),
        "max_us",
    )


def duration_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_percentiles_approx_from(_trace(spark, tables_dir))


def distinct_logins_from(trace: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct logins (ignoring case) per database and month (HyperLogLog++)."""
    ex = trace.select("database_name", "start_time", lower("login_name").alias("login")).filter(
        F.col("login").isNotNull()
    )
    return ex.groupBy("database_name", month_start("start_time").alias("month")).agg(
        F.approx_count_distinct("login", rsd).cast("long").alias("logins")
    )


def distinct_logins_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_logins_from(_trace(spark, tables_dir))


def duration_anomalies_from(trace: DataFrame, days: int = 28, min_n: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Procedure calls slower than mean + 3 standard deviations of the same procedure's calls
    over the previous ``days`` days.

    The baseline comes from exact daily sums (count, sum, sum of squares in DECIMAL(38,0))
    rolled over a day-range window per procedure; that window spans only one row per active
    day. Calls are joined to the baseline of their own day."""
    calls = executions(trace, ["trace_id", "database_name", "object_name", "start_time", "duration_us"]).filter(
        F.col("object_name").isNotNull() & F.col("duration_us").isNotNull()
    )
    calls = calls.withColumn("__day", F.datediff(day("start_time"), F.lit("1970-01-01").cast("date")))
    dec = F.col("duration_us").cast("decimal(38,0)")
    daily = calls.groupBy("database_name", "object_name", "__day").agg(
        F.count(F.lit(1)).alias("c"), F.sum(dec).alias("s"), F.sum(dec * dec).alias("ss")
    )
    w = Window.partitionBy("database_name", "object_name").orderBy("__day").rangeBetween(-days, -1)
    base = daily.select(
        "database_name", "object_name", "__day",
        F.sum("c").over(w).alias("baseline_n"),
        F.sum("s").over(w).alias("__s"),
        F.sum("ss").over(w).alias("__ss"),
    ).filter(F.col("baseline_n") >= min_n)
    n = F.col("baseline_n").cast("double")
    mean = F.col("__s").cast("double") / n
    # n * sum of squares - square of the sum, in whole numbers: as doubles, two nearly equal
    # values would lose a small deviation. Doubles only where the products pass 38 digits.
    spread = F.try_subtract(F.try_multiply(F.col("__ss"), F.col("baseline_n").cast("decimal(38,0)")), F.try_multiply("__s", "__s"))
    var = F.coalesce(spread.cast("double") / (n * n), F.col("__ss").cast("double") / n - mean * mean)
    base = base.select(
        "database_name", "object_name", "__day", "baseline_n",
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std"),
    )
    out = calls.join(base, ["database_name", "object_name", "__day"], "inner").filter(
        F.col("duration_us") > F.col("baseline_mean") + sigmas * F.col("baseline_std")
    )
    return out.select(
        "trace_id", "database_name", "object_name", "start_time", "duration_us",
        "baseline_mean", "baseline_std", F.col("baseline_n").cast("long").alias("baseline_n"),
    )


def duration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_anomalies_from(_trace(spark, tables_dir))


# ---------------------------------------------------------------- concurrency and sessions

def concurrency_peak_from(trace: DataFrame) -> DataFrame:
    """Per server and day, the most statements running at one instant and when that first
    happened. Intervals are [start_time, end_time).

    A sweep over +1/-1 events: the running count is a prefix sum per server, computed per
    (server, hour) with the total of earlier hours carried in, so no server's whole history
    lands in one task. Each day also gets a zero event at midnight so that a day covered only
    by calls that began earlier still reports the count carried into it."""
    ex = executions(trace, ["server_name", "start_time", "end_time"]).filter(
        F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time"))
    )
    # Starts (+1) and ends (-1) come from one pass over the executions.
    bounds = F.explode(F.array(
        F.struct(F.col("start_time").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("end_time").alias("t"), F.lit(-1).alias("delta")),
    ))
    moves = ex.select("server_name", bounds.alias("e")).select("server_name", "e.t", "e.delta")
    last_day = F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    days = ex.select(
        "server_name", F.explode(F.sequence(F.to_date("start_time"), last_day)).alias("d")
    ).distinct()
    midnights = days.select("server_name", F.col("d").cast("timestamp_ntz").alias("t"), F.lit(0).alias("delta"))
    events = moves.unionByName(midnights)
    run = bucketed_running(
        events, ["server_name"], hour_start("t"), [F.col("t")], "delta", "running", how="sum", frame="range"
    )
    # An end exactly at midnight is the only event that can fall on a day no interval overlaps. It
    # counts in the sum, but its row goes: on an overlapped day the midnight row has the same count.
    run = run.filter((F.col("delta") != -1) | (F.col("t") != F.date_trunc("day", F.col("t"))))
    # Largest count, and among equal counts the earliest instant, in one aggregation.
    best = F.max(F.struct(F.col("running"), (-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', t)")).alias("neg")))
    per_day = run.groupBy("server_name", F.to_date("t").alias("day")).agg(best.alias("b"))
    return per_day.select(
        "server_name", "day",
        F.col("b.running").cast("long").alias("peak_running"),
        F.expr("timestampadd(MICROSECOND, -b.neg, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("peak_at"),
    )


def concurrency_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency_peak_from(_trace(spark, tables_dir))


def login_sessions_from(trace: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each login's executions split into sessions broken by more than ``idle_minutes`` after
    the latest activity end so far.

    Because every call ends no earlier than it starts, the latest activity end of the current
    session equals the latest of all earlier calls of the login; a two-level running maximum
    (per login and hour, earlier hours carried in) gives it without a per-login task, and a
    second two-level running sum numbers the sessions.

    Copies of a call have its login and start, so they are dropped in the same login and hour
    that the running values are taken over, without a shuffle of their own."""
    calls = trace.select(
        "trace_id", lower("login_name").alias("login_name"), "database_name", "start_time",
        F.greatest(F.coalesce("end_time", "start_time"), F.col("start_time")).alias("__end"), hour_start("start_time").alias("__hour"),
    )
    order, bucket = [F.col("start_time"), F.col("trace_id")], F.col("__hour")
    ex = executions(calls, window=Window.partitionBy("login_name", "__hour").orderBy(*order))
    ex = bucketed_running(ex, ["login_name"], bucket, order, "__end", "__prev_end", how="max", frame="rows", exclude_current=True)
    gap = F.expr(f"INTERVAL {idle_minutes} MINUTES")
    ex = ex.withColumn(
        "__new", F.when(F.col("__prev_end").isNull() | (F.col("start_time") > F.col("__prev_end") + gap), 1).otherwise(0)
    )
    ex = bucketed_running(ex, ["login_name"], bucket, order, "__new", "__session", how="sum", frame="rows")
    return ex.groupBy("login_name", "__session").agg(
        F.min("start_time").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.count(F.lit(1)).alias("executions"),
        F.countDistinct("database_name").alias("databases"),
    ).drop("__session")


def login_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_sessions_from(_trace(spark, tables_dir))


# ---------------------------------------------------------------- forecasting

WEEK_ORIGIN = "2025-06-30"


def workload_forecast_from(trace: DataFrame, horizon: int = 4, origin: str = WEEK_ORIGIN) -> DataFrame:
    """Weekly executions per database fitted with a straight line (weeks without calls between
    the first and last active week count as 0) and forecast ``horizon`` weeks ahead.

    The zero weeks enter the fit through closed-form sums over the week range, so they are
    never materialised."""
    ex = executions(trace, ["database_name", "start_time"])
    origin_d = F.lit(origin).cast("date")
    weekly = ex.groupBy("database_name", week_start("start_time").alias("w")).agg(F.count(F.lit(1)).alias("y"))
    weekly = weekly.withColumn("x", (F.datediff("w", origin_d) / 7).cast("long"))
    per = weekly.groupBy("database_name").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.sum(F.col("y").cast("double")).alias("sy"),
        F.sum(F.col("x") * F.col("y").cast("double")).alias("sxy"),
    )
    n, sx, sxx = arithmetic_sums(F.col("x0"), F.col("x1"))
    slope, intercept = ols_from_sums(n, sx, F.col("sy"), F.col("sxy"), sxx)
    fit = per.filter(F.col("x1") - F.col("x0") + 1 >= 3).select(
        "database_name", "x1", slope.alias("slope"), intercept.alias("intercept")
    )
    ahead = fit.select("*", F.explode(F.sequence(F.col("x1") + 1, F.col("x1") + horizon)).alias("x"))
    return ahead.select(
        "database_name",
        F.date_add(origin_d, (F.col("x") * 7).cast("int")).alias("week_start"),
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"),
        "slope", "intercept",
    )


def workload_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload_forecast_from(_trace(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement computes the same result as the job of the matching name from the raw input
# tables, registered as views under their names. Tests compare the two.

EXECUTION_DETAILS_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log)
SELECT CAST(start_time AS DATE) AS log_date, statement_text, application, database_id, database_name,
       host_name, login_name, os_user, object_name, server_name,
       min(start_time) AS start_time, max(end_time) AS end_time,
       CAST(sum(duration_us) AS DOUBLE) / 1000 AS duration_ms,
       avg(duration_us / 1000.0) AS avg_duration_ms,
       CAST(sum(reads) AS BIGINT) AS read_count, CAST(sum(writes) AS BIGINT) AS write_count,
       CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms, CAST(sum(row_count) AS BIGINT) AS row_count,
       count(*) AS exec_count
FROM ex
GROUP BY ALL
"""

EXECUTION_SUMMARY_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log)
SELECT CAST(start_time AS DATE) AS log_date, object_name, application, database_id, database_name,
       avg(duration_us) AS avg_duration, avg(reads) AS avg_reads, avg(writes) AS avg_writes,
       avg(cpu_ms) AS avg_cpu, CAST(sum(row_count) AS BIGINT) AS row_count, count(*) AS exec_count
FROM ex
GROUP BY ALL
"""

APPLICATION_COST_SHARE_SQL = r"""
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
per AS (
  SELECT CAST(start_time AS DATE) AS day, database_name,
         coalesce(lower(regexp_replace(application, '^\s+|\s+$', '', 'g')), '(none)') AS application,
         CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms
  FROM ex GROUP BY ALL)
SELECT day, database_name, application, cpu_ms,
       CASE WHEN sum(cpu_ms) OVER (PARTITION BY day, database_name) <> 0
            THEN cpu_ms / sum(cpu_ms) OVER (PARTITION BY day, database_name) END AS share
FROM per
"""

DATABASE_ACTIVITY_RANK_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
per AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, database_name,
         CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms, count(*) AS executions
  FROM ex GROUP BY ALL)
SELECT month, database_name, cpu_ms, executions,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY cpu_ms DESC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

WORKLOAD_HEATMAP_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log)
SELECT database_name, CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS executions, CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms, avg(duration_us) AS avg_duration_us
FROM ex GROUP BY ALL
"""

LOGIN_ACTIVITY_DAILY_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log)
SELECT lower(login_name) AS login_name, CAST(start_time AS DATE) AS day, count(*) AS executions,
       count(DISTINCT database_name) AS databases, count(DISTINCT lower(host_name)) AS hosts,
       CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms
FROM ex GROUP BY ALL
"""

LATE_ARRIVAL_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
lag AS (
  SELECT server_name, CAST(start_time AS DATE) AS start_date,
         CAST(floor((epoch_us(captured_at) - epoch_us(coalesce(end_time, start_time))) / 1000000.0) AS BIGINT) AS lag
  FROM ex)
SELECT server_name, start_date, count(*) AS executions,
       CAST(sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       max(lag) AS max_lag_s,
       sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM lag GROUP BY ALL
"""

DURATION_PERCENTILES_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
calls AS (
  SELECT database_name, object_name, CAST(date_trunc('month', start_time) AS DATE) AS month, duration_us
  FROM ex WHERE object_name IS NOT NULL AND duration_us IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY database_name, object_name, month ORDER BY duration_us) AS r,
         count(*) OVER (PARTITION BY database_name, object_name, month) AS n
  FROM calls)
SELECT database_name, object_name, month, n,
       max(CASE WHEN r = (n * 50 + 99) // 100 THEN duration_us END) AS p50_us,
       max(CASE WHEN r = (n * 95 + 99) // 100 THEN duration_us END) AS p95_us,
       max(CASE WHEN r = (n * 99 + 99) // 100 THEN duration_us END) AS p99_us,
       max(duration_us) AS max_us
FROM ranked GROUP BY database_name, object_name, month, n
"""

DURATION_ANOMALIES_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
calls AS (
  SELECT trace_id, database_name, object_name, start_time, duration_us, CAST(start_time AS DATE) AS d
  FROM ex WHERE object_name IS NOT NULL AND duration_us IS NOT NULL),
base AS (
  SELECT c.trace_id, avg(h.duration_us) AS m, stddev_pop(h.duration_us) AS s, count(*) AS n
  FROM calls c JOIN calls h
    ON h.database_name = c.database_name AND h.object_name = c.object_name
   AND h.d >= c.d - 28 AND h.d <= c.d - 1
  GROUP BY c.trace_id)
SELECT c.trace_id, c.database_name, c.object_name, c.start_time, c.duration_us,
       b.m AS baseline_mean, b.s AS baseline_std, b.n AS baseline_n
FROM calls c JOIN base b USING (trace_id)
WHERE b.n >= 30 AND c.duration_us > b.m + 3 * b.s
"""

CONCURRENCY_PEAK_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log WHERE end_time IS NOT NULL),
iv AS (SELECT server_name, start_time, end_time FROM ex WHERE end_time > start_time),
days AS (
  SELECT DISTINCT server_name, CAST(g.d AS DATE) AS day
  FROM iv, LATERAL (SELECT unnest(generate_series(CAST(start_time AS DATE),
                                                  CAST(end_time - INTERVAL 1 MICROSECOND AS DATE),
                                                  INTERVAL 1 DAY)) AS d) g),
ev AS (
  SELECT server_name, start_time AS t, 1 AS delta FROM iv
  UNION ALL SELECT server_name, end_time, -1 FROM iv
  UNION ALL SELECT server_name, CAST(day AS TIMESTAMP), 0 FROM days),
run AS (
  SELECT server_name, t, CAST(t AS DATE) AS day,
         sum(delta) OVER (PARTITION BY server_name ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM ev),
inday AS (SELECT r.* FROM run r JOIN days d USING (server_name, day)),
peak AS (SELECT server_name, day, max(running) AS peak_running FROM inday GROUP BY ALL)
SELECT p.server_name, p.day, CAST(p.peak_running AS BIGINT) AS peak_running, min(i.t) AS peak_at
FROM peak p JOIN inday i ON i.server_name = p.server_name AND i.day = p.day AND i.running = p.peak_running
GROUP BY ALL
"""

WORKLOAD_FORECAST_SQL = """
WITH ex AS (SELECT DISTINCT ON (trace_id) * FROM trace_log),
weekly AS (
  SELECT database_name, CAST(date_diff('day', DATE '2025-06-30', CAST(date_trunc('week', start_time) AS DATE)) / 7 AS BIGINT) AS x,
         count(*) AS y
  FROM ex GROUP BY ALL),
span AS (SELECT database_name, min(x) AS x0, max(x) AS x1 FROM weekly GROUP BY ALL HAVING max(x) - min(x) + 1 >= 3),
filled AS (
  SELECT s.database_name, g.x, coalesce(w.y, 0) AS y, s.x1
  FROM span s, LATERAL (SELECT unnest(generate_series(s.x0, s.x1)) AS x) g
  LEFT JOIN weekly w ON w.database_name = s.database_name AND w.x = g.x),
fit AS (SELECT database_name, max(x1) AS x1, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM filled GROUP BY ALL)
SELECT database_name, CAST(DATE '2025-06-30' + CAST(7 * h.x AS INTEGER) AS DATE) AS week_start,
       a + b * h.x AS forecast, b AS slope, a AS intercept
FROM fit, LATERAL (SELECT unnest(generate_series(x1 + 1, x1 + 4)) AS x) h
"""
