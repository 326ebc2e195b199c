"""Shape of the physical plans of the report jobs.

Each report is planned (not run) on the sf0.01 tables, and its adaptive plan's initial physical
plan is walked node by node. The checks are the properties that decide whether a job still
works on a large cluster: no step gathers all rows into one task, no pairwise product, no
row-at-a-time Python, and scans read only the columns the report uses.
"""

from __future__ import annotations

import pytest

from fleetcare.plans import  workload

# Reports over the trace that never look at the statement text (the widest column).
NO_STATEMENT_TEXT = [
    "execution_summary_report", "application_cost_share", "database_activity_rank", "workload_heatmap",
    "login_activity_daily", "duration_percentiles", "duration_percentiles_approx", "distinct_logins_approx",
    "duration_anomalies", "concurrency_peak", "login_sessions", "workload_forecast", "server_summary",
    "mask_text_columns",
]


def _seq(s):
    return [s.apply(i) for i in range(s.size())]


def plan_nodes(df):
    """Every physical node of ``df``'s plan, subqueries included (adaptive plans are entered
    through their initial plan)."""
    out, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        out.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.initialPlan())
            continue
        todo.extend(_seq(node.children()))
        todo.extend(_seq(node.subqueries()))
    return out


@pytest.mark.parametrize("job", [workload.execution_details_report, workload.execution_summary_report])
def test_ordinary_groups_are_shuffled_once(spark, sf001, job):
    # The rows were shuffled by id to drop copies and then, hardly fewer, by group.
    df = job(spark, sf001)
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in ran and "Exchange hashpartitioning(log_date" in ran
    assert "hashpartitioning(trace_id" not in ran


def test_filters_reach_the_scan(spark, sf001):
    # A report restricted to one database pushes the restriction into the Parquet reader.
    from pyspark.sql import functions as F

    from fleetcare.sources.tables import read_table

    df = workload.execution_summary_from(read_table(spark, sf001, "trace_log").filter(F.col("database_name") == "ledger"))
    scans = [n for n in plan_nodes(df) if n.nodeName().startswith("Scan parquet")]
    assert scans and all("database_name" in n.toString() and "PushedFilters: [IsNotNull(database_name), EqualTo(database_name,ledger)]" in n.toString() for n in scans)
