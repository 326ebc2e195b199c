"""Operators against brute-force versions on small rows built here."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcare.operators.binpack import first_fit_decreasing
from fleetcare.operators.constraints import conform, foreign_key_orphans, primary_key_violations_of
from fleetcare.operators.dedup import distinct_by
from fleetcare.operators.partitions import partitions_for
from fleetcare.operators.running import bucketed_running


def test_bucketed_running_equals_plain_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randint(0, 500), rng.randint(-3, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    expect = {(r["k"], r["t"]): r["s"] for r in df.withColumn("s", F.sum("v").over(w)).collect()}
    got = bucketed_running(df, ["k"], (F.col("t") / 50).cast("long"), [F.col("t")], "v", "s", how="sum", frame="range")
    assert {(r["k"], r["t"]): r["s"] for r in got.collect()} == expect
    wm = Window.partitionBy("k").orderBy("t", "v").rowsBetween(Window.unboundedPreceding, -1)
    expect_m = sorted((r["k"], r["t"], r["v"], r["m"]) for r in df.withColumn("m", F.max("v").over(wm)).collect())
    got_m = bucketed_running(df, ["k"], (F.col("t") / 50).cast("long"), [F.col("t"), F.col("v")], "v", "m", how="max", frame="rows", exclude_current=True)
    assert sorted((r["k"], r["t"], r["v"], r["m"]) for r in got_m.collect()) == expect_m


def test_copies_are_dropped_in_a_given_window(spark):
    rows = [(1, "a", 5), (2, "a", 5), (1, "a", 5), (3, None, None), (3, None, None), (3, None, None), (4, "b", None), (2, "a", 5)]
    df = spark.createDataFrame(rows, "id long, k string, t long").repartition(3)
    window = Window.partitionBy("k").orderBy("t", "id")
    for data in (df, df.limit(0)):
        want = sorted(map(tuple, distinct_by(data, "id").collect()))
        assert sorted(map(tuple, distinct_by(data, "id", window=window).collect())) == want


def test_first_fit_decreasing_brute_force():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 60) for _ in range(200)), reverse=True)
    got = first_fit_decreasing(__import__("numpy").array(sizes), 100)
    bins = []
    expect = []
    for s in sizes:
        for i, used in enumerate(bins):
            if used + s <= 100:
                bins[i] += s
                expect.append(i + 1)
                break
        else:
            bins.append(s)
            expect.append(len(bins))
    assert list(got) == expect


def test_key_checks_keep_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "x")], "k long, s string")
    v = {r["key_text"]: (r["occurrences"], r["has_null"]) for r in primary_key_violations_of(df, ["k"]).collect()}
    assert v == {"1": (2, False), "NULL": (1, True)}
    parent = spark.createDataFrame([(1,), (3,)], "k long")
    assert sorted(r["k"] for r in foreign_key_orphans(df, parent, ["k"]).collect()) == [2]
    valid, rejected = conform(df, ["k"], {"s": 0})
    assert valid.count() + rejected.count() == df.count()


def test_partitions_follow_the_input_bytes(spark, sf001):
    trace = spark.read.parquet(f"{sf001}/trace_log.parquet")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(trace) == least
    assert partitions_for(trace, 10_000) > 10 * least
