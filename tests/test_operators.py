import random

import pytest
from pyspark.sql import functions as F

from farebox.operators.dedup import dedup_first
from farebox.operators.percentiles import exact_percentiles, ranked_percentiles
from farebox.operators.ranking import nth_by_rank
from farebox.workspace import Workspace


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 7)], "v double")
    p = df.agg(exact_percentiles("v", [0.97, 0.95, 0.90]).alias("p")).first().p
    assert [round(x, 9) for x in p] == [5.85, 5.75, 5.5]


def test_percentiles_count_repeats(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (10.0,)], "v double")
    assert df.agg(exact_percentiles("v", [0.5]).alias("p")).first().p == [1.0]


def test_dedup_keeps_one_whole_row_per_key(spark):
    rows = [("a", 1, 3.0), ("a", 1, 2.0), ("a", 1, None), ("b", 2, 9.0), ("a", 2, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = sorted(tuple(r) for r in dedup_first(df, ["k", "t"]).collect())
    assert got == [("a", 1, 2.0), ("a", 2, 1.0), ("b", 2, 9.0)]


def test_dedup_limits_hot_keys_before_the_shuffle(spark):
    rows = [("hot", 1, i) for i in range(200)] + [("cold", i, i) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, t int, id long")
    plan = dedup_first(df, ["k", "t"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rank_two_skips_after_a_tie(spark):
    rows = [("z", "a", 10.0), ("z", "b", 10.0), ("z", "c", 5.0), ("y", "a", 9.0), ("y", "b", 7.0),
            ("y", "c", 7.0), ("y", "d", None)]
    df = spark.createDataFrame(rows, "g string, d string, v double")
    got = sorted(tuple(r) for r in nth_by_rank(df, ["g"], [F.col("v").desc_nulls_last()], 2).collect())
    # z ties for first, so it has no row ranked 2; y ties for second.
    assert got == [("y", "b", 7.0), ("y", "c", 7.0)]


def test_ranked_percentiles_equal_sorted_positions(spark):
    rnd = random.Random(4)
    groups = {None: [0.1 * k for k in range(301)], "one": [5.0], "even": [3.0] * 40 + [7.0] * 60,
              "wide": [rnd.uniform(-1, 1) * 10 ** rnd.randint(-6, 9) for _ in range(1500)]}
    rows = [(key, v) for key, values in groups.items() for v in values] + [("even", None), ("even", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    found = {r.k: r for r in ranked_percentiles(df, ["k"], "v", ["0.97", "0.5", "0", "1"], Workspace(spark, "ranks")).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        values = sorted(values)
        for p, percentile, below in zip((97, 50, 0, 100), found[key].percentiles, found[key].neighbours):
            whole, rest = divmod(p * (len(values) - 1), 100)
            above = values[min(whole + 1, len(values) - 1)]
            assert below == values[whole]
            assert percentile == pytest.approx(values[whole] * (1 - rest / 100) + above * rest / 100)
