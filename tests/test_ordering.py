"""Ranks, running totals and order statistics over many range partitions."""

from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from attritionlab.operators.ordering import global_cumsum, score_ntile, values_at_ranks, values_by_narrowing


@pytest.fixture
def separate_partitions(spark):
    """Keep small shuffle partitions apart, so that results cross their edges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_running_totals_cross_ranges_with_ties(spark):
    rows = [(i, float(i % 7), i % 5) for i in range(1000)]
    df = spark.createDataFrame(rows, "key long, score double, amount long")
    got = global_cumsum(df, [("score", False), ("key", True)], ["amount"], ranges=17).orderBy("row_number")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    found = got.select("key", "row_number", "cum_amount").collect()
    totals = np.cumsum([r[2] for r in expected]).tolist()
    assert [tuple(r) for r in found] == [(r[0], i + 1, t) for i, (r, t) in enumerate(zip(expected, totals))]


def test_buckets_are_equal_over_many_ranges(spark):
    df = spark.range(103).select("id", (F.col("id") % 3).cast("double").alias("score"))
    sizes = score_ntile(df, "score", "id", 10, ranges=17).groupBy("bucket").count().orderBy("bucket").collect()
    assert [r["count"] for r in sizes] == [11] * 3 + [10] * 7


def test_values_at_ranks_match_sorted_values(spark, separate_partitions):
    rng = np.random.default_rng(5)
    groups = {"a": rng.normal(size=501).tolist(), "b": [1.0] * 40 + [2.0], None: [3.5]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = values_at_ranks(df, ["g"], "v", lambda n: [F.lit(1), F.ceil(n / 2), n]).collect()
    assert {r["g"]: (r["n"], r["found"]) for r in got} == {
        g: (len(v), [sorted(v)[0], sorted(v)[-(-len(v) // 2) - 1], sorted(v)[-1]]) for g, v in groups.items()}


def test_empty_tables_have_no_ranks(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert values_at_ranks(df, ["g"], "v", lambda n: [n]).count() == 0
    assert global_cumsum(df, [("v", True)], []).count() == 0


def test_values_by_narrowing_match_sorted_values(spark):
    rng = np.random.default_rng(6)
    inf, nan = float("inf"), float("nan")
    groups = {
        "normal": rng.normal(size=700).tolist(), "skewed": np.exp(40 * rng.normal(size=300)).tolist(),
        "whole": rng.integers(0, 9, 400).astype(float).tolist(), "one": [3.5], "same": [2.0] * 20,
        "ends": [-inf, -1e308, -5.0, 5e-324, 0.0, 1e-323, 4.0, 1e308, inf, inf, nan, nan], "only nan": [nan, nan]}
    names = [*groups, "empty"]
    rows = list(zip_longest(*groups.values(), [None]))
    df = spark.createDataFrame(rows, ", ".join(f"`{g}` double" for g in names)).repartition(5)
    got = values_by_narrowing(df, names, lambda n: [F.lit(1), F.ceil(n / 4), F.ceil(n / 2), n], parts=50)
    assert set(got) == set(groups)
    for g, values in groups.items():
        n, ordered = len(values), np.sort(values)
        assert got[g][0] == n
        np.testing.assert_array_equal(got[g][1], [ordered[0], ordered[-(-n // 4) - 1], ordered[-(-n // 2) - 1], ordered[-1]])
    assert values_by_narrowing(df.limit(0), names, lambda n: [n]) == {}
