"""Approximate jobs stay within their stated error bounds of exact answers."""

import math

import numpy as np

from attritionlab.plans import jobs
from attritionlab.plans.sql import statements
from compare import duckdb_rows


def test_approx_site_headcount(spark, sf_small):
    approx = jobs.approx_site_headcount(spark, sf_small).toPandas()
    exact = duckdb_rows(sf_small, statements()["site_daily_headcount"])
    merged = exact.merge(approx, on=["site", "work_date"], how="outer")
    assert len(merged) == len(exact) == len(approx)
    err = (merged["approx_headcount"] - merged["headcount"]).abs() / merged["headcount"]
    assert (err <= 0.05).mean() >= 0.95
    assert err.max() <= 0.15


def test_approx_hours_percentiles(spark, sf_small):
    got = jobs.approx_hours_percentiles(spark, sf_small).toPandas().sort_values("pct")
    values = np.sort(jobs.daily_hours(spark, sf_small).toPandas()["hours"].to_numpy())
    n = len(values)
    assert got["pct"].tolist() == list(range(0, 101, 5))
    for pct, value in zip(got["pct"], got["value"]):
        exact_rank = max(1, math.ceil(pct / 100 * n))
        ranks = np.nonzero(np.isclose(values, value, rtol=0, atol=1e-9))[0] + 1
        assert len(ranks), value
        assert np.min(np.abs(ranks - exact_rank)) <= 0.01 * n


def test_approx_distinct_counts(spark, sf_small):
    got = jobs.approx_distinct_counts(spark, sf_small).toPandas().set_index("column_name")
    exact = duckdb_rows(sf_small, """
        SELECT column_name, count(DISTINCT v) AS n
        FROM (SELECT COLUMNS(*)::VARCHAR FROM badge_swipes)
             UNPIVOT (v FOR column_name IN (COLUMNS(*)))
        GROUP BY column_name""").set_index("column_name")
    assert set(got.index) == set(exact.index)
    for name, row in exact.iterrows():
        estimate = got.loc[name, "approx_distinct"]
        if row["n"] < 100:
            assert estimate == row["n"], name
        else:
            assert abs(estimate - row["n"]) <= 0.05 * row["n"], name
