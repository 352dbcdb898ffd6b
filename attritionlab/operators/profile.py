"""Column profiles: five-number summaries, percentiles, Tukey hinges and outliers, and the
approximate variants for tables where exact answers cost too much.

Summaries and percentiles use Spark's ``percentile``, which keeps a count per distinct value in
one task; that suits ratings, years and other columns with few values. Hinges, fences and the
medians behind outlier replacement are exact on continuous columns too, at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attritionlab.functions.columns import col
from attritionlab.operators.ordering import values_by_narrowing
from attritionlab.operators.quality import sql_string

PERCENT_GRID = tuple(range(101))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, q1, median, mean, q3, max (over non-null values) and null count.

    Quartiles interpolate linearly (position p*(n-1) in the sorted values). One aggregate.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}"),
                 F.avg(x).alias(f"_avg{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_q{i}"),
                 F.count_if(col(c).isNull()).cast("bigint").alias(f"_null{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"{sql_string(c)}, _min{i}, _q{i}[0], _q{i}[1], _avg{i}, _q{i}[2], _max{i}, _null{i}"
        for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, min, q1, median, mean, q3, max, nulls)")


def percentile_profile(df: DataFrame, columns: Sequence[str],
                       pcts: Sequence[int] = PERCENT_GRID) -> DataFrame:
    """Linearly interpolated percentiles (pct/100) of each column's non-null values."""
    fractions = F.array(*[F.lit(p / 100.0) for p in pcts])
    wide = df.agg(*[F.percentile(col(c).cast("double"), fractions).alias(f"_p{i}")
                    for i, c in enumerate(columns)])
    parts = ", ".join(f"{sql_string(c)}, _p{i}" for i, c in enumerate(columns))
    long = wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, _values)")
    pct_array = "array(" + ", ".join(str(int(p)) for p in pcts) + ")"
    return long.selectExpr(
        "column_name", f"inline(arrays_zip({pct_array}, _values)) AS (pct, value)")


def tukey_hinge_ranks(n: Column) -> list[Column]:
    """1-based ranks among ``n`` sorted values: the mean of the first two is the lower Tukey
    hinge, that of the last two the upper one."""
    depth = F.floor((n + 3) / 2) / 2
    low, high = F.floor(depth), F.ceil(depth)
    return [low, high, n + 1 - low, n + 1 - high]


def median_ranks(n: Column) -> list[Column]:
    """1-based ranks among ``n`` sorted values whose mean is the median."""
    return [F.floor((n + 1) / 2), F.floor(n / 2) + 1]


def tukey_hinges(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Tukey hinges per column, from exact order statistics.

    Returns {column: {n, lower_hinge, upper_hinge}}; hinges are None when n = 0.
    """
    found = values_by_narrowing(df, columns, tukey_hinge_ranks)
    out = {c: {"n": 0, "lower_hinge": None, "upper_hinge": None} for c in columns}
    for c, (n, v) in found.items():
        out[c] = {"n": n, "lower_hinge": (v[0] + v[1]) / 2.0, "upper_hinge": (v[2] + v[3]) / 2.0}
    return out


def tukey_fences(df: DataFrame, columns: Sequence[str], coef: float = 1.5) -> dict[str, dict]:
    """Hinges plus fences ``coef`` hinge spreads beyond them, per column."""
    hinges = tukey_hinges(df, columns)
    for h in hinges.values():
        if h["lower_hinge"] is None:
            h["lower_fence"] = h["upper_fence"] = None
            continue
        spread = h["upper_hinge"] - h["lower_hinge"]
        h["lower_fence"] = h["lower_hinge"] - coef * spread
        h["upper_fence"] = h["upper_hinge"] + coef * spread
    return hinges


def outside_fences(x, fence: dict):
    """True when ``x`` lies strictly outside the fences; null for null ``x``."""
    if fence["lower_fence"] is None:
        return F.lit(False)
    return (x < F.lit(fence["lower_fence"])) | (x > F.lit(fence["upper_fence"]))


def outlier_profile(df: DataFrame, columns: Sequence[str], coef: float = 1.5) -> DataFrame:
    """Per column: n, Tukey hinges, fences and the count of values strictly outside them."""
    fences = tukey_fences(df, columns, coef)
    spark = df.sparkSession
    counts = df.agg(*[
        F.count_if(outside_fences(col(c).cast("double"), fences[c])).cast("bigint")
         .alias(f"_o{i}") for i, c in enumerate(columns)])
    parts = ", ".join(f"{sql_string(c)}, _o{i}" for i, c in enumerate(columns))
    long = counts.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, outliers)")
    meta = spark.createDataFrame(
        [(c, fences[c]["n"], fences[c]["lower_hinge"], fences[c]["upper_hinge"],
          fences[c]["lower_fence"], fences[c]["upper_fence"]) for c in columns],
        "column_name string, n bigint, lower_hinge double, upper_hinge double, "
        "lower_fence double, upper_fence double")
    return meta.join(long, "column_name").select(
        "column_name", "n", "lower_hinge", "upper_hinge", "lower_fence", "upper_fence",
        "outliers")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None,
                           log_entries: int = 15) -> DataFrame:
    """Estimated distinct non-null values per column.

    One pass with a theta sketch of the hashed values of each column. A sketch keeps up to
    2**log_entries hashes: fewer distinct values are counted exactly, more are estimated with a
    relative error of about 1 / sqrt(2**log_entries).
    """
    columns = list(columns or df.columns)
    sketches = [F.theta_sketch_estimate(F.theta_sketch_agg(
        F.when(col(c).isNotNull(), F.xxhash64(col(c))), log_entries)) for c in columns]
    return df.agg(*[s.alias(f"_s{i}") for i, s in enumerate(sketches)]).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint")
                 .alias("approx_distinct")) for i, c in enumerate(columns)])))


def approx_percentiles(df: DataFrame, value_col: str, pcts: Sequence[int],
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch); each result is an input value
    whose rank is within about 1/accuracy of the exact rank."""
    fractions = F.array(*[F.lit(p / 100.0) for p in pcts])
    wide = df.agg(F.percentile_approx(col(value_col).cast("double"), fractions, accuracy)
                  .alias("_v"))
    pct_array = "array(" + ", ".join(str(int(p)) for p in pcts) + ")"
    return wide.selectExpr(f"inline(arrays_zip({pct_array}, _v)) AS (pct, value)")
