"""Exploratory tables: the numbers behind bar charts, box plots, histograms and correlation
plots of an outcome against its candidate drivers.

Variables are unpivoted into one long (variable, value) table so that one aggregation serves
every variable; statistics that later steps need (quartiles, ranges) are sized by variables
and outcome levels and are broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attritionlab.functions.columns import col
from attritionlab.operators.ordering import values_at_ranks
from attritionlab.operators.quality import quote, sql_string, stack_columns

# A sum of squared deviations below this share of the sum of squares is zero but for rounding.
ROUNDING = 1e-12


def outcome_crosstab(df: DataFrame, variables: Sequence[str], outcome: str = "Attrition") -> DataFrame:
    """Rows per (variable, level, outcome) and their share of the (variable, level) rows.

    Levels are the values as text; null is kept as a level.
    """
    long = stack_columns(df, variables, keep=[outcome], name_col="variable", value_col="level")
    counts = long.groupBy("variable", "level", outcome).agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"))
    level_total = F.sum("employees").over(Window.partitionBy("variable", "level"))
    return counts.withColumn("share", F.col("employees") / level_total).select(
        "variable", "level", outcome, "employees", "share")


def grouped_box_stats(df: DataFrame, variables: Sequence[str], outcome: str = "Attrition") -> DataFrame:
    """Box-plot statistics per (variable, outcome) over non-null values.

    Quartiles interpolate linearly; whiskers are the most extreme values within 1.5
    interquartile ranges of the quartiles; outliers are the values beyond them. Quartiles are
    computed first (one row per variable and outcome), broadcast back, and the whiskers and
    outlier counts are a second aggregate.
    """
    long = stack_columns(df, variables, keep=[outcome], as_text=False,
                         name_col="variable", value_col="value").filter(F.col("value").isNotNull())
    def around(n: Column) -> list[Column]:
        places = [(n - 1) * p for p in (0.25, 0.5, 0.75)]
        return [end(place) + 1 for place in places for end in (F.floor, F.ceil)]

    def between(quarter: int) -> Column:
        place, found = (F.col("n") - 1) * (quarter / 4), F.col("found")
        part = place - F.floor(place)
        return found[2 * quarter - 2] * (1 - part) + found[2 * quarter - 1] * part

    quart = values_at_ranks(long, ["variable", outcome], "value", around).select(
        "variable", outcome, "n", between(1).alias("q1"), between(2).alias("median"),
        between(3).alias("q3"))
    fences = quart.select(
        F.col("variable").alias("_v"), F.col(outcome).alias("_o"),
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hi"))
    joined = long.join(F.broadcast(fences), (F.col("variable") == F.col("_v"))
                       & F.col(outcome).eqNullSafe(F.col("_o")))
    v = F.col("value")
    whisk = joined.groupBy(F.col("_v").alias("variable"), F.col("_o").alias(outcome)).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).cast("bigint").alias("outliers"))
    return quart.join(whisk, ["variable", outcome]).select(
        "variable", outcome, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        "outliers")


def histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width bin counts per variable, empty bins included.

    With range [a, b] and k bins, w = (b - a)/(k - 1) and bin i covers
    (a - w/2 + i*w, a - w/2 + (i+1)*w], so the extremes sit in the middle of the end bins.
    A constant variable gets one bin [a, a]. The ranges come from one aggregate (sized by
    variables); bin indexes are exact column arithmetic, then counted per (variable, bin).
    """
    variables = list(bins)
    spark = df.sparkSession
    rng = df.agg(*[F.min(col(v).cast("double")).alias(f"_a{i}") for i, v in enumerate(variables)],
                 *[F.max(col(v).cast("double")).alias(f"_b{i}") for i, v in enumerate(variables)]
                 ).first()
    grid, bin_exprs = [], []
    for i, v in enumerate(variables):
        a, b, k = rng[f"_a{i}"], rng[f"_b{i}"], int(bins[v])
        if a is None:
            continue
        x = col(v).cast("double")
        if a == b or k <= 1:
            grid.append((v, 0, a, a))
            bin_exprs.append((v, F.when(x.isNotNull(), F.lit(0))))
            continue
        w = (b - a) / (k - 1)
        start = a - w / 2
        for j in range(k):
            lower = start + j * w
            grid.append((v, j, lower, lower + w))
        # x lies in bin i when a - w/2 + i*w < x <= a - w/2 + (i+1)*w. Multiplying through
        # by 2(k-1) gives i = ceil((2(k-1)(x-a) + (b-a)) / (2(b-a))) - 1, which is exact for
        # whole-number data, so a value on an edge always falls in the lower bin.
        span = b - a
        scaled = (F.lit(2.0 * (k - 1)) * (x - F.lit(a)) + F.lit(span)) / F.lit(2.0 * span)
        fixed = F.least(F.greatest(F.ceil(scaled).cast("int") - 1, F.lit(0)), F.lit(k - 1))
        bin_exprs.append((v, F.when(x.isNotNull(), fixed)))
    grid_df = spark.createDataFrame(grid, "variable string, bin int, lower double, upper double")
    if not bin_exprs:
        return grid_df.withColumn("count", F.lit(0).cast("bigint"))
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), e.alias("bin")) for v, e in bin_exprs])))
    counts = (stacked.filter(F.col("bin").isNotNull())
              .groupBy("variable", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    return (grid_df.join(counts, ["variable", "bin"], "left")
            .select("variable", "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _pair_moments(i: int, a: str, b: str) -> list:
    both = col(a).isNotNull() & col(b).isNotNull()
    xa = F.when(both, col(a).cast("double"))
    xb = F.when(both, col(b).cast("double"))
    return [F.count_if(both).alias(f"_n{i}"), F.covar_samp(xa, xb).alias(f"_c{i}"),
            F.var_samp(xa).alias(f"_va{i}"), F.var_samp(xb).alias(f"_vb{i}")]


def _pair_r(i: int):
    """Pearson r from sample moments; null when n < 2 or either variance is zero."""
    den = F.sqrt(F.col(f"_va{i}") * F.col(f"_vb{i}"))
    ok = (F.col(f"_n{i}") >= 2) & (F.col(f"_va{i}") > 0) & (F.col(f"_vb{i}") > 0)
    return F.when(ok, F.try_divide(F.col(f"_c{i}"), den))


def pair_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of named column pairs over rows where both are non-null."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_moments(i, a, b)
    wide = df.agg(*aggs).select(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"_n{i}").cast("bigint").alias("n"), _pair_r(i).alias("r")).alias(f"_p{i}")
        for i, (a, b) in enumerate(pairs)])
    return wide.select(F.inline(F.array(*[F.col(f"_p{i}") for i in range(len(pairs))])))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, both orders and the diagonal.

    A pair counts the rows where both values are non-null; NaN counts as null. Each task sums the products of
    its rows' values with a matrix product, beside a mask of what is present, and passes on one row per pair
    of columns, which Spark adds up. Values are counted from each column's least one, so large values with
    little spread keep their digits. The diagonal is 1. r is null where fewer than two rows count or a
    column does not vary in them.
    """
    columns = list(columns)
    k = len(columns)
    if k == 0:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    values = df.select(*[F.nanvl(col(c).cast("double"), F.lit(None).cast("double")).alias(f"x{i}")
                         for i, c in enumerate(columns)])
    # One of the column's own values, so a column that does not vary becomes exactly zero.
    least = values.agg(*[F.min(f"x{i}") for i in range(k)]).first()
    values = values.select(*[(F.col(f"x{i}") - F.lit(least[i] or 0.0)).alias(f"x{i}") for i in range(k)])
    sums = ("n", "a", "b", "aa", "bb", "ab")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), k, k))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            there = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            a, aa = x.T @ there, (x * x).T @ there
            total += np.stack([there.T @ there, a, a.T, aa, aa.T, x.T @ x])
        i, j = np.triu_indices(k)
        yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int32)) for v in (i, j)]
                                         + [pa.array(v) for v in total[:, i, j]], names=["i", "j", *sums])

    added = (values.mapInArrow(products, "i int, j int, " + ", ".join(f"{s} double" for s in sums))
             .groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in sums]).where("n >= 2"))

    def spread(total: str, squares: str) -> Column:
        """Sum of squared deviations, null if there are none."""
        found = F.col(squares) - F.col(total) * F.col(total) / F.col("n")
        return F.when(found > F.col(squares) * ROUNDING, found)

    r = (F.col("ab") - F.col("a") * F.col("b") / F.col("n")) / F.sqrt(spread("a", "aa")) / F.sqrt(spread("b", "bb"))
    r = F.when((F.col("i") == F.col("j")) & r.isNotNull(), 1.0).otherwise(r)
    names = F.array(*[F.lit(c) for c in columns])
    x, y = (F.col("id") / k).cast("int"), (F.col("id") % k).cast("int")
    grid = df.sparkSession.range(k * k).select(
        names[x].alias("col_a"), names[y].alias("col_b"), F.least(x, y).alias("i"), F.greatest(x, y).alias("j"))
    return grid.join(F.broadcast(added.select("i", "j", r.alias("r"))), ["i", "j"], "left").select("col_a", "col_b", "r")


__all__ = ["outcome_crosstab", "grouped_box_stats", "histogram", "pair_correlation",
           "correlation_matrix", "quote", "sql_string"]
