"""Cleaning: imputation by mode or median, outlier replacement, and dropping columns that
carry no information.

Each step has a *fit*, which aggregates the table into a few numbers per column (small enough
for the Spark driver), and an *apply*, which is a pure projection. Fit on the rows you learn
from (for a model, the training rows) and apply anywhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.functions.columns import col
from attritionlab.operators.ordering import values_by_narrowing
from attritionlab.operators.profile import median_ranks, outside_fences, tukey_fences
from attritionlab.operators.quality import constant_columns, stack_columns

KEY = "EmployeeID"


def fit_mode(df: DataFrame, columns: Sequence[str], key: str = KEY) -> dict[str, object]:
    """Most frequent non-null value per column; ties go to the value whose smallest key is
    lowest (the value seen first in key order).

    Counts are per (column, value) with partial aggregation; the choice per column is a
    ``min_by`` over those few rows.
    """
    long = stack_columns(df, columns, keep=[key], as_text=True).filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min(key).alias("_first"))
    choice = per_value.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("_n"), F.col("_first"))).alias("mode"))
    found = {r["column_name"]: r["mode"] for r in choice.collect()}
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        v = found.get(c)
        if v is None:
            out[c] = None
        elif types[c] in ("int", "bigint", "smallint", "tinyint"):
            out[c] = int(v)
        elif types[c] in ("double", "float"):
            out[c] = float(v)
        else:
            out[c] = v
    return out


def fill_values(df: DataFrame, values: Mapping[str, object], as_double: Sequence[str] = ()) -> DataFrame:
    """Replace nulls of each column by its value; columns in ``as_double`` become doubles
    first, so a fill such as 2.5 is not truncated."""
    exprs = []
    for c in df.columns:
        if c in values:
            x = col(c).cast("double") if c in as_double else col(c)
            v = values[c]
            exprs.append((F.coalesce(x, F.lit(v).cast(x_type(df, c, c in as_double)))
                          if v is not None else x).alias(c))
        else:
            exprs.append(col(c))
    return df.select(*exprs)


def x_type(df: DataFrame, c: str, widen: bool) -> str:
    return "double" if widen else dict(df.dtypes)[c]


def impute_mode(df: DataFrame, columns: Sequence[str], key: str = KEY,
                fit_on: DataFrame | None = None) -> DataFrame:
    """Fill nulls with each column's mode (fitted on ``fit_on``, default ``df``)."""
    modes = fit_mode(fit_on if fit_on is not None else df, columns, key)
    return fill_values(df, modes)


def fit_median(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the middle two when even)."""
    row = df.agg(*[F.median(col(c).cast("double")).alias(f"_m{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: row[f"_m{i}"] for i, c in enumerate(columns)}


def impute_median(df: DataFrame, columns: Sequence[str],
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Fill nulls with each column's exact median; the columns become doubles."""
    medians = fit_median(fit_on if fit_on is not None else df, columns)
    return fill_values(df, medians, as_double=columns)


def fit_outlier_replacement(df: DataFrame, columns: Sequence[str], coef: float = 1.5) -> dict:
    """Tukey fences per column and the exact median of the values inside them."""
    fences = tukey_fences(df, columns, coef)
    inside = df.select(*[F.when(~outside_fences(col(c).cast("double"), fences[c]),
                                col(c).cast("double")).alias(c) for c in columns])
    medians = values_by_narrowing(inside, columns, median_ranks)
    for c in columns:
        fences[c]["median_inside"] = sum(medians[c][1]) / 2.0 if c in medians else None
    return fences


def apply_outlier_replacement(df: DataFrame, fitted: Mapping[str, dict]) -> DataFrame:
    """Outliers and nulls become the median of the inside values; other values stay.
    Treated columns become doubles."""
    exprs = []
    for c in df.columns:
        if c in fitted:
            x = col(c).cast("double")
            f = fitted[c]
            keep = x.isNotNull() & ~outside_fences(x, f)
            exprs.append(F.when(keep, x).otherwise(F.lit(f["median_inside"]).cast("double")).alias(c))
        else:
            exprs.append(col(c))
    return df.select(*exprs)


def replace_outliers(df: DataFrame, columns: Sequence[str], coef: float = 1.5,
                     fit_on: DataFrame | None = None) -> DataFrame:
    """Replace values beyond the Tukey fences, and nulls, by the median of the rest (once)."""
    fitted = fit_outlier_replacement(fit_on if fit_on is not None else df, columns, coef)
    return apply_outlier_replacement(df, fitted)


def drop_constant_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns holding one value in every row; a value plus nulls is kept."""
    flags = {r["column_name"]: r["kept"] for r in constant_columns(df).collect()}
    return df.select(*[col(c) for c in df.columns if flags.get(c, True) or c in keep])


def drop_all_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are null in every row."""
    row = df.agg(*[F.count(col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]).first()
    return df.select(*[col(c) for i, c in enumerate(df.columns) if row[f"_n{i}"] > 0 or c in keep])
