"""Feature preparation for the attrition model: factor levels, 0/1 dummies with the first
level as baseline, z-scores, the design matrix and a reproducible exact-size split.

Levels, means and deviations are fitted with small aggregates (sized by columns and levels);
encoding is then one projection, so the design matrix is built without any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.functions.columns import col, encode_label
from attritionlab.operators.clean import apply_outlier_replacement, fit_outlier_replacement
from attritionlab.operators.ordering import global_row_number
from attritionlab.operators.quality import stack_columns

KEY = "EmployeeID"

# Categorical model columns, in model order.
MODEL_CATEGORICAL = (
    "AgeGroup", "EnvironmentSatisfaction", "JobSatisfaction", "WorkLifeBalance",
    "BusinessTravel", "Department", "Education", "EducationField", "Gender", "JobLevel",
    "JobRole", "MaritalStatus", "StockOptionLevel", "JobInvolvement", "PerformanceRating",
    "overtime")

# Continuous model columns, scaled to z-scores.
MODEL_CONTINUOUS = (
    "DistanceFromHome", "MonthlyIncome", "NumCompaniesWorked", "PercentSalaryHike",
    "TotalWorkingYears", "TrainingTimesLastYear", "YearsAtCompany", "YearsSinceLastPromotion",
    "YearsWithCurrManager", "avg_workhours_per_week", "Num_of_days_off")

# Skewed columns whose Tukey outliers are replaced before scaling.
MODEL_OUTLIER_COLUMNS = (
    "MonthlyIncome", "avg_workhours_per_week", "YearsSinceLastPromotion", "YearsAtCompany",
    "TotalWorkingYears", "YearsWithCurrManager")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def fit_factor_levels(df: DataFrame, columns=MODEL_CATEGORICAL) -> dict[str, list[str]]:
    """Ordered distinct non-null levels per column, as text.

    Integer columns order numerically; text orders by lower-cased text, then exact text.
    """
    types = dict(df.dtypes)
    long = stack_columns(df, columns, value_col="level").filter(F.col("level").isNotNull())
    rows = long.select("column_name", "level").distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["column_name"]].append(r["level"])
    for c in columns:
        if types[c] in INTEGER_TYPES:
            levels[c].sort(key=int)
        else:
            levels[c].sort(key=lambda t: (t.lower(), t))
    return levels


def factor_levels_frame(spark, levels: dict[str, list[str]]) -> DataFrame:
    rows = [(c, lv, i, i == 1) for c, lvs in levels.items() for i, lv in enumerate(lvs, start=1)]
    return spark.createDataFrame(
        rows, "column_name string, level string, level_index int, is_baseline boolean")


def dummy_terms(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(feature name, column, level) for every non-baseline level, in model order."""
    return [(f"{c}_{lv}", c, lv) for c, lvs in levels.items() for lv in lvs[1:]]


def dummy_expr(column: str, level: str):
    """1.0 when the value as text equals ``level``, 0.0 otherwise, null for null."""
    text = col(column).cast("string")
    return F.when(text.isNull(), F.lit(None).cast("double")).otherwise(
        (text == F.lit(level)).cast("double"))


def known_levels(df: DataFrame, levels: dict[str, list[str]], unseen: str = "error") -> DataFrame:
    """``df`` guarded against levels that ``levels`` lacks.

    With ``unseen`` "error" the job fails when it uses a row with such a level, and names it; with
    "zero" the row stays and gets zeros in all of the column's dummies, as the baseline does.
    """
    if unseen not in ("error", "zero"):
        raise ValueError(f"unseen must be 'error' or 'zero', not {unseen!r}")
    if unseen == "zero":
        return df
    checked = {}
    for c, known in levels.items():
        text = col(c).cast("string")
        checked[c] = F.when(text.isNull() | text.isin(known), col(c)).otherwise(F.raise_error(F.concat(
            F.lit(f"level of {c} that was not there when the model was fitted: "), text)).cast(df.schema[c].dataType))
    return df.withColumns(checked)


def dummy_encode(df: DataFrame, levels: dict[str, list[str]], key: str = KEY, unseen: str = "error") -> DataFrame:
    """Long form: (key, column_name, level, value) for every non-baseline level. ``unseen`` is as in
    :func:`known_levels`."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(lv).alias("level"),
                      dummy_expr(c, lv).alias("value"))
             for _, c, lv in dummy_terms(levels)]
    return known_levels(df, levels, unseen).select(col(key).alias(key), F.inline(F.array(*cells)))


def fit_standardize(df: DataFrame, columns=MODEL_CONTINUOUS) -> dict[str, tuple]:
    """Mean and sample standard deviation (divisor n - 1) per column."""
    row = df.agg(*[F.avg(col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_samp(col(c).cast("double")).alias(f"_s{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (row[f"_m{i}"], row[f"_s{i}"]) for i, c in enumerate(columns)}


def z_expr(column: str, moments: tuple):
    mean, sd = moments
    if mean is None or sd is None or sd == 0:
        return F.lit(None).cast("double")
    return (col(column).cast("double") - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, moments: dict[str, tuple], key: str = KEY) -> DataFrame:
    """Long form: (key, column_name, z)."""
    cells = [F.struct(F.lit(c).alias("column_name"), z_expr(c, m).alias("z"))
             for c, m in moments.items()]
    return df.select(col(key).alias(key), F.inline(F.array(*cells)))


@dataclass
class DesignSpec:
    """Everything fitted to turn master rows into model features."""

    outliers: dict
    moments: dict
    levels: dict
    features: list[str] = field(default_factory=list)

    @property
    def continuous(self) -> list[str]:
        return list(self.moments)


def fit_design(master: DataFrame, continuous=MODEL_CONTINUOUS, categorical=MODEL_CATEGORICAL,
               outlier_columns=MODEL_OUTLIER_COLUMNS) -> DesignSpec:
    """Fit outlier fences and medians, z-score moments (after outlier treatment) and levels."""
    outliers = fit_outlier_replacement(master, outlier_columns)
    treated = apply_outlier_replacement(master, outliers)
    moments = fit_standardize(treated, continuous)
    levels = fit_factor_levels(master, categorical)
    features = list(continuous) + [name for name, _, _ in dummy_terms(levels)]
    return DesignSpec(outliers, moments, levels, features)


def treated(master: DataFrame, spec: DesignSpec) -> DataFrame:
    return apply_outlier_replacement(master, spec.outliers)


def feature_columns(spec: DesignSpec) -> list:
    """One expression per feature of ``spec``, over outlier-treated master rows."""
    exprs = [z_expr(c, m) for c, m in spec.moments.items()]
    exprs += [dummy_expr(c, lv) for _, c, lv in dummy_terms(spec.levels)]
    return exprs


def design_wide(master: DataFrame, spec: DesignSpec, key: str = KEY, label: str = "Attrition",
                positive: str = "Yes", unseen: str = "error") -> DataFrame:
    """(key, label, x0 .. x{p-1}): one row per employee, ``x{i}`` is ``spec.features[i]``.

    Feature names may hold spaces or punctuation, so columns are positional; the names stay
    in the spec. ``unseen`` is as in :func:`known_levels`.
    """
    t = treated(known_levels(master, spec.levels, unseen), spec)
    exprs = feature_columns(spec)
    return t.select(col(key).alias(key), encode_label(col(label), positive).alias("label"),
                    *[e.alias(f"x{i}") for i, e in enumerate(exprs)])


def design_long(wide: DataFrame, spec: DesignSpec, key: str = KEY) -> DataFrame:
    """(key, label, feature, value): the design matrix in long form."""
    parts = ", ".join(
        "'" + name.replace("\\", "\\\\").replace("'", "\\'") + f"', x{i}"
        for i, name in enumerate(spec.features))
    return wide.selectExpr(f"`{key}`", "label",
                           f"stack({len(spec.features)}, {parts}) AS (feature, value)")


def train_size(n: int, fraction: float) -> int:
    """floor(fraction * n) in exact decimal arithmetic (0.7 * 90 is 63, not 62)."""
    return int((Decimal(str(fraction)) * n).to_integral_value(rounding=ROUND_FLOOR))


def train_test_split(df: DataFrame, key: str = KEY, fraction: float = 0.7, seed: int = 100) -> DataFrame:
    """Adds ``is_train``: exactly floor(fraction * n) rows, chosen by a seeded hash of the key.

    Rows are ordered by xxhash64(seed, key), then key; the first floor(fraction * n) are the
    training rows. The choice depends only on the seed and the keys, not on partitioning.
    The ordering is range-bounded (no single-task window).
    """
    n = df.count()
    k = train_size(n, fraction)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), col(key)))
    ranked = global_row_number(hashed, [("_h", True), (key, True)])
    return ranked.withColumn("is_train", F.col("row_number") <= F.lit(k)).drop("_h", "row_number")
