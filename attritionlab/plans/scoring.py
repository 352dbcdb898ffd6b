"""A fitted attrition model as a file: save it once, load it later, score any export with it.

The file holds the coefficients and everything that the data preparation learned: holidays, the values
that replace nulls, outlier fences and their medians, means and deviations, and factor levels. Scoring
learns nothing, so an employee's score does not depend on who else is scored.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attritionlab.functions.columns import TENURE_BANDS, band
from attritionlab.operators import features, quality
from attritionlab.operators import logistic as lg
from attritionlab.operators.attendance import attendance_metrics, metrics_and_holidays
from attritionlab.operators.ordering import rank_in_groups
from attritionlab.plans import master as ms
from attritionlab.plans import model as md
from attritionlab.session import materialize

KEY = "EmployeeID"
FORMAT = 1


@dataclass
class SavedModel:
    """``estimates`` by term, intercept included; a term that could not be estimated is left out."""

    estimates: dict[str, float]
    cutoff: float
    holidays: list[dt.date]
    fills: dict[str, object]
    spec: features.DesignSpec

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder ``path``, on any storage that Spark reads."""
        text = json.dumps({"format": FORMAT, **asdict(self), "holidays": [d.isoformat() for d in self.holidays]})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    found = json.loads(spark.read.text(path).first()["value"])
    if found.pop("format", None) != FORMAT:
        raise ValueError(f"{path} holds no model of format {FORMAT}")
    spec = found.pop("spec")
    spec["moments"] = {c: tuple(m) for c, m in spec["moments"].items()}
    holidays = [dt.date.fromisoformat(d) for d in found.pop("holidays")]
    return SavedModel(**found, holidays=holidays, spec=features.DesignSpec(**spec))


def fit_model(sources: dict[str, DataFrame], terms=md.FINAL_MODEL_TERMS,
              cutoff: float = md.DEFAULT_CUTOFF) -> tuple[SavedModel, DataFrame]:
    """Fit ``terms`` on all employees of the five sources; returns the model and their master rows."""
    metrics, holidays = metrics_and_holidays(sources["in_time"], sources["out_time"], KEY)
    joined = materialize(ms.joined_sources(sources, metrics=metrics))
    fills = ms.fit_fills(joined)
    master = ms.filled_master(joined, fills)
    design = md.build_design(master)
    fitted = md.fit_final_model(design, terms)
    estimates = dict(zip(fitted.terms, map(float, fitted.estimates)))
    return SavedModel(estimates, cutoff, holidays, fills, design.spec), master


def prepare(model: SavedModel, sources: dict[str, DataFrame]) -> DataFrame:
    """Master rows of another export, prepared with what ``model`` learned."""
    metrics = attendance_metrics(sources["in_time"], sources["out_time"], KEY, holidays=model.holidays)
    return ms.filled_master(ms.joined_sources(sources, metrics=metrics), model.fills)


def export_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How the levels of the model's factors, and of the career-length bands, differ between the master rows
    that a model was fitted on and those of a new export; see :func:`quality.level_drift`. Levels with status
    'new' are those that :func:`score` refuses."""
    bands = {c: band(F.col(c), *cuts) for c, cuts in TENURE_BANDS.items()}
    columns = (*features.MODEL_CATEGORICAL, *bands)
    return quality.level_drift(*[master.withColumns(bands) for master in (old, new)], columns)


def _contributions(model: SavedModel) -> dict[str, Column]:
    """Estimate times feature of every term but the intercept, over outlier-treated master rows."""
    values = dict(zip(model.spec.features, features.feature_columns(model.spec)))
    return {t: F.lit(b) * values[t] for t, b in model.estimates.items() if t != lg.INTERCEPT}


def _probability(contributions: list[Column], intercept: float) -> Column:
    eta = sum(contributions, F.lit(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def score(model: SavedModel, master: DataFrame, unseen: str = "error", keep: tuple[str, ...] = ()) -> DataFrame:
    """(EmployeeID, ``keep``, probability, predicted) of prepared rows. A level that the model never saw in one of
    its columns ends the job with an error, or counts as zero with ``unseen="zero"``."""
    rows = features.treated(features.known_levels(master, model.spec.levels, unseen), model.spec)
    return rows.select(KEY, *keep, _probability(list(_contributions(model).values()), model.estimates[lg.INTERCEPT])
                       .alias("probability")).withColumn(
        "predicted", F.when(F.col("probability") >= model.cutoff, "Yes").otherwise("No"))


def watchlist(model: SavedModel, master: DataFrame) -> DataFrame:
    """Employees who are still there, ranked by risk within their department.

    ``main_driver`` is the term that raises an employee's risk most, null if none raises it. The whole
    order is taken from range partitions, so a department may be of any size.
    """
    terms = _contributions(model)
    rows = features.treated(features.known_levels(master, model.spec.levels), model.spec).where("Attrition = 'No'")
    rows = rows.select(KEY, "Department", *[c.alias(f"_c{i}") for i, c in enumerate(terms.values())])
    parts = {t: F.col(f"_c{i}") for i, t in enumerate(terms)}
    most = F.array_max(F.array(F.lit(0.0), *parts.values()))
    driver = F.coalesce(F.lit(None).cast("string"), *[
        F.when((parts[t] > 0) & (parts[t] == most), t) for t in sorted(parts)])
    scored = rows.select(KEY, "Department", _probability(list(parts.values()), model.estimates[lg.INTERCEPT])
                         .alias("probability"), driver.alias("main_driver"))
    scored = scored.withColumn("_rounded", F.round("probability", 9))
    return rank_in_groups(scored, "Department", [("_rounded", False), (KEY, True)]).select(
        KEY, "Department", "probability", F.col("rank").alias("risk_rank"), "main_driver")


def fairness_audit(model: SavedModel, master: DataFrame,
                   attributes: tuple[str, ...] = ("Gender", "MaritalStatus", "AgeGroup")) -> DataFrame:
    """How often the model flags each group of employees, how many leavers it finds there and how many
    others it flags wrongly. ``flag_ratio`` compares a group with the most flagged one of its attribute."""
    scored = score(model, master, keep=("Attrition", *attributes))
    groups = scored.select("Attrition", "predicted", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("level")) for a in attributes])))
    flagged, leaver = F.col("predicted") == "Yes", F.coalesce(F.col("Attrition") == "Yes", F.lit(False))

    def share(of):
        return F.avg(F.when(of, flagged.cast("int")))

    rates = groups.groupBy("attribute", "level").agg(
        F.count("*").alias("employees"), share(F.lit(True)).alias("flag_rate"), share(leaver).alias("sensitivity"),
        share(~leaver).alias("false_alarm_rate"))
    most = F.max("flag_rate").over(Window.partitionBy("attribute"))  # a row per level
    return rates.withColumn("flag_ratio", F.when(most > 0, F.col("flag_rate") / most))
