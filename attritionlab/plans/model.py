"""Model jobs: from the master table to features, fitted logistic models, term selection,
scores and holdout evaluation.

The design table is materialised once (written to the checkpoint folder) because every
Newton iteration of every fit scans it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attritionlab.operators import evaluate as ev
from attritionlab.operators import logistic as lg
from attritionlab.operators import selection as sel
from attritionlab.operators.features import DesignSpec, design_wide, fit_design, train_size, train_test_split
from attritionlab.operators.ordering import values_at_ranks
from attritionlab.session import materialize

KEY = "EmployeeID"

# Terms of the final attrition model chosen by the case study's selection path.
FINAL_MODEL_TERMS = (
    "NumCompaniesWorked", "TotalWorkingYears", "YearsAtCompany", "YearsSinceLastPromotion",
    "avg_workhours_per_week", "AgeGroup_Under_30", "EnvironmentSatisfaction_2",
    "EnvironmentSatisfaction_3", "EnvironmentSatisfaction_4", "JobSatisfaction_4",
    "BusinessTravel_Travel_Frequently", "JobRole_Manufacturing Director", "MaritalStatus_Single")

# Design rows per partition of the materialised design table (about 60 doubles per row,
# so roughly 250 MB per partition at this size).
DESIGN_ROWS_PER_PARTITION = 500_000

# Probability at or above which an employee is predicted to leave.
DEFAULT_CUTOFF = 0.1775758


@dataclass
class Design:
    spec: DesignSpec
    table: lg.DesignTable


def build_design(master: DataFrame, fit_rows: DataFrame | None = None,
                 extra: tuple[str, ...] = ()) -> Design:
    """Fit the feature spec on ``fit_rows`` (default: all master rows), encode every master
    row and materialise the wide design table. A level that only other rows have gets zeros."""
    spec = fit_design(fit_rows if fit_rows is not None else master)
    wide = design_wide(master, spec, unseen="zero")
    if extra:
        wide = wide.join(master.select(KEY, *extra), KEY)
    wide = materialize(wide, DESIGN_ROWS_PER_PARTITION)
    return Design(spec, lg.DesignTable(wide, spec.features))


def usable_features(design: Design) -> list[str]:
    """Features that vary: z-scores with a non-zero deviation and dummies of levels present."""
    out = []
    for f in design.spec.features:
        if f in design.spec.moments:
            mean, sd = design.spec.moments[f]
            if sd is None or sd == 0:
                continue
        out.append(f)
    return out


def present_terms(design: Design, terms) -> list[str]:
    """The requested terms that exist and vary in this design (a level may be absent, or a
    column constant after outlier treatment, in small data)."""
    usable = set(usable_features(design))
    return [t for t in terms if t in usable]


def fit_final_model(design: Design, terms=FINAL_MODEL_TERMS) -> lg.LogisticFit:
    return lg.fit(design.table, present_terms(design, terms))


def scored(fit_: lg.LogisticFit, table: lg.DesignTable) -> DataFrame:
    """(EmployeeID, score, label) for the rows of ``table``."""
    eta = lg.linear_predictor(fit_, table)
    return table.df.select(KEY, (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("score"), "label")


def choose_cutoff(scores: DataFrame, points: int = 100, fallback: float = 0.5) -> float:
    """The balanced cutoff of the sweep (smallest sensitivity-specificity gap within 0.01,
    then lowest); when no cutoff qualifies, the one with the smallest gap overall."""
    sweep = ev.cutoff_sweep(scores, points)
    chosen = ev.balanced_cutoff(sweep).filter("chosen").collect()
    if chosen:
        return float(chosen[0]["cutoff"])
    gap = F.abs(F.col("sensitivity") - F.col("specificity"))
    row = sweep.filter(gap.isNotNull()).orderBy(gap, "cutoff").first()
    return float(row["cutoff"]) if row else fallback


def holdout_evaluation(master: DataFrame, terms=FINAL_MODEL_TERMS, fraction: float = 0.7,
                       seed: int = 100, groups: int = 10) -> DataFrame:
    """Fit on a seeded exact 70% split (features fitted on the training rows), tune the
    cutoff on the training rows, and report confusion, KS, gain and lift on the other 30%.
    Returns (metric, value)."""
    split = train_test_split(master.select(KEY), KEY, fraction, seed)
    with_split = master.join(split, KEY)
    design = build_design(with_split, with_split.filter("is_train"), extra=("is_train",))
    train = lg.DesignTable(design.table.df.filter("is_train"), design.spec.features)
    test = lg.DesignTable(design.table.df.filter(~F.col("is_train")), design.spec.features)
    model = lg.fit(train, present_terms(design, terms))
    cutoff = choose_cutoff(scored(model, train))
    return ev.evaluation_summary(scored(model, test), KEY, cutoff, groups)


def attrition_model(master: DataFrame, fraction: float = 0.7, seed: int = 100,
                    max_vif: float = 2.0, alpha: float = 0.001, groups: int = 10) -> DataFrame:
    """The whole modelling path on a training split: stepwise AIC from every feature, VIF
    pruning, p-value pruning, cutoff tuning on the training rows, and evaluation on the
    held-out rows. Returns (section, item, value): the selection trace, the final
    coefficients, the fit statistics and the holdout metrics."""
    spark = master.sparkSession
    split = train_test_split(master.select(KEY), KEY, fraction, seed)
    with_split = master.join(split, KEY)
    design = build_design(with_split, with_split.filter("is_train"), extra=("is_train",))
    train = lg.DesignTable(materialize(design.table.df.filter("is_train"), DESIGN_ROWS_PER_PARTITION),
                           design.spec.features)
    test = lg.DesignTable(design.table.df.filter(~F.col("is_train")), design.spec.features)
    step_fit, step_set, step_trace = sel.stepwise_aic(train, usable_features(design))
    vif_fit, vif_set, vif_trace = sel.prune_collinear(train, step_set, max_vif, step_fit)
    final, _, p_trace = sel.prune_insignificant(train, vif_set, alpha, vif_fit)
    cutoff = choose_cutoff(scored(final, train))
    rows = [("stepwise_" + a, f or "", float(v)) for _, a, f, v in step_trace]
    rows += [("vif_drop", f, v) for _, f, v in vif_trace]
    rows += [("pvalue_drop", f, v) for _, f, v in p_trace]
    rows += [("coefficient", t, float(b)) for t, b in zip(final.terms, final.estimates)]
    rows += [("fit", "converged", float(final.converged)), ("fit", "aic", float(final.aic)), ("fit", "residual_deviance", float(final.deviance)),
             ("fit", "null_deviance", float(final.null_deviance)), ("fit", "n", float(final.n))]
    head = spark.createDataFrame(rows, "section string, item string, value double")
    holdout = ev.evaluation_summary(scored(final, test), KEY, cutoff, groups).select(
        F.lit("holdout").alias("section"), F.col("metric").alias("item"), "value")
    return head.unionByName(holdout)


def split_columns(keys: DataFrame, seeds, fraction: float = 0.7) -> dict[int, Column]:
    """Per seed, a column that is true for the training rows of ``train_test_split``.

    A row trains when its seeded hash is at most the hash of the last training row, so no split needs a
    ranking or a join of its own."""
    last = train_size(keys.count(), fraction)
    hashes = keys.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("seed"), F.xxhash64(F.lit(s), KEY).alias("hash")) for s in seeds])))
    found = values_at_ranks(hashes, ["seed"], "hash", lambda n: [F.lit(last)]) if last else None
    bounds = {r["seed"]: r["found"][0] for r in found.collect()} if found else {}
    return {s: F.xxhash64(F.lit(s), KEY) <= F.lit(bounds[s]) if s in bounds else F.lit(False) for s in seeds}


def model_stability(master: DataFrame, seeds=range(100, 110), fraction: float = 0.7, terms=None) -> DataFrame:
    """How much the selected model depends on the split: one row per seed with the terms that stepwise
    selection keeps on its training rows, their AIC, and KS on its held-out rows.

    Features are prepared once on all rows, and the searches of all splits share each pass over them.
    ``terms`` are the features that the searches start with, by default all."""
    seeds = list(seeds)
    names = {s: f"train_{s}" for s in seeds}
    splits = split_columns(master.select(KEY), seeds, fraction)
    design = build_design(master.withColumns({names[s]: c for s, c in splits.items()}), extra=tuple(names.values()))
    start = usable_features(design) if terms is None else present_terms(design, terms)
    found = sel.stepwise_on_subsets(design.table, start, list(names.values()))
    scores = F.inline(F.array(*[F.struct(
        F.lit(s).alias("seed"), F.when(~F.col(names[s]), F.round(
            F.lit(1.0) / (F.lit(1.0) + F.exp(-lg.linear_predictor(fit_, design.table))), 9)).alias("score"), "label")
        for s, (fit_, _, _) in zip(seeds, found)]))
    ks = ev.ks_by_group(design.table.df.select(scores).where("score is not null"), "seed")
    chosen = master.sparkSession.createDataFrame(
        [(s, sorted(fit_.terms[1:]), float(fit_.aic)) for s, (fit_, _, _) in zip(seeds, found)],
        "seed int, terms array<string>, aic double")
    return chosen.join(ks.withColumnRenamed("ks", "holdout_ks"), "seed", "left")


def compare_models(master: DataFrame, models: dict[str, tuple[str, ...]]) -> DataFrame:
    """Compare feature lists on employees that their fits did not see.

    Returns (model, aic, log_loss, ks). AIC belongs to a fit on all employees. For the rest, employees are
    dealt into ten folds by the last digit of their key, and each gets a probability from a fit on the other
    nine folds: ``log_loss`` is the mean of -ln(probability of what happened), ``ks`` the largest gap between
    the rates of leavers and of others above a score. All fits of all models share each pass over the data.
    A model that separates the classes in some fold has no finite estimates there; its figures then depend on
    where its fit stopped.
    """
    names = list(models)
    folds = {f"without_{d}": F.abs(F.col(KEY) % 10) != d for d in range(10)}
    design = build_design(master.withColumns(folds), extra=tuple(folds))
    terms = [present_terms(design, models[m]) for m in names]
    rows = [None, *folds]
    fits = lg.fit_many(design.table, [t for t in terms for _ in rows], polish=1, rows=rows * len(names))
    by_model = {m: fits[i * len(rows):(i + 1) * len(rows)] for i, m in enumerate(names)}

    fold = F.abs(F.col(KEY) % 10).cast("int")
    scores = F.inline(F.array(*[F.struct(F.lit(m).alias("model"), _fold_predictor(
        by_model[m][1:], design.table, fold).alias("eta")) for m in names]))
    held_out = design.table.df.select(scores, "label").select(
        "model", "label", F.when(F.col("label") == 1, -F.col("eta")).otherwise(F.col("eta")).alias("against"),
        F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("eta"))), 9).alias("score"))
    # ln(1 + exp(x)), written so that a large x does not overflow
    loss = F.greatest("against", F.lit(0.0)) + F.log1p(F.exp(-F.abs("against")))
    losses = held_out.groupBy("model").agg(F.avg(loss).alias("log_loss"))
    aics = master.sparkSession.createDataFrame(
        [(m, float(by_model[m][0].aic)) for m in names], "model string, aic double")
    return (aics.join(losses, "model", "left").join(ev.ks_by_group(held_out, "model"), "model", "left")
            .select("model", "aic", "log_loss", "ks"))


def _fold_predictor(fits: list[lg.LogisticFit], table: lg.DesignTable, fold: Column) -> Column:
    """The linear predictor of the fit that ``fold`` numbers; a term that a fit lacks counts as zero there."""
    def estimate(term: str) -> Column:
        return F.get(F.lit([fit_.coefficient(term) or 0.0 for fit_ in fits]), fold)

    terms = dict.fromkeys(t for fit_ in fits for t in fit_.terms[1:])
    return sum((estimate(t) * F.col(table.column(t)) for t in terms), estimate(lg.INTERCEPT))
