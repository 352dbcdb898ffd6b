"""Unpenalised binomial logistic regression fitted by Newton's method on Spark, for one model
or many candidate models at once.

Each Newton iteration is one distributed pass over the design table:

- ``mapInArrow`` reads Arrow batches of the partition and, for every candidate model still
  iterating, accumulates its gradient, Fisher information matrix, deviance, row count and
  positives with NumPy; each partition emits one array per candidate;
- the arrays are summed element-wise in two levels (by candidate and a partition bucket, then
  by candidate), so the driver receives at most 32 arrays per candidate;
- only the summed arrays (sized by candidates x terms^2) reach the Spark driver, which solves
  the small linear systems and proposes the next coefficients.

Batching candidates makes stepwise selection cost one pass per iteration of the slowest
candidate instead of one pass per iteration per candidate. Columns that are exact linear
combinations of earlier columns (aliased) are left out, as in R's ``glm``; they get no estimate.
They are found from the unweighted cross-products of the design, which do not depend on where
a fit starts or how well its model separates the classes.

A fit stops when ``|deviance - previous| / (|deviance| + 0.1) < 1e-8``; a step that raises the
deviance is halved. A fit that ends above the deviance of the intercept alone has diverged: it
is started again from zero, and never reported as converged.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"
log = logging.getLogger(__name__)
# Below this deviance the model separates the classes, and further steps only scale it up.
SEPARATED = 1e-6
# Fits agree to about this many digits, so AICs that differ by less are ties.
AIC_DIGITS = 5
# After this many halvings a step no longer changes a double.
MAX_HALVINGS = 60
# Margins below this share of the largest are zero but for rounding.
MARGIN = 1e-5


@dataclass
class LogisticFit:
    """A fitted model: terms (intercept first), estimates and covariance over the estimable
    terms, and goodness of fit."""

    features: list[str]
    terms: list[str]
    estimates: np.ndarray
    covariance: np.ndarray
    deviance: float
    null_deviance: float
    n: int
    positives: int
    iterations: int
    converged: bool
    aliased: list[str] = field(default_factory=list)
    # Where fits of related models start. A model that separates the classes has huge estimates
    # and next to no information there, so its last ordinary point serves instead.
    start_estimates: np.ndarray | None = None
    start_covariance: np.ndarray | None = None

    def __post_init__(self):
        if self.start_estimates is None:
            self.start_estimates, self.start_covariance = self.estimates, self.covariance

    @property
    def rank(self) -> int:
        return len(self.terms)

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * self.rank

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.covariance), 0.0, None))

    def coefficient(self, term: str) -> float | None:
        if term in self.terms:
            return float(self.estimates[self.terms.index(term)])
        return None


class DesignTable:
    """A design table with positional feature columns ``x0 .. x{p-1}`` and a 0/1 label.

    ``features`` names the columns in order. Rows with a null label or a null value in any
    column a model uses are left out of that model's fit.
    """

    def __init__(self, df: DataFrame, features: list[str], label: str = "label"):
        self.df = df
        self.partitions = df.rdd.getNumPartitions()
        self.features = list(features)
        self.label = label
        self.index = {f: i for i, f in enumerate(self.features)}
        self._crossed: dict[str | None, tuple[list[str], np.ndarray]] = {}

    def cross_products(self, features: list[str], rows: str | None = None) -> np.ndarray:
        """Unweighted cross-products of the intercept and ``features``, in that order, over the
        rows without nulls (of the subset ``rows``). One pass serves all later calls about the same
        features and rows."""
        known, products = self._crossed.get(rows, ([], None))
        if products is None or not set(features) <= set(known):
            known = known + [f for f in dict.fromkeys(features) if f not in known]
            k = len(known) + 1
            sums = _newton_pass(self, [(0, [self.index[f] for f in known], np.zeros(k))], [rows]).get(0)
            # At zero coefficients every row has the same weight, a quarter.
            products = np.zeros((k, k)) if sums is None else 4 * _unpack(sums, k)[4]
            self._crossed[rows] = known, products
        at = [0] + [1 + known.index(f) for f in features]
        return products[np.ix_(at, at)]

    def column(self, feature: str) -> str:
        return f"x{self.index[feature]}"


def _newton_pass(design: DesignTable, models: list[tuple[int, list[int], np.ndarray]],
                 rows: list[str | None] | None = None, fanin: int = 32) -> dict[int, np.ndarray]:
    """Sum, per model, [n, positives, deviance, gradient (k), information (k*k)] at the
    model's current coefficients. ``models`` holds (id, feature column indexes, beta) with
    beta's first entry the intercept. ``rows`` names, per model, a boolean column of the design
    table that is true for the rows it uses; None uses all."""
    rows = rows or [None] * len(models)
    subsets = sorted({r for r in rows if r})
    used = sorted({i for _, idx, _ in models for i in idx})
    col_pos = {c: j for j, c in enumerate(used)}
    payload = [(mid, [col_pos[i] for i in idx], np.asarray(beta, dtype=float),
                subsets.index(subset) if subset else None)
               for (mid, idx, beta), subset in zip(models, rows)]
    label = design.label
    names = [f"x{i}" for i in used]

    def partial_sums(batches):
        import numpy as np_
        import pyarrow as pa_
        acc = {}
        for rb in batches:
            if rb.num_rows == 0:
                continue
            y = rb.column(0).to_numpy(zero_copy_only=False).astype(float)
            xs = [rb.column(j + 1).to_numpy(zero_copy_only=False).astype(float)
                  for j in range(len(names))]
            X = np_.column_stack(xs) if xs else np_.empty((rb.num_rows, 0))
            used_rows = [rb.column(len(names) + 1 + j).to_numpy(zero_copy_only=False).astype(bool)
                         for j in range(len(subsets))]
            for mid, idx, beta, subset in payload:
                Xc = np_.column_stack([np_.ones(rb.num_rows), X[:, idx]]) if idx else \
                    np_.ones((rb.num_rows, 1))
                ok = ~np_.isnan(y) & ~np_.isnan(Xc).any(axis=1)
                if subset is not None:
                    ok &= used_rows[subset]
                Xc, yc = Xc[ok], y[ok]
                k = Xc.shape[1]
                eta = Xc @ beta
                mu = 1.0 / (1.0 + np_.exp(-eta))
                mu = np_.clip(mu, 1e-300, 1 - 1e-16)
                w = mu * (1.0 - mu)
                dev = 2.0 * float(np_.sum(yc * np_.logaddexp(0.0, -eta)
                                          + (1.0 - yc) * np_.logaddexp(0.0, eta)))
                grad = Xc.T @ (yc - mu)
                info = (Xc * w[:, None]).T @ Xc
                vec = np_.concatenate([[float(len(yc)), float(yc.sum()), dev], grad,
                                       info.reshape(-1)])
                if mid in acc:
                    acc[mid] += vec
                else:
                    acc[mid] = vec
        if acc:
            ids = list(acc)
            yield pa_.RecordBatch.from_pydict({
                "mid": pa_.array(ids, pa_.int32()),
                "stats": pa_.array([acc[i] for i in ids], pa_.list_(pa_.float64()))})

    parts = design.df.select(F.col(label).cast("double"), *names, *subsets).mapInArrow(
        partial_sums, "mid int, stats array<double>")

    def add_arrays(frame: DataFrame, keys: list[str]) -> DataFrame:
        summed = frame.groupBy(*keys).agg(F.collect_list("stats").alias("_l"))
        return summed.select(*keys, F.aggregate(
            "_l", F.array_repeat(F.lit(0.0), F.size(F.col("_l")[0])),
            lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)).alias("stats"))

    if design.partitions > fanin:
        # Sum within fanin groups of partitions first, so the driver receives at most
        # fanin rows per model however many partitions the table has.
        parts = add_arrays(parts.withColumn("_b", F.spark_partition_id() % F.lit(fanin)),
                           ["mid", "_b"]).drop("_b")
    out: dict[int, np.ndarray] = {}
    summed = parts.toArrow()
    for mid, stats in zip(summed["mid"].to_pylist(), summed["stats"]):
        vec = stats.values.to_numpy(zero_copy_only=False)
        out[mid] = out[mid] + vec if mid in out else vec
    return out


def _unpack(vec: np.ndarray, k: int):
    n, pos, dev = vec[0], vec[1], vec[2]
    grad = vec[3:3 + k]
    info = vec[3 + k:3 + k + k * k].reshape(k, k)
    return n, pos, dev, grad, info


def _estimable(info: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indexes of columns that are not linear combinations of earlier kept columns."""
    keep: list[int] = []
    for j in range(info.shape[0]):
        d = info[j, j]
        if d <= 0:
            continue
        if keep:
            sub = info[np.ix_(keep, keep)]
            cross = info[keep, j]
            try:
                resid = d - cross @ np.linalg.solve(sub, cross)
            except np.linalg.LinAlgError:
                continue
        else:
            resid = d
        if resid > tol * d:
            keep.append(j)
    return keep


def _solve(info: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Newton step, with the matrix scaled to a unit diagonal so that fitted probabilities near
    0 and 1 do not make it look singular."""
    if not (np.all(np.isfinite(info)) and np.all(np.isfinite(grad))):
        return np.full(len(grad), np.nan)
    scale = np.sqrt(np.where(np.diag(info) > 0, np.diag(info), 1.0))
    return np.linalg.lstsq(info / np.outer(scale, scale), grad / scale, rcond=1e-13)[0] / scale


def _inverse(info: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.inv(info)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(info)


def null_deviance(n: float, positives: float) -> float:
    """Deviance of the intercept-only model."""
    if n <= 0:
        return 0.0
    p = positives / n
    out = 0.0
    if positives > 0:
        out -= 2.0 * positives * math.log(p)
    if n - positives > 0:
        out -= 2.0 * (n - positives) * math.log(1.0 - p)
    return out


@dataclass
class _State:
    features: list[str]
    cols: list[int]
    beta: np.ndarray
    prev_beta: np.ndarray | None = None
    prev_dev: float | None = None
    iterations: int = 0
    halvings: int = 0
    done: bool = False
    converged: bool = False
    result: LogisticFit | None = None
    aliased: list[str] = field(default_factory=list)
    warm: bool = False
    polishing: int = 0
    reached: float = math.inf
    ordinary: tuple[np.ndarray, np.ndarray] | None = None


def fit_many(design: DesignTable, feature_sets: list[list[str]],
             starts: list[dict[str, float] | None] | None = None,
             max_iter: int = 100, tol: float = 1e-8, polish: int = 0,
             floors: list[float] | None = None, below: float | dict[int, float] = math.inf,
             rows: list[str | None] | None = None,
             searches: list[int] | None = None) -> list[LogisticFit | None]:
    """Fit one logistic model per feature list, all candidates sharing each data pass.

    ``starts`` optionally gives starting estimates by term name (warm starts from a related
    model); missing terms start at zero. ``polish`` further steps are taken after convergence,
    so the covariance belongs to the reported estimates and both are exact to rounding. Without
    them the estimates are one step past the covariance, which is enough to compare models.
    ``max_iter`` is far beyond what a converging fit needs; a fit that reaches it is reported as
    not converged.

    With ``floors``, a deviance per model that it cannot go below, only the model with the lowest
    AIC under ``below`` is wanted, the first one among ties. A model is then given up, and its
    result is None, as soon as its floor shows that it cannot be that one. Models of several
    searches can share the passes: ``searches`` numbers each model's search, one model is wanted of
    each, and ``below`` is then a bound per search. ``rows`` is as in :func:`_newton_pass`.
    """
    rows = rows or [None] * len(feature_sets)
    searches = searches or [0] * len(feature_sets)
    bounds = below if isinstance(below, dict) else {0: below}
    starts = starts or [None] * len(feature_sets)
    states: list[_State] = []
    for subset in dict.fromkeys(rows):
        design.cross_products(list(dict.fromkeys(
            f for feats, own in zip(feature_sets, rows) if own == subset for f in feats)), subset)
    for feats, start, subset in zip(feature_sets, starts, rows):
        keep = set(_estimable(design.cross_products(feats, subset)))
        aliased = [f for j, f in enumerate(feats, 1) if j not in keep]
        feats = [f for j, f in enumerate(feats, 1) if j in keep]
        cols = [design.index[f] for f in feats]
        beta = np.zeros(len(cols) + 1)
        if start:
            beta[0] = start.get(INTERCEPT, 0.0)
            for j, f in enumerate(feats):
                beta[j + 1] = start.get(f, 0.0)
        states.append(_State(list(feats), cols, beta, aliased=aliased, warm=bool(np.any(beta != 0))))

    while True:
        if floors is not None:
            for search in set(searches):
                own = [i for i, s in enumerate(searches) if s == search]
                _give_up([states[i] for i in own], [floors[i] for i in own], bounds[search])
        active = [(i, s) for i, s in enumerate(states) if not s.done]
        if not active:
            break
        stats = _newton_pass(design, [(i, s.cols, s.beta) for i, s in active], [rows[i] for i, _ in active])
        for i, s in active:
            k = len(s.cols) + 1
            vec = stats.get(i)
            if vec is None:
                vec = np.zeros(3 + k + k * k)
            n, pos, dev, grad, info = _unpack(vec, k)
            if n and math.isfinite(dev):
                s.reached = min(s.reached, dev)
            worse = s.prev_dev is not None and not dev <= s.prev_dev * (1 + 1e-10) + 1e-10
            # A warm start that goes uphill lies too far out; starting again from zero is quicker.
            if worse and not s.polishing and not s.warm and s.halvings < MAX_HALVINGS:
                s.halvings += 1
                s.beta = (s.beta + s.prev_beta) / 2.0
                continue
            s.halvings = 0
            if not worse and n and SEPARATED <= dev < 1:
                # Below 2 log 2 every row is on its right side, so these coefficients separate
                # the classes and the deviance falls to zero as they grow. Grow them at once.
                s.ordinary = s.beta.copy(), info
                margin = -math.log(math.expm1(dev / 2))
                s.prev_dev, s.prev_beta = dev, s.beta.copy()
                s.beta = s.beta * (math.log(4 * n / SEPARATED) / margin)
                s.iterations += 1
                continue
            step = _solve(info, grad)
            # Converged when the last step barely changed the deviance, or when the Newton
            # decrement (the deviance a further step would gain) is already below the
            # tolerance; the second test saves the confirming pass after a warm start.
            decrement = float(grad @ step) if np.all(np.isfinite(step)) else float("inf")
            finished = s.polishing > 0 or (not worse and (
                dev < SEPARATED
                or (s.prev_dev is not None and abs(dev - s.prev_dev) / (abs(dev) + 0.1) < tol)
                or (math.isfinite(dev) and 0 <= decrement / (abs(dev) + 0.1) < tol)))
            diverged = worse and not s.polishing or not np.all(np.isfinite(step)) or not (
                dev <= null_deviance(n, pos) * (1 + 1e-6) + 1e-6)
            if s.warm and n and diverged and (finished or worse or s.iterations >= max_iter
                                              or not np.all(np.isfinite(step))):
                s.beta, s.warm = np.zeros(k), False
                s.prev_beta = s.prev_dev = None
                s.iterations = s.polishing = 0
                continue
            if finished and not diverged and s.polishing < polish and dev >= SEPARATED:
                s.polishing += 1
                s.prev_dev, s.prev_beta, s.beta = dev, s.beta.copy(), s.beta + step
                continue
            if finished or worse or s.iterations >= max_iter or n == 0 or not np.all(np.isfinite(step)):
                s.done = True
                s.converged = bool(finished and not diverged)
                if s.converged and not polish and dev >= SEPARATED:
                    s.beta = s.beta + step
                if not s.converged:
                    log.warning("logistic fit of %d terms did not converge", k)
                terms = [INTERCEPT] + s.features
                near, near_info = s.ordinary or (None, None)
                s.result = LogisticFit(
                    features=s.features, terms=terms, estimates=s.beta.copy(),
                    covariance=_inverse(info), deviance=float(dev),
                    null_deviance=null_deviance(n, pos), n=int(n), positives=int(pos),
                    iterations=s.iterations, converged=s.converged, aliased=s.aliased,
                    start_estimates=near,
                    start_covariance=None if near is None else _inverse(near_info))
                continue
            s.prev_dev = dev
            s.prev_beta = s.beta.copy()
            s.beta = s.beta + step
            s.iterations += 1
    return [s.result for s in states]


def _give_up(states: list[_State], floors: list[float], below: float) -> None:
    """End the fits that cannot have the lowest AIC: those whose floor is no better than a finished
    fit, or lies above what another fit has reached already."""
    costs = [2.0 * (len(s.cols) + 1) for s in states]
    best = min([(round(s.result.aic, AIC_DIGITS), i) for i, s in enumerate(states)
                if s.result and s.result.converged] + [(round(below, AIC_DIGITS), -1)])
    reached = min(s.reached + cost for s, cost in zip(states, costs))
    for i, (s, cost) in enumerate(zip(states, costs)):
        lowest = floors[i] + cost
        if not s.done and ((round(lowest, AIC_DIGITS), i) > best
                           or lowest > reached + 10.0 ** -AIC_DIGITS):
            s.done = True


def fit(design: DesignTable, features: list[str], start: dict | None = None,
        max_iter: int = 100, tol: float = 1e-8) -> LogisticFit:
    """Fit one logistic model on ``features`` (plus intercept) for reporting."""
    return fit_many(design, [features], [start], max_iter, tol, polish=2)[0]


def separating_directions(design: DesignTable, fits: list[LogisticFit]) -> list[dict[str, float] | None]:
    """For each fit, None if its likelihood has a finite maximum, else why not.

    There is none when some direction of the coefficients never lowers the likelihood of any row and
    raises that of one: then estimates grow without end, and standard errors mean nothing. The result is
    that direction by term, its largest component being 1 or -1. At the end of a fit
    only such directions still move, so the next Newton step is one if there is any; where all rows are on
    their right side, the estimates themselves are. Each row's margin along these directions tells; all
    fits share the two passes over the data.
    """
    columns = [[design.index[f] for f in fit_.features] for fit_ in fits]
    stats = _newton_pass(design, [(i, columns[i], fit_.estimates) for i, fit_ in enumerate(fits)])
    directions = np.zeros((len(design.features) + 1, 2 * len(fits)))
    for i, fit_ in enumerate(fits):
        if i in stats:
            _, _, _, grad, info = _unpack(stats[i], fit_.rank)
            at = [0] + [1 + c for c in columns[i]]
            directions[at, 2 * i] = np.nan_to_num(_solve(info, grad))
            directions[at, 2 * i + 1] = fit_.estimates
    directions /= np.maximum(np.abs(directions).max(axis=0), 1e-300)
    names = [design.column(f) for f in design.features]
    models = [sorted(c) for c in columns]

    def margins(batches):
        low, high = np.full(2 * len(models), np.inf), np.full(2 * len(models), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            y, *x = (c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns)
            x, missing = np.column_stack([np.ones(len(y)), *x]), np.isnan(np.column_stack([y, *x]))
            found = np.nan_to_num(x) @ directions * (2 * y - 1)[:, None]
            for i, used in enumerate(models):
                own = found[~missing[:, [0, *(c + 1 for c in used)]].any(axis=1), 2 * i:2 * i + 2]
                if len(own):
                    low[2 * i:2 * i + 2] = np.minimum(low[2 * i:2 * i + 2], own.min(axis=0))
                    high[2 * i:2 * i + 2] = np.maximum(high[2 * i:2 * i + 2], own.max(axis=0))
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(low)), "low": low, "high": high})

    rows = (design.df.select(F.col(design.label).cast("double"), *names)
            .mapInArrow(margins, "at long, low double, high double")
            .groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
    out: list[dict[str, float] | None] = [None] * len(fits)
    for row in rows:
        if row["high"] > 0 and row["low"] >= -MARGIN * row["high"]:
            i = row["at"] // 2
            out[i] = dict(zip(fits[i].terms, directions[[0] + [1 + c for c in columns[i]], row["at"]].tolist()))
    return out


def infimum_aic(fit_: LogisticFit) -> float:
    """AIC with the lowest deviance that the model can come near to: 0 if it separates all rows."""
    return (0.0 if fit_.deviance <= SEPARATED else fit_.deviance) + 2.0 * fit_.rank


def start_from(fit_: LogisticFit) -> dict[str, float]:
    return {t: float(b) for t, b in zip(fit_.terms, fit_.start_estimates)}


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def stars(p: float | None) -> str:
    if p is None or math.isnan(p):
        return ""
    if p < 0.001:
        return "***"
    if p < 0.01:
        return "**"
    if p < 0.05:
        return "*"
    return ""


def coefficient_rows(fit_: LogisticFit) -> list[tuple]:
    """(term, estimate, std_error, z, p_value, stars) per estimable term, intercept first."""
    se = fit_.std_errors
    rows = []
    for t, b, s in zip(fit_.terms, fit_.estimates, se):
        z = float(b / s) if s > 0 else float("nan")
        p = normal_two_sided_p(z) if math.isfinite(z) else float("nan")
        rows.append((t, float(b), float(s), z, p, stars(p)))
    return rows


def _left_out(fit_: LogisticFit, terms) -> list[str]:
    """Requested terms without an estimate: constant, absent or aliased columns."""
    return [t for t in dict.fromkeys([*(terms or ()), *fit_.aliased]) if t not in fit_.terms]


def coefficient_table(spark, fit_: LogisticFit, terms=None) -> DataFrame:
    """One row per term; terms of ``terms`` that the data cannot estimate have null statistics."""
    return spark.createDataFrame(
        coefficient_rows(fit_) + [(t, None, None, None, None, "") for t in _left_out(fit_, terms)],
        "term string, estimate double, std_error double, z double, p_value double, stars string")


def fit_statistics_table(spark, fit_: LogisticFit) -> DataFrame:
    row = (int(fit_.n), float(fit_.null_deviance), float(fit_.deviance), int(fit_.n) - 1,
           int(fit_.n) - int(fit_.rank), float(fit_.aic))
    return spark.createDataFrame(
        [row], "n bigint, null_deviance double, residual_deviance double, null_df bigint, "
               "residual_df bigint, aic double")


def vif_values(fit_: LogisticFit) -> dict[str, float]:
    """Generalised variance inflation from the coefficient covariance: scale the covariance
    of the non-intercept terms to a correlation matrix R; VIF is the diagonal of R^-1."""
    k = fit_.rank
    if k <= 2:
        return {t: 1.0 for t in fit_.terms[1:]}
    v = fit_.covariance[1:, 1:]
    d = np.sqrt(np.clip(np.diag(v), 1e-300, None))
    r = v / np.outer(d, d)
    inv = _inverse(r)
    return {t: float(inv[i, i]) for i, t in enumerate(fit_.terms[1:])}


def vif_table(spark, fit_: LogisticFit, terms=None) -> DataFrame:
    rows = list(vif_values(fit_).items()) + [(t, None) for t in _left_out(fit_, terms)]
    return spark.createDataFrame(rows, "term string, vif double")


def drivers_table(spark, fit_: LogisticFit) -> DataFrame:
    """Non-intercept terms as drivers: effect direction, odds ratio and rank by |z|."""
    rows = [r for r in coefficient_rows(fit_) if r[0] != INTERCEPT]
    ordered = sorted(rows, key=lambda r: (-abs(r[3]) if math.isfinite(r[3]) else float("inf"), r[0]))
    out = []
    for rank, (t, b, _, _, _, _) in enumerate(ordered, start=1):
        effect = "raises" if b > 0 else ("lowers" if b < 0 else None)
        out.append((t, effect, math.exp(b) if b < 700 else float("inf"), rank))
    return spark.createDataFrame(out, "term string, effect string, odds_ratio double, rank int")


def linear_predictor(fit_: LogisticFit, design: DesignTable):
    """The fitted eta as a column expression over the design table's positional columns."""
    eta = F.lit(float(fit_.estimates[0]))
    for t, b in zip(fit_.terms[1:], fit_.estimates[1:]):
        eta = eta + F.lit(float(b)) * F.col(design.column(t))
    return eta


def predict_probability(fit_: LogisticFit, design: DesignTable, key: str = "EmployeeID",
                        cutoff: float = 0.5) -> DataFrame:
    """(key, probability, predicted): probability = 1/(1 + exp(-eta)); 'Yes' when it reaches
    the cutoff. A pure projection, evaluated inside whole-stage code generation."""
    eta = linear_predictor(fit_, design)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return design.df.select(F.col(key), prob.alias("probability")).withColumn(
        "predicted", F.when(F.col("probability") >= F.lit(cutoff), F.lit("Yes")).otherwise(F.lit("No")))
