"""Term selection for logistic models: both-direction stepwise AIC, pruning of collinear
terms by variance inflation, and pruning of insignificant terms by p-value.

Each step fits all of its candidate models together (one data pass per Newton iteration for
the whole batch, see :mod:`attritionlab.operators.logistic`) with warm starts from the
current model. The design table should be materialised first, since it is scanned once per
iteration. Each function returns the final fit and the trace of steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np

from attritionlab.operators import logistic as lg
from attritionlab.operators.explore import pair_correlation


def drop_start(fit_: lg.LogisticFit, term: str) -> dict[str, float]:
    """Starting estimates for ``fit_``'s model without ``term``.

    The current estimates are moved along the coefficient covariance until ``term``'s
    estimate is zero: beta - V[:, j] * beta_j / V[j, j], the minimiser of the quadratic
    approximation of the deviance with that term held at zero. It is usually within one
    Newton step of the refit, so a drop costs fewer passes over the data; the refit itself
    still runs to the usual convergence rule.
    """
    base = lg.start_from(fit_)
    base.pop(term, None)
    if term not in fit_.terms:
        return base
    j = fit_.terms.index(term)
    v = fit_.start_covariance
    beta = np.asarray(fit_.start_estimates, dtype=float)
    if not (np.isfinite(v[j, j]) and v[j, j] > 0):
        return base
    moved = beta - v[:, j] * (beta[j] / v[j, j])
    if not np.all(np.isfinite(moved)):
        return base
    return {t: float(b) for t, b in zip(fit_.terms, moved) if t != term}


class _Deviances:
    """Deviances of the models fitted so far. A model cannot fit better than one that has all of
    its features and more, so they bound what later models can reach."""

    def __init__(self, features: list[str]):
        self.bit = {f: 1 << i for i, f in enumerate(features)}
        self.known: dict[int, float] = {}

    def _bits(self, features: list[str]) -> int:
        return sum(self.bit[f] for f in features)

    def add(self, features: list[str], fit_: lg.LogisticFit) -> None:
        # Less what a converged fit may still be above its minimum.
        self.known[self._bits(features)] = max(0.0, fit_.deviance - 1e-7 * (fit_.deviance + 1))

    def floor(self, features: list[str]) -> float:
        own = self._bits(features)
        return max((dev for bits, dev in self.known.items() if not own & ~bits), default=0.0)


def _search(features: list[str]):
    """The search of :func:`stepwise_aic` as a generator: it asks for fits by yielding (feature sets,
    starts, floors, below), gets the fits, and returns its result."""
    full = list(features)
    current_set = list(full)
    current, = yield [current_set], [None], [-math.inf], math.inf
    trace = [(0, "start", None, float(current.aic))]
    deviances = _Deviances(full)
    if current.converged:
        deviances.add(current_set, current)
    for step in count(1):
        cands = [("add", f, [g for g in full if g in current_set or g == f])
                 for f in sorted(set(full) - set(current_set))]
        cands += [("drop", f, [g for g in current_set if g != f]) for f in sorted(current_set)]
        sets = [c[2] for c in cands]
        start = lg.start_from(current)
        starts = [drop_start(current, f) if action == "drop" else start
                  for action, f, _ in cands]
        fits = yield sets, starts, [deviances.floor(s) for s in sets], current.aic
        if any(f and not f.converged for f in fits):
            # Others may have been given up for a fit that came to nothing.
            fits = yield sets, starts, [-math.inf] * len(sets), math.inf
        converged = [(c, f) for c, f in zip(cands, fits) if f and f.converged]
        for (_, _, chosen), f in converged:
            deviances.add(chosen, f)
        if not converged:
            break
        (action, feature, new_set), best = min(
            converged, key=lambda cf: (round(cf[1].aic, lg.AIC_DIGITS), cf[0][0], cf[0][1]))
        if not round(best.aic, lg.AIC_DIGITS) < round(current.aic, lg.AIC_DIGITS):
            break
        current_set, current = new_set, best
        trace.append((step, action, feature, float(best.aic)))
    return current, current_set, trace


def stepwise_on_subsets(design: lg.DesignTable, features: list[str], subsets: Sequence[str | None]) -> list[tuple]:
    """:func:`stepwise_aic` on several subsets of the rows at once, each given by a boolean column.

    The searches run in step, so that a pass over the data serves the candidates of all of them.
    """
    searches = [_search(features) for _ in subsets]
    asked = {i: next(search) for i, search in enumerate(searches)}
    results: dict[int, tuple] = {}
    polish = 2
    while asked:
        fits = iter(lg.fit_many(
            design, [s for sets, _, _, _ in asked.values() for s in sets],
            [s for _, starts, _, _ in asked.values() for s in starts], polish=polish,
            floors=[f for _, _, floors, _ in asked.values() for f in floors],
            below={i: ask[3] for i, ask in asked.items()},
            rows=[subsets[i] for i, ask in asked.items() for _ in ask[0]],
            searches=[i for i, ask in asked.items() for _ in ask[0]]))
        polish = 0  # only the first fits are final ones
        for i, ask in list(asked.items()):
            try:
                asked[i] = searches[i].send([next(fits) for _ in ask[0]])
            except StopIteration as done:
                results[i] = done.value
                del asked[i]
    return [results[i] for i in range(len(searches))]


def stepwise_aic(design: lg.DesignTable, features: list[str]):
    """Greedy search from the model with every feature: each step compares every single drop and
    every re-add of a dropped feature and moves to the lowest AIC when it is strictly lower (ties
    by action, then feature name; a candidate that does not converge is never taken). AIC falls
    with every step, so the search ends by itself.

    Candidates of a step are fitted together. One that earlier fits show to be no match for the
    others is not fitted to the end; this changes no step. Drops start from :func:`drop_start`,
    re-adds from the current estimates with the new term at zero. Returns (final fit, current
    features, trace) with trace rows (step, action, feature, aic)."""
    return stepwise_on_subsets(design, features, [None])[0]


def _correlations(design: lg.DesignTable, target: str, others: list[str]) -> dict[str, float]:
    pairs = [(design.column(target), design.column(o)) for o in others]
    rows = pair_correlation(design.df, pairs).collect()
    by_col = {r["col_b"]: r["r"] for r in rows}
    return {o: by_col.get(design.column(o)) for o in others}


def _drop_named(design: lg.DesignTable, current: lg.LogisticFit, features: list[str],
                terms: Sequence[str], figure: Callable[[lg.LogisticFit, str], float | None]):
    """Drop ``terms`` one by one, each traced with its ``figure`` in the model before."""
    trace = []
    for term in terms:
        if term not in features:
            raise ValueError(f"cannot drop {term}: it is not in the model")
        trace.append((len(trace) + 1, term, figure(current, term)))
        features = [f for f in features if f != term]
        current = lg.fit(design, features, drop_start(current, term))
    return current, features, trace


def _separating_term(design: lg.DesignTable, current: lg.LogisticFit) -> str | None:
    """The term with the largest part in separating the classes (ties by name), None if nothing does."""
    direction = lg.separating_directions(design, [current])[0]
    if direction is None:
        return None
    return min(current.terms[1:], key=lambda t: (-round(abs(direction[t]), 6), t), default=None)


def prune_collinear(design: lg.DesignTable, features: list[str], max_vif: float = 2.0,
                    initial: lg.LogisticFit | None = None, drop_first: Sequence[str] = ()):
    """While the largest VIF is at least ``max_vif``: take that term and the current term
    most correlated with it (absolute Pearson r over the design rows), drop the one with the
    larger p-value (ties by name) and refit. Returns (fit, features, trace of
    (step, dropped, max_vif)). ``initial`` is an existing fit of ``features`` to start from.
    ``drop_first`` names terms that go before, in that order, whatever their figures.

    A model that separates the classes has neither p-values nor VIFs. It first loses the term with the
    largest part in that, traced with a null figure, until its likelihood has a finite maximum."""
    current = lg.fit(design, list(features), lg.start_from(initial) if initial is not None else None)
    current, current_set, trace = _drop_named(
        design, current, list(features), drop_first,
        lambda fit_, _: max(lg.vif_values(fit_).values(), default=None))
    step = len(trace)
    while len(current.terms) > 2:
        dropped = _separating_term(design, current)
        if dropped is not None:
            step += 1
            trace.append((step, dropped, None))
            current_set = [f for f in current_set if f != dropped]
            current = lg.fit(design, current_set)
            continue
        vifs = lg.vif_values(current)
        top, top_vif = sorted(vifs.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        if not top_vif >= max_vif:
            break
        others = [t for t in current.terms[1:] if t != top]
        corr = _correlations(design, top, others)
        partner = sorted(others, key=lambda o: (-(abs(corr[o]) if corr[o] is not None else -1.0), o))[0]
        pvals = {r[0]: r[4] for r in lg.coefficient_rows(current)}
        pair = sorted([top, partner], key=lambda t: (-_num(pvals.get(t)), t))
        dropped = pair[0]
        step += 1
        trace.append((step, dropped, float(top_vif)))
        current_set = [f for f in current_set if f != dropped]
        current = lg.fit(design, current_set, drop_start(current, dropped))
    return current, current_set, trace


def _num(p):
    return p if p is not None and not math.isnan(p) else float("inf")


def prune_insignificant(design: lg.DesignTable, features: list[str], alpha: float = 0.001,
                        initial: lg.LogisticFit | None = None, drop_first: Sequence[str] = ()):
    """While the largest non-intercept p-value is at least ``alpha``, drop that term (ties by
    name) and refit. Returns (fit, features, trace of (step, dropped, p_value)).
    ``initial`` is an existing fit of ``features`` to start from. ``drop_first`` names terms that
    go before, in that order, whatever their p-values. Separated classes are treated as in
    :func:`prune_collinear`."""
    current = lg.fit(design, list(features), lg.start_from(initial) if initial is not None else None)
    current, current_set, trace = _drop_named(
        design, current, list(features), drop_first,
        lambda fit_, term: {r[0]: r[4] for r in lg.coefficient_rows(fit_)}.get(term))
    step = len(trace)
    while True:
        rows = [r for r in lg.coefficient_rows(current) if r[0] != lg.INTERCEPT]
        if not rows:
            break
        dropped = _separating_term(design, current)
        if dropped is not None:
            step += 1
            trace.append((step, dropped, None))
            current_set = [f for f in current_set if f != dropped]
            current = lg.fit(design, current_set)
            continue
        worst = sorted(rows, key=lambda r: (-_num(r[4]), r[0]))[0]
        if not _num(worst[4]) >= alpha:
            break
        step += 1
        trace.append((step, worst[0], float(worst[4])))
        current_set = [f for f in current_set if f != worst[0]]
        current = lg.fit(design, current_set, drop_start(current, worst[0]))
    return current, current_set, trace


def prune_in_order(design: lg.DesignTable, features: Sequence[str], drops: Sequence[str]):
    """What it costs to drop ``drops`` one after the other from the model with ``features``.

    Returns rows (step, dropped, p_value, vif, aic): step 0 is the start; p_value and vif are the dropped
    feature's in the model before, aic is that of the model after. A drop that is no feature changes
    nothing. Where the likelihood has no single finite maximum, because features separate the classes or
    depend on each other, p_value and vif are null. All models are known in advance and fitted together.
    """
    sets, current = [list(features)], list(features)
    for term in drops:
        if term in current:
            current = [f for f in current if f != term]
            sets.append(current)
    fits = lg.fit_many(design, sets, polish=2)
    sound = [found is None and not fit_.aliased
             for found, fit_ in zip(lg.separating_directions(design, fits), fits)]
    at, rows = 0, [(0, None, None, None, lg.infimum_aic(fits[0]))]
    for step, term in enumerate(drops, start=1):
        p_value = inflation = None
        if at + 1 < len(sets) and term in sets[at]:
            if sound[at]:
                p_value = next(r[4] for r in lg.coefficient_rows(fits[at]) if r[0] == term)
                inflation = lg.vif_values(fits[at])[term]
            at += 1
        rows.append((step, term, p_value, inflation, lg.infimum_aic(fits[at])))
    return rows
