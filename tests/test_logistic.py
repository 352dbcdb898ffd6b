"""Distributed logistic fitting agrees with a direct numpy Newton solve on made-up rows."""

import math

import numpy as np
import pytest

from attritionlab.operators import logistic as lg
from attritionlab.operators import selection as sel


def _made_up_rows(n=400, seed=7):
    # Synthetic data made up for the test: three features, one exact copy of another.
    rng = np.random.default_rng(seed)
    x0 = rng.normal(size=n)
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 2, size=n).astype(float)
    eta = -0.5 + 1.2 * x0 - 0.7 * x1 + 0.4 * x2
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    return x0, x1, x2, y


def _numpy_fit(X, y):
    beta = np.zeros(X.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        w = mu * (1 - mu)
        info = (X * w[:, None]).T @ X
        step = np.linalg.solve(info, X.T @ (y - mu))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    mu = 1 / (1 + np.exp(-X @ beta))
    dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    cov = np.linalg.inv((X * (mu * (1 - mu))[:, None]).T @ X)
    return beta, dev, cov


@pytest.fixture(scope="module")
def design(spark):
    x0, x1, x2, y = _made_up_rows()
    rows = [(float(a), float(b), float(c), float(a), float(t))
            for a, b, c, t in zip(x0, x1, x2, y)]
    df = spark.createDataFrame(rows, "x0 double, x1 double, x2 double, x3 double, label double")
    return lg.DesignTable(df.repartition(3), ["a", "b", "c", "a_copy"])


def test_fit_matches_numpy(design):
    x0, x1, x2, y = _made_up_rows()
    X = np.column_stack([np.ones_like(x0), x0, x1, x2])
    beta, dev, cov = _numpy_fit(X, y)
    got = lg.fit(design, ["a", "b", "c"])
    assert got.converged
    np.testing.assert_allclose(got.estimates, beta, rtol=1e-7, atol=1e-9)
    assert math.isclose(got.deviance, dev, rel_tol=1e-9)
    np.testing.assert_allclose(got.std_errors, np.sqrt(np.diag(cov)), rtol=1e-6)
    assert math.isclose(got.aic, dev + 2 * 4, rel_tol=1e-9)
    p = y.mean()
    null = -2 * len(y) * (p * math.log(p) + (1 - p) * math.log(1 - p))
    assert math.isclose(got.null_deviance, null, rel_tol=1e-9)


def test_aliased_column_is_dropped(design):
    got = lg.fit(design, ["a", "b", "a_copy"])
    assert got.aliased == ["a_copy"]
    assert got.terms == [lg.INTERCEPT, "a", "b"]


def test_fit_many_equals_separate_fits(design):
    sets = [["a"], ["a", "b"], ["b", "c"]]
    together = lg.fit_many(design, sets)
    for s, t in zip(sets, together):
        alone = lg.fit(design, s)
        np.testing.assert_allclose(t.estimates, alone.estimates, rtol=1e-7, atol=1e-9)


def test_stepwise_never_raises_aic(design):
    final, features, trace = sel.stepwise_aic(design, ["a", "b", "c"])
    aics = [row[3] for row in trace]
    assert all(later < earlier for earlier, later in zip(aics, aics[1:]))
    assert final.aic == pytest.approx(aics[-1])
    assert "a" in features and "b" in features


def test_prune_insignificant_leaves_significant_terms(design):
    final, features, _ = sel.prune_insignificant(design, ["a", "b", "c"], alpha=0.001)
    pvals = {r[0]: r[4] for r in lg.coefficient_rows(final)}
    assert all(pvals[f] < 0.001 for f in features)


def test_vif_of_independent_terms_is_near_one(design):
    got = lg.vif_values(lg.fit(design, ["a", "b", "c"]))
    assert all(0.9 < v < 1.2 for v in got.values())


def test_drop_start_reaches_the_same_fit_in_no_more_iterations(design):
    x0, x1, x2, y = _made_up_rows()
    full = lg.fit(design, ["a", "b", "c"])
    start = sel.drop_start(full, "b")
    assert set(start) == {lg.INTERCEPT, "a", "c"}
    warm = lg.fit(design, ["a", "c"], start)
    cold = lg.fit(design, ["a", "c"])
    beta, dev, _ = _numpy_fit(np.column_stack([np.ones_like(x0), x0, x2]), y)
    np.testing.assert_allclose(warm.estimates, beta, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(cold.estimates, beta, rtol=1e-7, atol=1e-9)
    assert math.isclose(warm.deviance, dev, rel_tol=1e-9)
    assert warm.iterations <= cold.iterations


def test_drop_start_of_an_aliased_term(design):
    fit_ = lg.fit(design, ["a", "b", "a_copy"])
    assert set(sel.drop_start(fit_, "a_copy")) == {lg.INTERCEPT, "a", "b"}


def newton(x, y):
    """Deviance, estimates and standard errors of a logistic model by plain Newton steps."""
    x = np.column_stack([np.ones(len(y)), x])
    beta, previous = np.zeros(x.shape[1]), np.inf
    for _ in range(200):
        eta = x @ beta
        mu = 1 / (1 + np.exp(-eta))
        deviance = 2 * np.sum(np.logaddexp(0, np.where(y == 1, -eta, eta)))
        info = (x * (mu * (1 - mu))[:, None]).T @ x
        if abs(previous - deviance) < 1e-13 * (abs(deviance) + 0.1) or deviance < 1e-8:
            break
        previous = deviance
        beta = beta + np.linalg.solve(info, x.T @ (y - mu))
    return deviance, beta, np.sqrt(np.diag(np.linalg.pinv(info)))


def brute_stepwise(x, y, names):
    def aic(chosen):
        return round(newton(x[:, [names.index(c) for c in chosen]], y)[0] + 2 * (len(chosen) + 1), 5)
    current, trace = list(names), [(0, "start", None, aic(names))]
    while True:
        moves = [("drop", f, [c for c in current if c != f]) for f in current]
        moves += [("add", f, [c for c in names if c in current or c == f]) for f in names if f not in current]
        best, action, feature, chosen = min((aic(c), a, f, c) for a, f, c in moves)
        if not best < trace[-1][3]:
            return trace
        current = chosen
        trace.append((len(trace), action, feature, best))


@pytest.mark.parametrize("separated", [False, True])
def test_stepwise_trace_matches_brute_force(spark, separated):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(150, 6))
    x[:, 5] = x[:, 0] * 0.9 + rng.normal(size=150) * 0.3
    noise = 0 if separated else rng.logistic(size=150)
    y = (1.2 * x[:, 0] - 0.8 * x[:, 1] + noise > 0.3).astype(int)
    names = [f"f{i}" for i in range(6)]
    frame = spark.createDataFrame([(*map(float, row), int(label)) for row, label in zip(x, y)],
                                  [*(f"x{i}" for i in range(6)), "label"]).coalesce(2)
    fit, _, trace = sel.stepwise_aic(lg.DesignTable(frame, names), names)
    expected = brute_stepwise(x, y, names)
    assert [t[:3] for t in trace] == [t[:3] for t in expected]
    assert [t[3] for t in trace] == pytest.approx([t[3] for t in expected], abs=1e-4)
    assert fit.aliased == []


def test_reported_statistics_are_taken_at_the_estimate(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(400, 4))
    y = (x @ [1.0, -1.0, 0.2, 0.0] + rng.logistic(size=400) > 0).astype(int)
    frame = spark.createDataFrame([(*map(float, row), int(label)) for row, label in zip(x, y)],
                                  [*(f"x{i}" for i in range(4)), "label"]).coalesce(2)
    fit = lg.fit(lg.DesignTable(frame, list("abcd")), list("abcd"))
    _, beta, errors = newton(x, y)
    assert fit.converged
    np.testing.assert_allclose(fit.estimates, beta, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose(fit.std_errors, errors, rtol=1e-8)


@pytest.fixture(scope="module")
def collinear(spark):
    """Made-up rows in which two pairs of features nearly repeat each other."""
    rng = np.random.default_rng(21)
    x = rng.normal(size=(500, 5))
    x[:, 3] = x[:, 0] + rng.normal(size=500) * 0.4
    x[:, 4] = rng.normal(size=500) * 0.6 - x[:, 1]
    y = (x @ [1.0, -1.0, 0.0, 0.0, 0.0] + rng.logistic(size=500) > 0).astype(int)
    frame = spark.createDataFrame([(*map(float, row), int(label)) for row, label in zip(x, y)],
                                  [*(f"x{i}" for i in range(5)), "label"]).coalesce(2)
    return x, y, lg.DesignTable(frame, list("abcde"))


def model_figures(x, y, terms):
    """Inflation factor and p-value per term, from NumPy alone."""
    columns = np.column_stack([np.ones(len(y)), x[:, ["abcde".index(t) for t in terms]]])
    beta, _, cov = _numpy_fit(columns, y)
    errors = np.sqrt(np.diag(cov))
    inflation = np.diag(np.linalg.inv((cov / np.outer(errors, errors))[1:, 1:]))
    p = [math.erfc(abs(z) / math.sqrt(2)) for z in (beta / errors)[1:]]
    return dict(zip(terms, inflation)), dict(zip(terms, p))


def test_prune_collinear_matches_brute_force(collinear):
    x, y, table = collinear
    terms, expected = list("abcde"), []
    while True:
        inflation, p = model_figures(x, y, terms)
        top = max(terms, key=inflation.get)
        if inflation[top] < 2:
            break
        partner = max((t for t in terms if t != top), key=lambda t: abs(
            np.corrcoef(x[:, "abcde".index(top)], x[:, "abcde".index(t)])[0, 1]))
        expected.append((max(top, partner, key=p.get), inflation[top]))
        terms.remove(expected[-1][0])
    _, features, trace = sel.prune_collinear(table, list("abcde"))
    assert len(expected) == 2 and features == terms
    assert [t[1] for t in trace] == [e[0] for e in expected]
    assert [t[2] for t in trace] == pytest.approx([e[1] for e in expected], rel=1e-6)


def test_named_terms_are_dropped_before_the_others(collinear):
    x, y, table = collinear
    _, features, trace = sel.prune_insignificant(table, list("abcde"), drop_first=["b", "a"])
    assert [t[1] for t in trace[:2]] == ["b", "a"]
    assert trace[0][2] == pytest.approx(model_figures(x, y, "abcde")[1]["b"], rel=1e-6)
    assert trace[1][2] == pytest.approx(model_figures(x, y, "acde")[1]["a"], rel=1e-6)
    assert features == ["d", "e"] and trace[2][:2] == (3, "c")
    with pytest.raises(ValueError, match="not in the model"):
        sel.prune_collinear(table, ["a", "b"], drop_first=["c"])
