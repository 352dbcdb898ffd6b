"""Models without a finite maximum are told apart, and what drops cost matches plain Newton fits."""

import numpy as np
import pytest

from attritionlab.operators import logistic as lg
from attritionlab.operators import selection as sel
from test_logistic import newton


def table(spark, x, y):
    names = [f"f{i}" for i in range(x.shape[1])]
    frame = spark.createDataFrame([(*map(float, row), int(label)) for row, label in zip(x, y)],
                                  [*(f"x{i}" for i in range(len(names))), "label"]).coalesce(2)
    return lg.DesignTable(frame, names), names


@pytest.fixture(scope="module")
def made_up():
    """f0 and f1 are ordinary, f2 is 1 only for leavers, f3 separates the classes, f4 repeats f0."""
    rng = np.random.default_rng(21)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] + rng.logistic(size=300) > 0.5).astype(int)
    some_leavers = (y == 1) & (rng.random(300) < 0.2)
    return np.column_stack([x, some_leavers, np.where(y == 1, 1, -1) * (0.1 + rng.random(300)), x[:, 0]]), y


def test_complete_and_partial_separation(spark, made_up):
    design, _ = table(spark, *made_up)
    sets = [["f0", "f1"], ["f0", "f1", "f2"], ["f2"], ["f0", "f3"], ["f1"], []]
    fits = lg.fit_many(design, sets, polish=2)
    found = lg.separating_directions(design, fits)
    assert [f is None for f in found] == [True, False, False, False, True, True]
    assert found[1] == pytest.approx({lg.INTERCEPT: 0, "f0": 0, "f1": 0, "f2": 1}, abs=1e-4)
    # Without the rows that the separating feature fits perfectly, the rest has an ordinary maximum.
    x, y = made_up
    rest = x[:, 2] == 0
    assert fits[1].deviance == pytest.approx(newton(x[rest][:, :2], y[rest])[0], abs=1e-5)
    assert lg.infimum_aic(fits[3]) == 2 * 3


def test_one_row_ends_separation(spark, made_up):
    x, y = made_up
    x, y = np.vstack([x, [0, 0, 1, 0, 0]]), np.append(y, 0)
    design, _ = table(spark, x, y)
    fits = lg.fit_many(design, [["f0", "f2"]], polish=2)
    assert lg.separating_directions(design, fits) == [None]


def test_cost_of_each_drop(spark, made_up):
    x, y = made_up
    design, names = table(spark, x, y)
    rows = sel.prune_in_order(design, names, ["f3", "gone", "f4", "f2", "f1", "f1", "f0"])
    assert [r[:2] for r in rows] == list(enumerate([None, "f3", "gone", "f4", "f2", "f1", "f1", "f0"]))
    assert [r[2] is None for r in rows] == [r[3] is None for r in rows] == [True] * 5 + [False, True, False]
    deviance, beta, errors = newton(x[:, :2], y)
    assert rows[5][2] == pytest.approx(lg.normal_two_sided_p(beta[2] / errors[2]), rel=1e-6)
    assert [rows[0][4], rows[1][4] - rows[2][4], rows[2][4] - rows[3][4]] == pytest.approx([10, 0, 0], abs=1e-5)
    assert rows[4][4] == pytest.approx(deviance + 6)
    assert rows[5][4] == rows[6][4] == pytest.approx(newton(x[:, :1], y)[0] + 4)
    assert rows[7][4] == pytest.approx(newton(x[:, :0], y)[0] + 2)


def test_pruning_first_drops_what_separates(spark, made_up):
    design, _ = table(spark, *made_up)
    for prune in (sel.prune_collinear, sel.prune_insignificant):
        _, left, trace = prune(design, ["f0", "f1", "f2", "f3"])
        assert trace[:2] == [(1, "f3", None), (2, "f2", None)]
        assert all(figure is not None for _, _, figure in trace[2:])
        assert "f0" in left
