"""Models compared on held-out employees match separate fits with NumPy."""

import numpy as np
import pytest

from attritionlab.operators import logistic as lg
from attritionlab.plans import model as md


def _fit(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        mu = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.lstsq((x * (mu * (1 - mu))[:, None]).T @ x, x.T @ (y - mu), rcond=None)[0]
    return beta


def test_compare_models(spark, monkeypatch):
    rng = np.random.default_rng(7)
    n = 600
    x = rng.normal(size=(n, 3))
    x[:, 2] = np.arange(n) % 10 == 4  # constant once the fold of digit 4 is left out
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.logistic(size=n) > 0.6).astype(int)
    rows = spark.createDataFrame([(i, *map(float, r), int(label)) for i, (r, label) in enumerate(zip(x, y))],
                                 "EmployeeID long, x0 double, x1 double, x2 double, label int")
    names = ["f0", "f1", "f2"]

    def prepared(master, extra):
        return md.Design(None, lg.DesignTable(master.coalesce(2).cache(), names))

    monkeypatch.setattr(md, "build_design", prepared)
    monkeypatch.setattr(md, "present_terms", lambda design, terms: [t for t in terms if t in names])
    models = {"small": ("f0",), "all": ("f0", "f1", "f2", "absent")}
    found = {r.model: r for r in md.compare_models(rows, models).collect()}
    for name, used in (("small", [0]), ("all", [0, 1, 2])):
        design = np.column_stack([np.ones(n), x[:, used]])
        p = 1 / (1 + np.exp(-design @ _fit(design, y)))
        deviance = -2 * np.log(np.where(y == 1, p, 1 - p)).sum()
        held = np.empty(n)
        for digit in range(10):
            out = np.arange(n) % 10 == digit
            kept = [c for c in range(design.shape[1]) if c == 0 or np.ptp(design[~out, c]) > 0]
            held[out] = 1 / (1 + np.exp(-design[out][:, kept] @ _fit(design[~out][:, kept], y[~out])))
        held_loss = -np.log(np.where(y == 1, held, 1 - held)).mean()
        ks = max((held[y == 1] >= t).mean() - (held[y == 0] >= t).mean() for t in held)
        assert found[name].aic == pytest.approx(deviance + 2 * design.shape[1], rel=1e-9)
        assert found[name].log_loss == pytest.approx(held_loss, rel=1e-8)
        assert found[name].ks == pytest.approx(ks, abs=1e-9)
