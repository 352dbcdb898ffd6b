"""Searches on several splits at once give what separate searches give."""

import numpy as np
import pytest

from attritionlab.operators import evaluate as ev
from attritionlab.operators import logistic as lg
from attritionlab.operators import selection as sel
from attritionlab.operators.features import train_test_split
from attritionlab.plans.model import split_columns


def test_searches_in_step_equal_separate_ones(spark):
    rng = np.random.default_rng(31)
    x = rng.normal(size=(240, 5))
    y = (x[:, 0] - 0.7 * x[:, 1] + 0.3 * x[:, 2] + rng.logistic(size=240) > 0.4).astype(int)
    names = [f"f{i}" for i in range(5)]
    keys = spark.range(240).withColumnRenamed("id", "EmployeeID")
    splits = split_columns(keys, [1, 2, 3])
    rows = spark.createDataFrame([(i, *map(float, r), int(label)) for i, (r, label) in enumerate(zip(x, y))],
                                 ["EmployeeID", *(f"x{i}" for i in range(5)), "label"])
    table = lg.DesignTable(rows.withColumns({f"s{s}": c for s, c in splits.items()}).coalesce(2).cache(), names)
    together = sel.stepwise_on_subsets(table, names, ["s1", "s2", "s3"])
    for seed, (fit_, chosen, trace) in zip((1, 2, 3), together):
        ids = {r.EmployeeID for r in train_test_split(keys, seed=seed).where("is_train").collect()}
        assert {r.EmployeeID for r in table.df.where(f"s{seed}").collect()} == ids
        alone = sel.stepwise_aic(lg.DesignTable(rows.where(splits[seed]).coalesce(1), names), names)
        assert (chosen, [t[:3] for t in trace]) == (alone[1], [t[:3] for t in alone[2]])
        np.testing.assert_allclose(fit_.estimates, alone[0].estimates, rtol=1e-6, atol=1e-9)


def test_ks_by_group(spark):
    rng = np.random.default_rng(32)
    rows = [("big" if i % 9 else "small", float(rng.integers(0, 30)), int(rng.random() < 0.3)) for i in range(900)]
    rows += [("one class", 1.0, 1), ("one class", 2.0, 1)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    found = {r.g: r.ks for r in ev.ks_by_group(df, "g").collect()}
    for g in ("big", "small"):
        assert found[g] == pytest.approx(ev.ks_statistic(df.where(f"g = '{g}'"), 15).first()["ks_score"])
    assert found["one class"] is None
