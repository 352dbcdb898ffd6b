"""Feature preparation checked against pandas over the master table."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from attritionlab.operators import features
from attritionlab.plans import jobs


@pytest.fixture(scope="module")
def master(spark, sf_small):
    return jobs._master(spark, sf_small).toPandas()


def _levels(series: pd.Series) -> list[str]:
    values = series.dropna().unique().tolist()
    if pd.api.types.is_numeric_dtype(series):
        return [str(int(v)) for v in sorted(values)]
    return sorted(values, key=lambda v: (v.lower(), v))


def test_factor_levels(spark, sf_small, master):
    got = jobs.factor_levels(spark, sf_small).toPandas()
    for column, grp in got.groupby("column_name"):
        ordered = grp.sort_values("level_index")
        assert ordered["level"].tolist() == _levels(master[column])
        assert ordered["level_index"].tolist() == list(range(1, len(ordered) + 1))
        assert ordered["is_baseline"].tolist() == [True] + [False] * (len(ordered) - 1)


def test_dummy_encode(spark, sf_small, master):
    got = jobs.dummy_encode(spark, sf_small).toPandas()
    levels = jobs.factor_levels(spark, sf_small).toPandas()
    non_base = levels[~levels["is_baseline"]]
    assert len(got) == len(master) * len(non_base)
    text = {c: master.set_index("EmployeeID")[c].map(
        lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
        else (str(int(v)) if not isinstance(v, str) else v)) for c in non_base["column_name"].unique()}
    for row in got.sample(n=min(500, len(got)), random_state=1).itertuples():
        assert row.value == (1.0 if text[row.column_name][row.EmployeeID] == row.level else 0.0)


def test_standardize_has_zero_mean_unit_sd(spark, sf_small):
    got = jobs.standardize(spark, sf_small).toPandas()
    for _, grp in got.groupby("column_name"):
        z = grp["z"].dropna()
        if len(z):
            assert abs(z.mean()) < 1e-9
            assert abs(z.std(ddof=1) - 1) < 1e-9


def test_design_matrix_is_standardized_plus_dummies(spark, sf_small, master):
    got = jobs.design_matrix(spark, sf_small).toPandas()
    z = jobs.standardize(spark, sf_small).toPandas()
    d = jobs.dummy_encode(spark, sf_small).toPandas()
    expected = set(z["column_name"]) | set(d["column_name"] + "_" + d["level"])
    assert set(got["feature"]) == expected
    assert got.groupby("EmployeeID")["feature"].nunique().eq(len(expected)).all()
    labels = master.set_index("EmployeeID")["Attrition"].eq("Yes").astype(int)
    assert (got["label"] == got["EmployeeID"].map(labels)).all()


def test_train_test_split_size_and_repeatability(spark, sf_small):
    a = jobs.train_test_split(spark, sf_small).toPandas()
    assert a["is_train"].sum() == features.train_size(len(a), 0.7)
    emp = spark.read.parquet(os.path.join(sf_small, "employees.parquet")).select("EmployeeID")
    b = features.train_test_split(emp.repartition(5), "EmployeeID", 0.7, 100).toPandas()
    merged = a.merge(b, on="EmployeeID")
    assert (merged["is_train_x"] == merged["is_train_y"]).all()


def test_train_size_exact_decimal():
    assert features.train_size(90, 0.7) == 63
    assert features.train_size(10, 0.7) == 7
    assert np.all([features.train_size(n, 0.7) == (7 * n) // 10 for n in range(1, 500)])
