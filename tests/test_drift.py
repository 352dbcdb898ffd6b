"""Levels of a new export against those that a model was fitted on."""

import pytest
from pyspark.errors import PySparkException

from attritionlab.operators import features, quality


def test_level_drift(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 2)], "x string, y int")
    new = spark.createDataFrame([("a", 1), ("A", 2)], "x string, y int")
    found = {(r.variable, r.level): tuple(r)[2:] for r in quality.level_drift(old, new, ["x", "y"]).collect()}
    assert found == {
        ("x", "a"): (0.5, 0.5, "both", 0.5), ("x", "b"): (0.25, 0.0, "gone", 0.5),
        ("x", None): (0.25, 0.0, "gone", 0.5), ("x", "A"): (0.0, 0.5, "new", 0.5),
        ("y", "1"): (0.5, 0.5, "both", 0.0), ("y", "2"): (0.5, 0.5, "both", 0.0)}


def test_level_drift_of_an_empty_export(spark):
    old = spark.createDataFrame([("a",), ("b",)], "x string")
    found = quality.level_drift(old, old.limit(0), ["x"]).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("a", 0.5, 0.0, "gone", 0.5), ("b", 0.5, 0.0, "gone", 0.5)]


def test_unseen_levels_are_refused_unless_zeros_are_asked_for(spark):
    levels = {"x": ["a", "b"]}
    new = spark.createDataFrame([(1, "b"), (2, "c"), (3, None)], "EmployeeID int, x string")
    with pytest.raises(PySparkException, match="level of x.*c"):
        features.dummy_encode(new, levels).collect()
    found = {r.EmployeeID: r.value for r in features.dummy_encode(new, levels, unseen="zero").collect()}
    assert found == {1: 1.0, 2: 0.0, 3: None}
