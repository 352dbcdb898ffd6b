"""Strict clock times and the key checks written beside the master table."""

from pyspark.sql import functions as F

from attritionlab.functions.columns import parse_clock_time
from attritionlab.plans.master import write_key_checks


def test_only_exact_clock_times_are_valid(spark):
    values = ["2025-01-02 08:30:59", "2025-01-02 08:30:60", "2025-01-02 08:30:00\n", " 2025-01-02 08:30:00",
              "2025-02-30 08:30:00", "2025-01-02 24:00:00", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_clock_time(F.col("v")))
    assert [r[0] for r in rows.collect() if r[1] is not None] == values[:1]


def test_key_checks_find_repeated_and_missing_keys(spark, tmp_path):
    """The keys are made up for the test."""
    tables = {"left": [1, 2, 2, None], "right": [2, 3]}
    sources = {name: spark.createDataFrame([(k,) for k in keys], "EmployeeID long") for name, keys in tables.items()}
    checks, differences = write_key_checks(sources, str(tmp_path / "master"))
    found = {r[0]: r.asDict() for r in spark.read.parquet(checks).collect()}
    assert found["left"]["null_keys"] == 1 and found["left"]["repeated_keys"] == 1
    missing = {(r.from_table, r.to_table, r.EmployeeID) for r in spark.read.parquet(differences).collect()}
    assert missing == {("left", "right", 1), ("right", "left", 3)}
