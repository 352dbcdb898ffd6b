"""CSV exports read back exactly; whole-column drops match a brute-force check."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import types as T

from attritionlab.operators.clean import drop_all_null_columns, drop_constant_columns
from attritionlab.plans.master import employee_records
from attritionlab.sources.tables import EMPLOYEES_SCHEMA, import_csv_exports, read_csv_table, read_table


def _odd_folder():
    root = os.environ["TEST_DATA_DIR"]
    for candidate in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return os.path.join(root, "sf0.01")


def _frame(df) -> pd.DataFrame:
    return df.toPandas().sort_values(list(df.columns)).reset_index(drop=True)


def test_csv_export_round_trip(spark):
    emp = read_table(spark, _odd_folder(), "employees")
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Exports leave the key column's header blank and write missing values as NA.
    (emp.withColumnRenamed("EmployeeID", "")
     .write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(out))

    back = read_csv_table(spark, out, schema=EMPLOYEES_SCHEMA, blank_header_name="EmployeeID")
    assert back.columns == emp.columns
    pd.testing.assert_frame_equal(_frame(back), _frame(emp))

    as_text = read_csv_table(spark, out, blank_header_name="EmployeeID")
    assert as_text.columns == emp.columns
    assert as_text.count() == emp.count()
    nulls = as_text.filter(as_text["NumCompaniesWorked"].isNull()).count()
    assert nulls == emp.filter(emp["NumCompaniesWorked"].isNull()).count()


def test_drop_constant_columns_matches_brute_force(spark):
    emp = read_table(spark, _odd_folder(), "employees")
    kept = drop_constant_columns(emp).columns
    pdf = emp.toPandas()
    # A column is constant when it has exactly one distinct value and no null.
    expected = [c for c in pdf.columns
                if not (pdf[c].notna().all() and pdf[c].nunique(dropna=False) == 1)]
    assert kept == expected
    assert {"EmployeeCount", "Over18", "StandardHours"}.isdisjoint(kept)


def test_drop_constant_columns_keeps_value_plus_nulls(spark):
    df = spark.createDataFrame([(1, None, 5), (2, 7, 5), (3, 7, 5)], "k int, a int, c int")
    assert drop_constant_columns(df).columns == ["k", "a"]
    assert drop_constant_columns(df, keep=["c"]).columns == ["k", "a", "c"]


def test_drop_all_null_columns_matches_brute_force(spark):
    clock = read_table(spark, _odd_folder(), "in_time")
    kept = drop_all_null_columns(clock).columns
    pdf = clock.toPandas()
    expected = [c for c in pdf.columns if pdf[c].notna().any()]
    assert kept == expected
    assert len(expected) < len(pdf.columns)


def _write_exports(folder, employees_header="EmployeeID,"):
    # Small exports made up for the test, with odd text in one field.
    rest = [f for f in EMPLOYEES_SCHEMA.fields if f.name != "EmployeeID"]
    odd = '" Life, ""Sciences""\n"'
    row = ",".join(odd if f.name == "EducationField" else "x" if f.dataType == T.StringType() else "NA"
                   if f.name == "Age" else "3" for f in rest)
    files = {
        "employees": employees_header + ",".join(f.name for f in rest) + f"\n1,{row}\n1,{row}\n2,{row}\n",
        "employee_survey": "JobSatisfaction,EmployeeID,EnvironmentSatisfaction,WorkLifeBalance\n4,1,NA,\n",
        "manager_survey": "EmployeeID,JobInvolvement,PerformanceRating\n1,2,3\n2,2,3\n",
        "in_time": ",2025-01-02,2025-01-03\n2,NA,NA\n1,2025-01-02 08:00:00,ERR\n",
        "out_time": ",2025-01-03,2025-01-02\n1,,2025-01-02 17:00:00\n",
    }
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)


def test_csv_exports_become_tables_and_records(spark, tmp_path):
    _write_exports(tmp_path)
    sources = import_csv_exports(spark, str(tmp_path), str(tmp_path / "tables"))
    assert sources["in_time"].columns == ["EmployeeID", "d2025_01_02", "d2025_01_03"]
    row, = employee_records(sources).collect()
    assert (row.EmployeeID, row.Age, row.DistanceFromHome) == (1, None, 3)
    assert row.EducationField == ' Life, "Sciences"\n'
    assert (row.JobSatisfaction, row.EnvironmentSatisfaction, row.WorkLifeBalance) == (4, None, None)
    assert (row.clock_ins, row.clock_outs) == (2, 1)


def test_csv_export_without_a_column_is_refused(spark, tmp_path):
    _write_exports(tmp_path, employees_header="Badge,")
    with pytest.raises(ValueError, match="EmployeeID"):
        import_csv_exports(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
