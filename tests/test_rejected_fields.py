"""Fields that do not fit their type are listed, and everything else is imported."""

import pytest

from attritionlab.sources.tables import EMPLOYEES_SCHEMA, import_with_rejects, read_table


@pytest.fixture
def exports(tmp_path):
    """Made-up exports of four people, with damaged fields in two files."""
    names = [f.name for f in EMPLOYEES_SCHEMA.fields]

    def person(**fields):
        return ",".join('"' + fields.get(n, "1").replace('"', '""') + '"' for n in names)

    files = {
        "employees": [",".join(names), person(EmployeeID="1", Age="31 yrs", Department='R "&" D'),
                      person(EmployeeID="E2", MonthlyIncome="#N/A", Age="4.5"), person(EmployeeID="3", Age="NA"),
                      person(EmployeeID="4", Age="99999999999", Gender="")],
        "employee_survey": ["EmployeeID,EnvironmentSatisfaction,JobSatisfaction,WorkLifeBalance", "1,NA,2,3"],
        "manager_survey": ["EmployeeID,JobInvolvement,PerformanceRating", "1,2,3"],
        "in_time": [",2025-01-02,2025-01-03", "1,2025-01-02 09:00:00,ERR", "x,NA,2025-01-03 25:00:00"],
        "out_time": [",2025-01-02,2025-01-03", "1,,2025-01-03 17:00:00"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return tmp_path


def test_unfit_fields_are_listed_and_null(spark, exports):
    tables = str(exports / "tables")
    found = import_with_rejects(spark, str(exports), tables)
    assert sorted(map(tuple, found.collect())) == [
        ("employees", "1", "Age", "31 yrs"), ("employees", "4", "Age", "99999999999"),
        ("employees", "E2", "Age", "4.5"), ("employees", "E2", "EmployeeID", "E2"),
        ("employees", "E2", "MonthlyIncome", "#N/A"),
        ("in_time", "1", "d2025_01_03", "ERR"), ("in_time", "x", "EmployeeID", "x"),
        ("in_time", "x", "d2025_01_03", "2025-01-03 25:00:00")]
    people = {r.EmployeeID: r for r in read_table(spark, tables, "employees").collect()}
    assert set(people) == {1, 3, 4} and people[1].Department == 'R "&" D' and people[4].Gender is None
    assert [people[i].Age for i in (1, 3, 4)] == [None] * 3 and people[1].MonthlyIncome == 1
    assert [tuple(r) for r in read_table(spark, tables, "in_time").collect()] == [(1, "2025-01-02 09:00:00", None)]


def test_a_missing_column_is_an_error(spark, exports):
    (exports / "manager_survey.csv").write_text("EmployeeID,JobInvolvement\n1,2\n")
    with pytest.raises(ValueError, match="PerformanceRating"):
        import_with_rejects(spark, str(exports), str(exports / "tables"))
    assert not (exports / "tables").exists()
