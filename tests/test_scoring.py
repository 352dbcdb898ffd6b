"""Saved models score alike in any company; ranks and attendance hold for lopsided data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from attritionlab.operators import attendance as att
from attritionlab.operators.ordering import rank_in_groups
from attritionlab.plans import scoring
from attritionlab.sources.tables import read_hr_sources


@pytest.fixture(scope="module")
def saved(spark, sf_small, tmp_path_factory):
    sources = read_hr_sources(spark, sf_small)
    model, master = scoring.fit_model(sources)
    path = str(tmp_path_factory.mktemp("model") / "attrition")
    model.save(spark, path)
    return sources, model, master, scoring.load_model(spark, path)


def test_loaded_model_equals_the_saved_one(spark, saved, tmp_path):
    _, model, _, loaded = saved
    assert loaded == model
    spark.createDataFrame([('{"format": 0}',)], "value string").write.text(str(tmp_path / "old"))
    with pytest.raises(ValueError, match="format"):
        scoring.load_model(spark, str(tmp_path / "old"))


def test_a_score_does_not_depend_on_who_else_is_scored(saved):
    sources, _, master, model = saved
    everyone = {r.EmployeeID: r for r in scoring.score(model, scoring.prepare(model, sources)).collect()}
    assert everyone == {r.EmployeeID: r for r in scoring.score(model, master).collect()}
    one = min(everyone)
    alone = {name: df.where(F.col("EmployeeID") == one) for name, df in sources.items()}
    assert scoring.score(model, scoring.prepare(model, alone)).collect() == [everyone[one]]


def test_levels_that_the_model_never_saw(saved):
    _, _, master, model = saved
    renamed = master.withColumn("MaritalStatus", F.lit("Widowed"))
    with pytest.raises(Exception, match="MaritalStatus.*Widowed"):
        scoring.score(model, renamed).collect()
    as_baseline = master.withColumn("MaritalStatus", F.lit(model.spec.levels["MaritalStatus"][0]))
    assert scoring.score(model, renamed, unseen="zero").collect() == scoring.score(model, as_baseline).collect()


def test_watchlist(saved):
    _, _, master, model = saved
    found = scoring.watchlist(model, master).collect()
    staying = {r.EmployeeID: r.Department for r in master.where("Attrition = 'No'").collect()}
    scores = {r.EmployeeID: r.probability for r in scoring.score(model, master).collect()}
    expected, place = {}, {}
    for one in sorted(staying, key=lambda e: (-round(scores[e], 9), e)):
        place[staying[one]] = place.get(staying[one], 0) + 1
        expected[one] = (staying[one], place[staying[one]])
    assert {r.EmployeeID: (r.Department, r.risk_rank) for r in found} == expected
    assert {r.main_driver for r in found} <= {*model.estimates, None}


def test_ranks_when_one_group_has_most_rows(spark):
    rng = random.Random(1)
    rows = [(i, "big" if i % 10 else rng.choice(["a", "z", None]), rng.randrange(40)) for i in range(2000)]
    found = rank_in_groups(spark.createDataFrame(rows, "id long, g string, score int"), "g",
                           [("score", False), ("id", True)], ranges=7)
    expected, place = {}, {}
    for i, g, _ in sorted(rows, key=lambda r: (-r[2], r[0])):
        expected[i] = place[g] = place.get(g, 0) + 1
    assert {r.id: r["rank"] for r in found.collect()} == expected


def test_attendance_scans_each_clock_table_once(spark, sf_small):
    clock = [read_hr_sources(spark, sf_small)[name] for name in ("in_time", "out_time")]
    plan = att.employee_totals(*clock)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    metrics, holidays = att.metrics_and_holidays(*clock)
    assert holidays == sorted(r.holiday for r in att.holiday_dates(*clock).collect())
    assert sorted(att.attendance_metrics(*clock, holidays=holidays).collect()) == sorted(metrics.collect())


def test_holidays_count_employees_of_one_table_only(spark):
    """Made-up clock times: 2 January is no holiday, as someone without clock-outs came in."""
    days = "EmployeeID long, d2025_01_01 string, d2025_01_02 string, d2025_04_01 string"
    came = spark.createDataFrame([(1, None, None, "2025-04-01 08:00:00"), (2, "", "2025-01-02 09:00:00", None)], days)
    left = spark.createDataFrame([(1, None, "ERR", "2025-04-01 16:00:00")], days)
    metrics, holidays = att.metrics_and_holidays(came, left, weeks=1, standard_hours=8)
    assert holidays == [dt.date(2025, 1, 1)]
    assert [tuple(r) for r in metrics.collect()] == [(1, 8.0, 1, 0)]


def test_fairness_audit(saved):
    _, _, master, model = saved
    scored = {r.EmployeeID: r.predicted == "Yes" for r in scoring.score(model, master).collect()}
    people = master.collect()
    found = {(r.attribute, r.level): r for r in scoring.fairness_audit(model, master).collect()}
    assert set(found) == {(a, p[a]) for p in people for a in ("Gender", "MaritalStatus", "AgeGroup")}
    for (attribute, level), row in found.items():
        own = [p for p in people if p[attribute] == level]
        flags = [scored[p.EmployeeID] for p in own]
        left = [f for p, f in zip(own, flags) if p.Attrition == "Yes"]
        stayed = [f for p, f in zip(own, flags) if p.Attrition != "Yes"]
        assert row.employees == len(own) and row.flag_rate == pytest.approx(sum(flags) / len(own))
        assert row.sensitivity == (pytest.approx(sum(left) / len(left)) if left else None)
        assert row.false_alarm_rate == (pytest.approx(sum(stayed) / len(stayed)) if stayed else None)
        most = max(r.flag_rate for (a, _), r in found.items() if a == attribute)
        assert row.flag_ratio == (pytest.approx(row.flag_rate / most) if most else None)
