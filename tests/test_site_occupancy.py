"""Peak occupancy over small made-up badge logs."""

from datetime import date, datetime

import pytest

from attritionlab.operators import swipes
from attritionlab.sources.tables import BADGE_SWIPES_SCHEMA

DAY = date(2025, 3, 3)


def at(hour, minute=0, second=0):
    return datetime(2025, 3, 3, hour, minute, second)


def swipe(number, employee, reader, direction, when):
    return number, employee, reader, direction, when, when, None


@pytest.fixture(scope="module")
def readers(spark):
    return spark.createDataFrame([("A1", "North"), ("A2", "North"), ("B1", "South"), ("X1", None)],
                                 "reader_id string, site string")


def peaks(spark, readers, rows):
    log = spark.createDataFrame(rows, BADGE_SWIPES_SCHEMA)
    return sorted(tuple(row) for row in swipes.site_peak_occupancy(log, readers).collect())


def test_peak_counts_those_who_came_in_earlier_minutes(spark, readers):
    rows = [swipe(1, 1, "A1", "IN", at(8)), swipe(2, 2, "A2", "IN", at(9)), swipe(3, 3, "A1", "IN", at(9, 0, 30)),
            swipe(4, 1, "A1", "OUT", at(9, 0, 40)), swipe(5, 4, "A1", "IN", at(10)),
            swipe(6, 2, "B1", "IN", at(11)), swipe(7, 3, "A1", "OUT", at(12))]
    assert peaks(spark, readers, rows) == [("North", DAY, 3, at(9, 0, 30)), ("South", DAY, 1, at(11))]


def test_arrival_and_departure_at_one_instant_cancel_out(spark, readers):
    rows = [swipe(1, 1, "A1", "IN", at(8)), swipe(2, 1, "A1", "OUT", at(9)), swipe(3, 2, "A1", "IN", at(9))]
    assert peaks(spark, readers, rows) == [("North", DAY, 1, at(8))]


def test_repeats_and_odd_rows(spark, readers):
    first = swipe(1, 1, "A1", "IN", at(8))
    rows = [first, first,
            swipe(2, None, "A1", "IN", at(8)),    # nobody's badge
            swipe(3, 2, "A1", "IN", None),        # no time
            swipe(4, 3, None, "IN", at(8)),       # no reader
            swipe(5, 4, "X1", "IN", at(8)),       # a reader without a site
            swipe(6, 5, "A1", None, at(8)),       # no direction
            swipe(7, 1, None, None, at(9)),       # still ends the stay that began at 8
            swipe(8, 6, "A2", "IN", at(10))]
    assert peaks(spark, readers, rows) == [("North", DAY, 1, at(8))]
    assert peaks(spark, readers, []) == []


def test_the_log_is_ordered_once(spark, readers):
    log = spark.createDataFrame([], BADGE_SWIPES_SCHEMA)
    plan = swipes.site_peak_occupancy(log, readers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [lead(") == 1
