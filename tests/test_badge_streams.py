"""The attendance stream over small hand-made badge logs."""

import os
from datetime import date, datetime

from attritionlab.session import scratch_path
from attritionlab.sources.tables import BADGE_SWIPES_SCHEMA
from attritionlab.streaming import badge_streams as streams


def swipe(number, employee, direction, at, received):
    """A made-up log row."""
    return number, employee, "RDR-0001", direction, at, received, None


def test_repeats_in_later_batches_and_after_restarts_count_once(spark):
    folder = scratch_path(spark, "stream-test")
    landing, attendance, headcount = (f"{folder}/{name}" for name in ("landing", "attendance", "headcount"))
    readers = spark.createDataFrame([("RDR-0001", "North")], "reader_id string, site string")
    day, late = datetime(2025, 3, 3), datetime(2025, 3, 5, 9)
    first = swipe(1, 7, "IN", day.replace(hour=9), day.replace(hour=9))
    again = swipe(1, 7, "IN", day.replace(hour=9), day.replace(hour=20))
    landed = [
        [first, swipe(2, 8, "IN", day.replace(hour=10), day.replace(hour=10))],
        [again, swipe(3, 7, "OUT", day.replace(hour=17), day.replace(hour=17))],
        [again, swipe(4, 7, "IN", day.replace(hour=8), late), swipe(5, None, "IN", late, late)],
    ]
    for number, rows in enumerate(landed):
        spark.createDataFrame(rows, BADGE_SWIPES_SCHEMA).write.parquet(f"{landing}/chunk={number}")
        streams.start_attendance_stream(spark, landing, attendance, f"{folder}/a",
                                        compact_every=2).awaitTermination()
        streams.start_site_headcount_stream(spark, landing, readers, headcount, f"{folder}/h",
                                            compact_every=2).awaitTermination()

    got = {tuple(row) for row in streams.read_attendance_table(spark, attendance).collect()}
    assert got == {(7, date(2025, 3, 3), day.replace(hour=8), day.replace(hour=17), 9.0),
                   (8, date(2025, 3, 3), day.replace(hour=10), None, None)}
    assert [tuple(row) for row in streams.read_site_headcount_table(spark, headcount).collect()] == [
        ("North", date(2025, 3, 3), 2, 3)]
    merged = spark.read.parquet(attendance).where("part = 'merged'")
    assert merged.count() > 0
    assert merged.groupBy("id", "EmployeeID", "work_date").count().where("count > 1").count() == 0


def test_a_merged_batch_can_be_replayed(spark):
    folder = scratch_path(spark, "stream-test")
    landing, table, checkpoint = (f"{folder}/{name}" for name in ("landing", "table", "checkpoint"))
    at = datetime(2025, 3, 3, 9)
    spark.createDataFrame([swipe(1, 7, "IN", at, at)], BADGE_SWIPES_SCHEMA).write.parquet(f"{landing}/chunk=0")
    for _ in range(2):
        streams.start_attendance_stream(spark, landing, table, checkpoint, compact_every=1).awaitTermination()
        # A job that dies after its last merge has no commit for that batch and runs it again.
        last = max((name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(f"{checkpoint}/commits/{name}")
    assert [tuple(row) for row in streams.read_attendance_table(spark, table).collect()] == [
        (7, at.date(), at, None, None)]


def test_only_needed_columns_are_shuffled(spark, monkeypatch):
    folder, seen, distinct = scratch_path(spark, "stream-test"), [], streams.distinct_swipe_stream
    monkeypatch.setattr(streams, "distinct_swipe_stream",
                        lambda stream, lateness: seen.append(stream.columns) or distinct(stream, lateness))
    at = datetime(2025, 3, 3, 9)
    spark.createDataFrame([swipe(1, 7, "IN", at, at)], BADGE_SWIPES_SCHEMA).write.parquet(f"{folder}/landing/chunk=0")
    streams.start_attendance_stream(spark, f"{folder}/landing", f"{folder}/table", f"{folder}/a").awaitTermination()
    assert seen == [["swipe_id", "EmployeeID", "direction", "swipe_ts"]]


def test_headcount_keeps_state_for_arrivals_only(spark):
    folder = scratch_path(spark, "stream-test")
    readers = spark.createDataFrame([("RDR-0001", "North")], "reader_id string, site string")
    at = datetime(2025, 3, 3, 9)
    rows = [swipe(1, 7, "IN", at, at), swipe(1, 7, "IN", at, at), swipe(2, 7, "OUT", at, at),
            swipe(3, 8, "OUT", at, at), swipe(4, 8, None, at, at), swipe(5, None, "IN", at, at)]
    spark.createDataFrame(rows, BADGE_SWIPES_SCHEMA).write.parquet(f"{folder}/landing/chunk=0")
    query = streams.start_site_headcount_stream(
        spark, f"{folder}/landing", readers, f"{folder}/table", f"{folder}/h")
    query.awaitTermination()
    assert sum(step["stateOperators"][0]["numRowsUpdated"] for step in query.recentProgress) == 1
    assert [tuple(row) for row in streams.read_site_headcount_table(spark, f"{folder}/table").collect()] == [
        ("North", at.date(), 1, 1)]


def write_batches(spark, table, numbers, compact_every):
    """Write batches of one made-up arrival of employee 7 each, on the day after the batch's number."""
    for number in numbers:
        at = datetime(2025, 3, 1 + number, 9)
        batch = spark.createDataFrame([("North", at.date(), 7, 1)],
                                      "site string, work_date date, EmployeeID long, in_swipes long")
        streams._upsert(batch, table, number, streams._merge_site_employees, compact_every)


def days(rows):
    return sorted(row.work_date.day for row in rows)


def days_counted_once(spark, table):
    rows = streams.read_site_headcount_table(spark, table).collect()
    assert all((row.headcount, row.in_swipes) == (1, 1) for row in rows)
    return days(rows)


def test_a_merge_leaves_older_merges_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(streams, "MERGES_TO_MERGE", 3)
    table = scratch_path(spark, "stream-test")
    write_batches(spark, table, range(8), compact_every=2)
    merged = spark.read.parquet(table).where("part = 'merged'").collect()
    assert {number: days(row for row in merged if row.id == number) for number in {row.id for row in merged}} == {
        1: [1, 2], 3: [3, 4], 5: [1, 2, 3, 4, 5, 6], 7: [7, 8]}
    assert days_counted_once(spark, table) == [1, 2, 3, 4, 5, 6, 7, 8]
    write_batches(spark, table, [7, 8], compact_every=2)    # batch 7 is replayed
    assert days_counted_once(spark, table) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    write_batches(spark, table, range(9, 13), compact_every=5)    # merges of another length from now on
    assert days_counted_once(spark, table) == list(range(1, 14))


def test_tables_whose_merges_hold_everything_go_on(spark):
    table = scratch_path(spark, "stream-test")
    write_batches(spark, table, range(4), compact_every=9)
    everything = streams._merge_site_employees(spark.read.parquet(table))
    everything.write.parquet(f"{table}/part=merged/id=3")
    everything.limit(1).selectExpr(*[f"if(false, {name}, null) {name}" for name in everything.columns]).write.parquet(
        f"{table}/part=done/id=3")
    assert days_counted_once(spark, table) == [1, 2, 3, 4]
    write_batches(spark, table, range(4, 7), compact_every=2)
    assert days_counted_once(spark, table) == [1, 2, 3, 4, 5, 6, 7]
