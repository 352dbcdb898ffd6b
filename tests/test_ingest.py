"""The badge-log ingest keeps each distinct clean swipe once and quarantines the rest."""

import datetime as dt
import os
import tempfile

from attritionlab.operators import swipes
from attritionlab.sources.tables import BADGE_SWIPES_SCHEMA

READERS = "reader_id string, site string, location string, reader_kind string, installed_on date, retired_on date"


def _ts(day, hour):
    return dt.datetime(2025, 3, day, hour, 0, 0)


def test_ingest_splits_clean_and_quarantine(spark):
    # Made-up swipes for the test: a retransmitted copy, a badge not on file, an unknown
    # reader, a row with both faults, a late arrival and a diagnostic payload on a clean row.
    rows = [
        (1, 10, "RDR-0001", "IN", _ts(3, 8), _ts(3, 8), None),
        (1, 10, "RDR-0001", "IN", _ts(3, 8), _ts(3, 8), None),
        (2, 10, "RDR-0002", "OUT", _ts(3, 17), _ts(5, 9), "dump"),
        (3, None, "RDR-0001", "IN", _ts(4, 8), _ts(4, 8), "who"),
        (4, 11, "RDR-9999", "IN", _ts(4, 9), _ts(4, 9), "where"),
        (5, None, "RDR-9999", "OUT", _ts(4, 18), _ts(4, 18), None),
        (6, 11, "RDR-0002", "OUT", _ts(4, 17), _ts(4, 17), None),
    ]
    log = spark.createDataFrame(rows, BADGE_SWIPES_SCHEMA)
    readers = spark.createDataFrame(
        [("RDR-0001", "A", "lobby", "turnstile", dt.date(2020, 1, 1), None),
         ("RDR-0002", "A", "door", "door", dt.date(2020, 1, 1), None)], READERS)
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    tagged = swipes.tag_badge_log(log, readers)
    clean_path, whole = swipes.write_ingested(tagged, out)
    assert os.path.isdir(clean_path)

    clean = spark.read.parquet(clean_path).toPandas().sort_values("swipe_id")
    assert clean["swipe_id"].tolist() == [1, 2, 6]
    assert sorted(set(clean.columns)) == sorted(swipes.LOG_COLUMNS + ["raw_payload", "work_date"])
    assert [p for p in clean["raw_payload"] if p] == ["dump"]
    assert [d.isoformat() for d in clean["work_date"]] == ["2025-03-03", "2025-03-03", "2025-03-04"]

    quarantine = swipes.read_quarantine(spark, whole).toPandas().sort_values("swipe_id")
    assert quarantine["swipe_id"].tolist() == [3, 4, 5]
    assert quarantine["reason"].tolist() == ["unknown_employee", "unknown_reader", "unknown_employee"]
    assert quarantine["raw_payload"].tolist()[:2] == ["who", "where"]


def test_ingest_spreads_rows_over_tasks(spark):
    rows = [(i, 1 + i % 7, "RDR-0001", "IN", _ts(1 + i % 20, 8), _ts(1 + i % 20, 8), None)
            for i in range(2000)]
    log = spark.createDataFrame(rows, BADGE_SWIPES_SCHEMA)
    readers = spark.createDataFrame(
        [("RDR-0001", "A", "lobby", "turnstile", dt.date(2020, 1, 1), None)], READERS)
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    clean_path, _ = swipes.write_ingested(swipes.tag_badge_log(log, readers), out,
                                          rows_per_file=300)
    back = spark.read.parquet(clean_path)
    assert back.count() == 2000
    assert back.select("swipe_id").distinct().count() == 2000
    files = [f for _, _, fs in os.walk(clean_path) for f in fs if f.endswith(".parquet")]
    # 20 dates over ceil(2000 / 300) = 7 range tasks: each task writes a run of dates.
    assert len(files) <= 20 + 7


def test_a_longer_log_takes_more_tasks(spark, monkeypatch):
    # Made-up swipes for the test, each of them retransmitted once.
    rows = [(i // 2, i // 2 % 9, "RDR-0001", "IN", _ts(1 + i // 2 % 20, 8), _ts(21, 8), None) for i in range(2000)]
    log = spark.createDataFrame(rows, BADGE_SWIPES_SCHEMA)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    monkeypatch.setattr(swipes, "SWIPES_PER_TASK", 2000 // tasks)
    daily = swipes.daily_first_last_swipe(log, expected_rows=len(rows))
    assert daily.rdd.getNumPartitions() >= tasks
    assert sum(row.swipes for row in daily.collect()) == 1000
    assert sorted(daily.collect()) == sorted(swipes.daily_first_last_swipe(log).collect())
