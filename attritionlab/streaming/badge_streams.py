"""Structured Streaming jobs over the badge-reader log.

The log arrives as files in a landing folder, in arrival (``received_at``) order. Swipes can
reach the log server up to 72 hours after they happen, and retransmissions repeat a swipe
with the same ``swipe_id``. Both jobs:

1. read the landing folder as a file stream with the declared log schema;
2. drop repeats with a stateful ``dropDuplicatesWithinWatermark`` on ``swipe_id``. The
   watermark trails the largest event time seen by ``allowed_lateness`` (73 hours by
   default: the 72 hours of lateness plus a margin), so no swipe is ever dropped as late,
   and the dedupe state of old swipes is evicted once no copy can still arrive;
3. in ``foreachBatch``, aggregate each micro-batch with batch operators and write the
   partial rows to ``<table>/part=batch/id=<id>``. Overwriting the batch's own folder makes a
   replayed batch (after a crash or restart) idempotent, so the sink is exactly-once;
4. every ``compact_every`` batches, merge their rows per key (min/max of times, sum of distinct
   swipe counts) into ``<table>/part=merged/id=<id>``, one row per key. Every tenth merge also takes
   in the nine before it, every hundredth the ninety-nine before it, and so on: rows are rewritten
   a few times in all, not at each merge. A mark under ``part=done`` then completes the merge and
   lists the merges that are still read;
5. the table is read as the merged rows that the last mark lists and the batches after them. Other
   folders under ``part=batch`` and ``part=merged`` are left for the storage's own retention
   rules. Such rules must not go by age alone, as a listed merge can be old.

The checkpoint folder holds the source offsets and the dedupe state; restarting a stopped
job with the same checkpoint resumes where it stopped, without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attritionlab.functions.columns import micros_between
from attritionlab.operators.joins import join_dimension
from attritionlab.sources.tables import BADGE_SWIPES_SCHEMA

KEY = "EmployeeID"
DEFAULT_LATENESS = "73 hours"
COMPACT_EVERY = 24
# So many merges become one, and so many of those again.
MERGES_TO_MERGE = 10


def read_log_stream(spark: SparkSession, landing_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of badge-log rows with the declared schema.

    A micro-batch takes all files present. ``max_files_per_trigger`` makes batches smaller; it
    needs files that landed in arrival order, or swipes could fall behind the watermark.
    """
    reader = spark.readStream.schema(BADGE_SWIPES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def distinct_swipe_stream(stream: DataFrame, allowed_lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Known-employee swipes with repeats dropped across micro-batches.

    Watermarks need a zoned timestamp, so ``_event_ts`` re-reads the wall-clock
    ``swipe_ts`` in the session time zone; it only drives the watermark, and the outputs
    keep ``swipe_ts`` itself. All columns of ``stream`` are shuffled, so it should hold only those
    that are needed: a stream's unused columns are not pruned.
    """
    return (stream.filter(F.col(KEY).isNotNull())
            .withColumn("_event_ts", F.col("swipe_ts").cast("timestamp"))
            .withWatermark("_event_ts", allowed_lateness)
            .dropDuplicatesWithinWatermark(["swipe_id"]))


def _merges(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the merges that together hold all batches up to the last merge, in order.

    A mark without a list is of a merge that holds everything before it.
    """
    marks = spark.read.schema("merges array<bigint>").parquet(table_dir).where("part = 'done'")
    return marks.agg(F.max_by(F.coalesce("merges", F.array("id")), "id")).first()[0] or []


def _rows(spark: SparkSession, table_dir: str, merges: list[int], first_batch: int = 0) -> DataFrame:
    """The rows of those ``merges`` that reach ``first_batch``, and the partial rows of later batches."""
    part, number = F.col("part"), F.col("id")
    merged = (part == "merged") & number.isin([merge for merge in merges if merge >= first_batch])
    later = (part == "batch") & (number > max(merges, default=-1))
    return spark.read.parquet(table_dir).where(merged | later).drop("part", "id")


def _current_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merged and partial rows that together hold every batch once."""
    return _rows(spark, table_dir, _merges(spark, table_dir))


def _first_to_merge(batch_id: int, compact_every: int) -> int:
    """The first batch that the merge after ``batch_id`` takes in."""
    batches = compact_every
    while (batch_id + 1) % (batches * MERGES_TO_MERGE) == 0:
        batches *= MERGES_TO_MERGE
    return batch_id + 1 - batches


def _upsert(partial: DataFrame, table_dir: str, batch_id: int,
            merge: Callable[[DataFrame], DataFrame], compact_every: int) -> None:
    """Write the rows of one batch; after every ``compact_every`` batches merge the latest ones.

    A replayed batch brings the same rows, so a merge that was completed before is kept.
    """
    table, spark = table_dir.rstrip("/"), partial.sparkSession
    partial.write.mode("overwrite").parquet(f"{table}/part=batch/id={batch_id}")
    if (batch_id + 1) % compact_every:
        return
    merges = _merges(spark, table)
    if batch_id in merges:
        return
    first = _first_to_merge(batch_id, compact_every)
    rows = merge(_rows(spark, table, merges, first))
    rows.write.mode("overwrite").parquet(f"{table}/part=merged/id={batch_id}")
    listed = F.array(*[F.lit(number) for number in merges if number < first], F.lit(batch_id))
    marker = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema],
                                   listed.cast("array<bigint>").alias("merges"))
    marker.write.mode("overwrite").parquet(f"{table}/part=done/id={batch_id}")


def _run(query_df: DataFrame, handler, checkpoint_dir: str, available_now: bool = True,
         processing_time: str | None = None):
    writer = query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_attendance_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                            checkpoint_dir: str, allowed_lateness: str = DEFAULT_LATENESS,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            compact_every: int = COMPACT_EVERY):
    """Maintain daily first clock-in and last clock-out per (employee, work_date).

    Returns the running ``StreamingQuery``; with ``available_now`` it stops by itself once
    the files present at start are consumed.
    """
    log = read_log_stream(spark, landing_dir, max_files_per_trigger)
    swipes = distinct_swipe_stream(log.select("swipe_id", KEY, "direction", "swipe_ts"), allowed_lateness)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(KEY, F.to_date("swipe_ts").alias("work_date")).agg(
            F.min(F.when(F.col("direction") == "IN", F.col("swipe_ts"))).alias("first_in"),
            F.max(F.when(F.col("direction") == "OUT", F.col("swipe_ts"))).alias("last_out"))
        _upsert(partial, table_dir, batch_id, _merge_attendance, compact_every)

    return _run(swipes, upsert, checkpoint_dir, available_now)


def _merge_attendance(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY, "work_date").agg(
        F.min("first_in").alias("first_in"), F.max("last_out").alias("last_out"))


def read_attendance_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The attendance table: partial rows merged per (employee, work_date)."""
    merged = _merge_attendance(_current_rows(spark, table_dir))
    hours = micros_between(F.col("first_in"), F.col("last_out")) / F.lit(3_600_000_000.0)
    return merged.select(KEY, "work_date", "first_in", "last_out", hours.alias("hours"))


def start_site_headcount_stream(spark: SparkSession, landing_dir: str, readers: DataFrame,
                                table_dir: str, checkpoint_dir: str,
                                allowed_lateness: str = DEFAULT_LATENESS,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                compact_every: int = COMPACT_EVERY):
    """Maintain, per (site, work_date), the employees who badged in and the distinct IN
    swipes. The stream is joined to the reader register (a stream-static join; the
    register is broadcast after a size check); swipes at unknown readers are ignored. Copies of
    a swipe are alike, so OUT swipes are left out before repeats are dropped."""
    ins = read_log_stream(spark, landing_dir, max_files_per_trigger).filter(F.col("direction") == "IN")
    swipes = distinct_swipe_stream(ins.select("swipe_id", KEY, "reader_id", "swipe_ts"), allowed_lateness)
    sited = join_dimension(swipes, readers.select("reader_id", "site"), "reader_id", "inner")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("site", F.to_date("swipe_ts").alias("work_date"), KEY).agg(
            F.count(F.lit(1)).alias("in_swipes"))
        _upsert(partial, table_dir, batch_id, _merge_site_employees, compact_every)

    return _run(sited, upsert, checkpoint_dir, available_now)


def _merge_site_employees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site", "work_date", KEY).agg(F.sum("in_swipes").alias("in_swipes"))


def read_site_headcount_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Headcount and distinct IN swipes per (site, work_date) from the partial rows.

    Swipes are distinct across batches, so their counts add up; an employee seen in several
    batches is counted once.
    """
    per_emp = _merge_site_employees(_current_rows(spark, table_dir))
    return per_emp.groupBy("site", "work_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("headcount"),
        F.sum("in_swipes").cast("bigint").alias("in_swipes"))
