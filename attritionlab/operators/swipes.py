"""Operators over the raw badge-reader log.

The log is the largest table: one row per badge read, in arrival order, with retransmitted
copies (same ``swipe_id``), late arrivals, swipes of unknown badges and a few very busy
readers. Operators that count swipes first make them distinct by ``swipe_id`` (a shuffle on a
uniformly spread key) and only then group by reader, site or employee-day, where map-side
partial aggregation absorbs hot keys such as a lobby turnstile. First and last times do not
change with repeats, so what only needs those aggregates the log directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attritionlab.functions.columns import micros_between, threshold_flag
from attritionlab.operators.joins import join_dimension

KEY = "EmployeeID"
LOG_COLUMNS = ["swipe_id", "EmployeeID", "reader_id", "direction", "swipe_ts", "received_at"]


# Most swipes that one task groups, so that a longer log takes more tasks, not larger ones.
SWIPES_PER_TASK = 500_000


def spread(swipes: DataFrame, expected_rows: int | None, *keys: str) -> DataFrame:
    """Deal ``swipes`` by ``keys`` over enough tasks, where the session's shuffle partitions are too
    few. ``expected_rows`` is an upper bound of the row count; without it the session's number holds."""
    tasks = -(-(expected_rows or 0) // SWIPES_PER_TASK)
    if tasks <= int(swipes.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return swipes
    return swipes.repartition(tasks, *keys)


def distinct_swipes(swipes: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """One row per ``swipe_id``; copies of a swipe are identical, so any copy represents it."""
    return spread(swipes, expected_rows, "swipe_id").dropDuplicates(["swipe_id"])


def with_work_date(swipes: DataFrame) -> DataFrame:
    return swipes.withColumn("work_date", F.to_date("swipe_ts"))


CLEAN = "clean"


def tag_badge_log(swipes: DataFrame, readers: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """One row per distinct ``swipe_id``: the log columns unchanged plus ``work_date`` and a
    ``status`` of 'clean' (a known employee at a reader in the register) or the quarantine
    reason ('unknown_employee' or 'unknown_reader'). Late rows are kept."""
    known = readers.select("reader_id").distinct().withColumn("_known", F.lit(True))
    tagged = join_dimension(with_work_date(distinct_swipes(swipes, expected_rows)), known, "reader_id", "left")
    status = (F.when(F.col(KEY).isNull(), F.lit("unknown_employee"))
              .when(F.col("_known").isNull(), F.lit("unknown_reader"))
              .otherwise(F.lit(CLEAN)))
    tagged = tagged.withColumn("status", status)
    return tagged.select(*LOG_COLUMNS, "raw_payload", "work_date", "status")


# Target rows per written file of the ingested log (about 100 MB of Parquet at this width).
ROWS_PER_FILE = 2_000_000
# Fewest rows per writing task when a small log is spread over the cluster's cores.
MIN_ROWS_PER_TASK = 5_000


def write_ingested(tagged: DataFrame, out_dir: str, expected_rows: int | None = None,
                   rows_per_file: int = ROWS_PER_FILE) -> tuple[str, str]:
    """Write the tagged log of :func:`tag_badge_log` once, partitioned by ``status`` and
    ``work_date``, under ``out_dir``; returns (clean folder, whole folder).

    The clean swipes are the ``status=clean`` folder, itself partitioned by ``work_date``;
    the quarantine is every other status. One write means the raw log is read and
    de-duplicated once. Before the write the rows are range-partitioned on (status,
    work_date, swipe_id) into ceil(rows / rows_per_file) tasks (at least the cluster's
    parallelism when every task still gets ``MIN_ROWS_PER_TASK`` rows), so each task writes a
    contiguous run of date folders, a date that holds a large share of the log is split over
    several tasks by the range bounds, and the folder holds about dates + tasks files rather
    than tasks x dates small ones. ``expected_rows`` is an upper bound of the row count (the
    raw log's, which Parquet answers from file footers); when omitted the rows are counted.
    """
    path = out_dir.rstrip("/") + "/swipes"
    rows = expected_rows if expected_rows is not None else tagged.count()
    parallel = tagged.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-rows // rows_per_file), min(parallel, rows // MIN_ROWS_PER_TASK))
    (tagged.repartitionByRange(tasks, "status", "work_date", "swipe_id")
     .write.mode("overwrite").partitionBy("status", "work_date").parquet(path))
    return f"{path}/status={CLEAN}", path


def read_quarantine(spark, path: str) -> DataFrame:
    """The quarantined swipes of a folder written by :func:`write_ingested`."""
    table = spark.read.parquet(path)
    return table.filter(F.col("status") != CLEAN).select(
        *LOG_COLUMNS, "raw_payload", "work_date", F.col("status").alias("reason"))


def daily_bounds(swipes: DataFrame) -> DataFrame:
    """Per (employee, work_date): first IN and last OUT."""
    return with_work_date(swipes.filter(F.col(KEY).isNotNull())).groupBy(KEY, "work_date").agg(
        F.min(F.when(F.col("direction") == "IN", F.col("swipe_ts"))).alias("first_in"),
        F.max(F.when(F.col("direction") == "OUT", F.col("swipe_ts"))).alias("last_out"))


def daily_first_last_swipe(swipes: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Per (employee, work_date): first IN, last OUT, hours between them and distinct swipes."""
    s = with_work_date(distinct_swipes(
        swipes.select("swipe_id", KEY, "direction", "swipe_ts").filter(F.col(KEY).isNotNull()), expected_rows))
    agg = spread(s, expected_rows, KEY, "work_date").groupBy(KEY, "work_date").agg(
        F.min(F.when(F.col("direction") == "IN", F.col("swipe_ts"))).alias("first_in"),
        F.max(F.when(F.col("direction") == "OUT", F.col("swipe_ts"))).alias("last_out"),
        F.count(F.lit(1)).cast("bigint").alias("swipes"))
    hours = micros_between(F.col("first_in"), F.col("last_out")) / F.lit(3_600_000_000.0)
    return agg.select(KEY, "work_date", "first_in", "last_out", hours.alias("hours"), "swipes")


def attendance_metrics_from_swipes(swipes: DataFrame, weeks: float = 52,
                                   standard_hours: float = 40) -> DataFrame:
    """Weekly hours, days off and overtime per employee, from the log.

    Working dates are the dates on which anyone swiped. A day off is a working date with
    exactly zero hours, including dates without any swipe of the employee, so
    days off = working dates - dates with non-zero hours; no employee-by-date grid is built.
    """
    daily = daily_bounds(swipes)
    n_dates = (swipes.filter(F.col(KEY).isNotNull()).select(F.to_date("swipe_ts").alias("work_date"))
               .distinct().count())
    micros = F.coalesce(micros_between(F.col("first_in"), F.col("last_out")), F.lit(0))
    agg = daily.groupBy(KEY).agg(
        F.sum(micros).alias("_micros"),
        F.count_if(micros != 0).alias("_worked"))
    avg = F.col("_micros") / F.lit(3_600_000_000.0) / F.lit(float(weeks))
    return agg.select(
        KEY, avg.alias("avg_workhours_per_week"),
        (F.lit(n_dates) - F.col("_worked")).cast("bigint").alias("Num_of_days_off"),
        threshold_flag(avg / F.lit(float(standard_hours)), 1).alias("overtime"))


def reader_traffic(swipes: DataFrame, readers: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Distinct swipes and employees per reader, its site, share of all swipes and rank.

    The result has one row per reader, so the share and rank windows run over a table the
    size of the reader register.
    """
    s = distinct_swipes(swipes.select("swipe_id", "reader_id", KEY), expected_rows)
    per_reader = (s.groupBy("reader_id", KEY).agg(F.count(F.lit(1)).alias("_n")).groupBy("reader_id")
                  .agg(F.sum("_n").cast("bigint").alias("swipes"), F.count(KEY).alias("employees")))
    out = join_dimension(per_reader, readers.select("reader_id", "site"), "reader_id", "left")
    total = F.sum("swipes").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("swipes"), F.asc("reader_id")))
    return out.select("reader_id", "site", "swipes",
                      F.col("employees").cast("bigint").alias("employees"),
                      (F.col("swipes") / total).alias("share"), rank.cast("int").alias("rank"))


def late_swipe_report(swipes: DataFrame, late_after_seconds: float = 3600,
                      expected_rows: int | None = None) -> DataFrame:
    """Per (reader, work_date): distinct swipes, late ones, the largest delay and the
    number of retransmitted copies.

    Copies are first collapsed per ``swipe_id`` (counting them), so the per-reader
    aggregate is purely algebraic and partial aggregation handles busy readers.
    """
    delay = micros_between(F.col("swipe_ts"), F.col("received_at")) / F.lit(1e6)
    s = swipes.select("swipe_id", "reader_id", "swipe_ts", "received_at")
    per_swipe = spread(s, expected_rows, "swipe_id").groupBy("swipe_id").agg(
        F.first("reader_id").alias("reader_id"),
        F.first(F.to_date("swipe_ts")).alias("work_date"),
        F.max(delay).alias("delay"),
        F.count(F.lit(1)).alias("_copies"))
    return per_swipe.groupBy("reader_id", "work_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("swipes"),
        F.count_if(F.col("delay") > F.lit(float(late_after_seconds))).cast("bigint").alias("late_swipes"),
        F.max("delay").alias("max_delay_seconds"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeats"))


def swipes_at_retired_readers(swipes: DataFrame, readers: DataFrame) -> DataFrame:
    """Distinct swipes at registered readers dated before installation or on or after
    retirement."""
    s = swipes.select("swipe_id", "reader_id", "swipe_ts")
    reg = readers.select("reader_id", "installed_on", "retired_on")
    j = join_dimension(s, reg, "reader_id", "inner")
    d = F.to_date("swipe_ts")
    issue = (F.when(d < F.col("installed_on"), F.lit("before_install"))
             .when(F.col("retired_on").isNotNull() & (d >= F.col("retired_on")),
                   F.lit("after_retirement")))
    return distinct_swipes(j.select("swipe_id", "reader_id", "swipe_ts", issue.alias("issue")).filter(
        F.col("issue").isNotNull()))


def reader_hourly_load(swipes: DataFrame, readers: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Distinct swipes per (reader, hour of day), the most of them on one date, and the hour of
    day with the most swipes at the reader's site (ties to the earliest; null without a site).

    The log is shuffled once to drop repeats; everything after works on counts per reader, date
    and hour.
    """
    s = with_work_date(distinct_swipes(swipes.select("swipe_id", "reader_id", "swipe_ts"), expected_rows))
    per_day = s.groupBy("reader_id", "work_date", F.hour("swipe_ts").alias("hour")).count()
    per_hour = per_day.groupBy("reader_id", "hour").agg(
        F.sum("count").alias("swipes"), F.max("count").alias("busiest_day_swipes"))
    per_hour = join_dimension(per_hour, readers.select("reader_id", "site"), "reader_id", "left")
    peak = (per_hour.where("site is not null").groupBy("site", "hour").agg(F.sum("swipes").alias("_n"))
            .groupBy("site").agg(F.min_by("hour", F.struct(-F.col("_n"), "hour")).alias("site_peak_hour")))
    return per_hour.join(peak, "site", "left").select(
        "reader_id", "hour", "site", "swipes", "busiest_day_swipes", "site_peak_hour")


def in_swipes_by_site(swipes: DataFrame, readers: DataFrame) -> DataFrame:
    """IN swipes of known employees at registered readers, with site and work_date."""
    s = swipes.filter((F.col("direction") == "IN") & F.col(KEY).isNotNull())
    s = join_dimension(s.select("swipe_id", KEY, "reader_id", "swipe_ts"),
                       readers.select("reader_id", "site"), "reader_id", "inner")
    return with_work_date(s)


def approx_site_headcount(swipes: DataFrame, readers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees badging in per (site, day) with HyperLogLog++ sketches;
    sketches merge map-side, so a busy site costs no more than a quiet one."""
    s = in_swipes_by_site(swipes, readers)
    return s.groupBy("site", "work_date").agg(
        F.approx_count_distinct(KEY, rsd).cast("bigint").alias("approx_headcount"))


def site_daily_headcount(swipes: DataFrame, readers: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Exact distinct employees and distinct IN swipes per (site, day), in batch."""
    s = distinct_swipes(in_swipes_by_site(swipes, readers), expected_rows)
    per_emp = s.groupBy("site", "work_date", KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_emp.groupBy("site", "work_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("headcount"),
        F.sum("_n").cast("bigint").alias("in_swipes"))


def site_peak_occupancy(swipes: DataFrame, readers: DataFrame) -> DataFrame:
    """Most employees inside each site at once per day, and the earliest instant of that number.

    A stay runs from an IN swipe to just before the employee's next swipe of the day at any reader,
    or to midnight. A repeated swipe makes a stay of no length, so repeats need no removal. Arrivals
    and departures are summed up within each minute, so a busy site's day is spread over many tasks.
    The most inside during a minute then only lacks the number who were inside before it.
    """
    s = with_work_date(swipes.filter(F.col(KEY).isNotNull() & F.col("swipe_ts").isNotNull()))
    order = Window.partitionBy(KEY, "work_date").orderBy("swipe_ts", "swipe_id")
    entered = F.when(F.col("direction") == "IN", F.col("reader_id")).alias("reader_id")
    stays = s.select(KEY, "work_date", "swipe_ts", "swipe_id", entered).select(
        "reader_id", "work_date", "swipe_ts", F.lead("swipe_ts").over(order).alias("left_at")).filter(
        F.col("reader_id").isNotNull() & (F.col("left_at").isNull() | (F.col("left_at") > F.col("swipe_ts"))))
    sites = readers.select("reader_id", "site").filter("site is not null").distinct()
    stays = join_dimension(stays, sites, "reader_id", "inner")
    day = ["site", "work_date"]
    changes = stays.select(*day, F.explode(F.array(
        F.struct(F.col("swipe_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("left_at").alias("at"), F.lit(-1).alias("change")))).alias("_c")).select(
        *day, "_c.*").filter("at is not null")
    changes = changes.withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    # Ordered without row bounds, the total at an instant includes every change at that instant.
    within = Window.partitionBy(*day, "minute").orderBy("at")
    first_peak = F.min_by("at", F.struct(-F.col("inside"), "at"))
    minutes = changes.withColumn("inside", F.sum("change").over(within)).groupBy(*day, "minute").agg(
        F.sum("change").alias("net"), F.max("inside").alias("inside"), first_peak.alias("at"))
    earlier = Window.partitionBy(*day).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    return minutes.select(*day, "at", (before + F.col("inside")).alias("inside")).groupBy(*day).agg(
        F.max("inside").alias("peak"), first_peak.alias("peak_at"))
