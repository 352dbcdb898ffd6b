"""Headcount, turnover and retention from the register of when people were hired and left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attritionlab.session import materialize

YEAR = 365


def monthly_turnover(register: DataFrame, year: int = 2026) -> DataFrame:
    """Opening and closing headcount, hires, leavers and turnover per department and month of ``year``.

    ``left_on`` is the last day employed. People who left before they were hired do not count, but
    their department is listed. Each person adds to all months in one aggregate, without a row per month.
    """
    months = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    stayed = F.col("left_on").isNull() | (F.col("left_on") >= F.col("hired_on"))
    sums = []
    for i, (first, after) in enumerate(zip(months, months[1:])):
        there = (F.col("hired_on") < first) & (F.col("left_on").isNull() | (F.col("left_on") >= first))
        sums += [F.count_if(stayed & there).alias(f"opening{i}")] + [
            F.count_if(stayed & (F.col(c) >= first) & (F.col(c) < after)).alias(f"{name}{i}")
            for name, c in (("hires", "hired_on"), ("leavers", "left_on"))]
    rows = F.inline(F.array(*[F.struct(F.lit(first).alias("month"), *[
        F.col(f"{name}{i}").alias(name) for name in ("opening", "hires", "leavers")])
        for i, first in enumerate(months[:-1])]))
    closing = F.col("opening") + F.col("hires") - F.col("leavers")
    mean = (F.col("opening") + F.col("closing")) / 2
    return register.groupBy("Department").agg(*sums).select("Department", rows).withColumn(
        "closing", closing).select(
        "Department", "month", "opening", "hires", "leavers", "closing",
        F.when(mean > 0, F.col("leavers") / mean).alias("turnover_rate"))


def retention_curve(register: DataFrame, first: dt.date = dt.date(2026, 1, 1),
                    last: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Leavers per year of service and the share of hires expected to stay that long, per department.

    Only dates from ``first`` to ``last`` are observed, so each person adds the days they were employed
    then to the service years these days fall in, and the yearly rates chain to ``retained``. It is null
    from the first service year that nobody was in.
    """
    begin = F.datediff(F.greatest("hired_on", F.lit(first)), "hired_on")
    end = F.datediff(F.least("left_on", F.lit(last)), "hired_on")
    spans = register.select("Department", begin.alias("begin"), end.alias("end"), F.datediff("left_on", "hired_on")
                            .alias("left_after")).where("end >= begin and (left_after is null or left_after >= 0)")
    years = spans.select("*", F.explode(F.expr(f"sequence(begin div {YEAR}, end div {YEAR})")).alias("full_years"))
    days = F.expr(f"least(end, full_years * {YEAR} + {YEAR - 1}) - greatest(begin, full_years * {YEAR}) + 1")
    # Who left later than the last observed date has an end before it and is no leaver yet.
    left = (F.col("left_after") == F.col("end")) & F.expr(f"left_after div {YEAR} = full_years")
    rates = years.groupBy("Department", (F.col("full_years") + 1).cast("int").alias("service_year")).agg(
        F.sum(days).cast("bigint").alias("employed_days"), F.count_if(left).alias("leavers")).withColumn(
        "yearly_rate", YEAR * F.col("leavers") / F.col("employed_days"))
    so_far = Window.partitionBy("Department").orderBy("service_year")  # a row per year of service
    return rates.withColumn("retained", F.when(
        F.count("*").over(so_far) == F.col("service_year"), F.exp(-F.sum("yearly_rate").over(so_far))))


def attendance_before_notice(daily: DataFrame, register: DataFrame, key: str = "EmployeeID") -> DataFrame:
    """Hours and absence of later leavers per week before their notice, beside those who stay.

    ``daily`` holds ``hours`` per employee and ``work_date``. Week 1 is the seven days right before
    ``notice_on``. Stayers are averaged per date, and each date counts once per leaver-day.
    """
    days = daily.join(register.select(key, "notice_on", "left_on"), key).where(
        "work_date < notice_on or (notice_on is null and left_on is null)")
    week = F.expr("cast((datediff(notice_on, work_date) - 1) div 7 + 1 as int)")
    # At most a row per date, notice date and leaver of it: stayers are summed to one row per date.
    sums = materialize(days.groupBy("work_date", week.alias("weeks_before"), F.when(
        F.col("notice_on").isNotNull(), F.col(key)).alias("leaver")).agg(
        F.count("*").alias("days"), F.sum("hours").alias("hours"), F.count_if(F.col("hours") == 0).alias("absent")))
    stayers = sums.where("weeks_before is null").select(
        "work_date", (F.col("hours") / F.col("days")).alias("_hours"), (F.col("absent") / F.col("days")).alias("_absent"))
    leavers = sums.where("weeks_before is not null").join(stayers, "work_date", "left")
    return leavers.groupBy("weeks_before").agg(
        F.count_distinct("leaver").alias("leavers"), F.sum("days").alias("leaver_days"),
        (F.sum("hours") / F.sum("days")).alias("leaver_hours"),
        (F.sum("absent") / F.sum("days")).alias("leaver_absence"),
        F.avg("_hours").alias("stayer_hours"), F.avg("_absent").alias("stayer_absence"))
