"""Attendance from the wide daily clock tables.

The clock-in and clock-out exports hold one row per employee and one text column per weekday.
The operators here:

- pair the two tables by employee key with one shuffle join of the wide rows, then unpivot the
  date columns of both sides together with ``inline`` (no shuffle of the 250x longer form);
- parse values once, strictly: only 'YYYY-MM-DD HH:MM:SS' naming a real time is valid;
- find company holidays as the dates with no valid time in either table (an aggregate whose
  result is bounded by the number of date columns, so it is broadcast back safely);
- roll daily hours up into weekly hours, days off and an overtime flag per employee.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attritionlab.functions.columns import (col, date_of_header, parse_clock_time, seconds_between,
                                            threshold_flag)
from attritionlab.session import materialize

KEY = "EmployeeID"


def date_columns(df: DataFrame, key: str = KEY) -> list[tuple[str, dt.date]]:
    """(column name, date) for every date-named column of a wide clock table."""
    out = []
    for name in df.columns:
        if name == key:
            continue
        d = date_of_header(name)
        if d is not None:
            out.append((name, d))
    return out


def _dates_frame(spark, dates) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(dates))], "work_date date")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _date_array_sql(dates) -> str:
    return "array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in dates) + ")"


def unpivot_clock_table(df: DataFrame, key: str = KEY, value_name: str = "raw_value") -> DataFrame:
    """Long form of one wide clock table: (key, work_date, raw text), nulls kept.

    The unpivot is one ``inline(arrays_zip(dates, values))`` generator written as a single SQL
    expression, which plans in one call however many date columns the table has.
    """
    pairs = date_columns(df, key)
    values = "array(" + ", ".join(_quote(c) for c, _ in pairs) + ")"
    cells = F.expr(f"inline(arrays_zip({_date_array_sql(d for _, d in pairs)}, {values}))")
    return df.select(col(key).alias(key), cells.alias("work_date", value_name))


def valid_dates(df: DataFrame, key: str = KEY) -> DataFrame:
    """Dates of one clock table holding at least one valid time (partial-aggregated)."""
    long = unpivot_clock_table(df, key)
    return (long.filter(parse_clock_time(F.col("raw_value")).isNotNull())
            .groupBy("work_date").agg(F.count(F.lit(1)).alias("valid_values")))


def holiday_dates(in_df: DataFrame, out_df: DataFrame, key: str = KEY) -> DataFrame:
    """Dates whose values are null or invalid in every row of both tables.

    Each table is aggregated on its own (no join), giving at most one row per date column.
    """
    spark = in_df.sparkSession
    all_dates = [d for _, d in date_columns(in_df, key)] + [d for _, d in date_columns(out_df, key)]
    present = valid_dates(in_df, key).select("work_date").unionByName(
        valid_dates(out_df, key).select("work_date"))
    return (_dates_frame(spark, all_dates)
            .join(present, "work_date", "left_anti")
            .select(F.col("work_date").alias("holiday")))


def paired_clock_days(in_df: DataFrame, out_df: DataFrame, key: str = KEY,
                      how: str = "inner", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, work_date, in_raw, out_raw) for every date column of either table.

    The wide tables are joined on the key (``how`` is ``inner`` for employees in both tables,
    ``full`` for either), then both sides are unpivoted together. A date missing from one
    table gives null on that side. ``keep`` names other columns of the tables to carry along.
    """
    in_cols = dict((d, c) for c, d in date_columns(in_df, key))
    out_cols = dict((d, c) for c, d in date_columns(out_df, key))
    dates = sorted(set(in_cols) | set(out_cols))
    in_alias = {d: f"in_{i}" for i, d in enumerate(dates) if d in in_cols}
    out_alias = {d: f"out_{i}" for i, d in enumerate(dates) if d in out_cols}
    left = in_df.selectExpr(_quote(key), *[c for c in keep if c in in_df.columns],
                            *[f"{_quote(in_cols[d])} AS {a}"
                                           for d, a in in_alias.items()])
    right = out_df.selectExpr(_quote(key), *[c for c in keep if c in out_df.columns],
                              *[f"{_quote(out_cols[d])} AS {a}"
                                             for d, a in out_alias.items()])
    joined = left.join(right, key, how)
    in_values = "array(" + ", ".join(
        in_alias.get(d, "CAST(NULL AS STRING)") for d in dates) + ")"
    out_values = "array(" + ", ".join(
        out_alias.get(d, "CAST(NULL AS STRING)") for d in dates) + ")"
    cells = F.expr(f"inline(arrays_zip({_date_array_sql(dates)}, {in_values}, {out_values}))")
    return joined.select(key, *keep, cells.alias("work_date", "in_raw", "out_raw"))


def clock_days(in_df: DataFrame, out_df: DataFrame, key: str = KEY, how: str = "inner",
               holidays: DataFrame | None = None) -> DataFrame:
    """Parsed non-holiday days: (key, work_date, clock_in, clock_out).

    Holidays are removed with a broadcast anti-join; the holiday table has at most one row per
    date column, so its size is bounded by the schema, not the data.
    """
    if holidays is None:
        holidays = holiday_dates(in_df, out_df, key)
    days = paired_clock_days(in_df, out_df, key, how)
    days = days.join(F.broadcast(holidays.select(F.col("holiday").alias("work_date"))),
                     "work_date", "left_anti")
    return days.select(
        key, "work_date",
        parse_clock_time(F.col("in_raw")).alias("clock_in"),
        parse_clock_time(F.col("out_raw")).alias("clock_out"))


def badge_unpivot(in_df: DataFrame, out_df: DataFrame, key: str = KEY) -> DataFrame:
    """One parsed row per employee in either table and non-holiday date."""
    return clock_days(in_df, out_df, key, how="full")


def daily_seconds(days: DataFrame) -> DataFrame:
    """Adds ``seconds`` worked: clock-out minus clock-in, 0 when either side is missing."""
    worked = F.coalesce(seconds_between(F.col("clock_in"), F.col("clock_out")), F.lit(0))
    return days.withColumn("seconds", worked.cast("bigint"))


def daily_hours(in_df: DataFrame, out_df: DataFrame, key: str = KEY) -> DataFrame:
    """Hours per employee in both tables and non-holiday date; negatives are kept."""
    days = daily_seconds(clock_days(in_df, out_df, key, how="inner"))
    return days.select(key, "work_date", (F.col("seconds") / F.lit(3600.0)).alias("hours"))


def employee_totals(in_df: DataFrame, out_df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per employee in either clock table, from one scan of each: ``seconds`` worked, ``idle``
    (dates with exactly zero seconds), ``in_both`` tables, and the dates with a valid time as bits.

    Word ``w0``, ``w1``, ... each hold 64 calendar days from the first date column on.
    """
    dates = [d for _, d in date_columns(in_df, key)] + [d for _, d in date_columns(out_df, key)]
    first = min(dates)
    days = paired_clock_days(in_df.withColumn("_in", F.lit(True)), out_df.withColumn("_out", F.lit(True)),
                             key, "full", keep=("_in", "_out"))
    days = daily_seconds(days.select(
        key, F.expr("_in and _out").alias("in_both"), F.datediff("work_date", F.lit(first)).alias("day"),
        parse_clock_time(F.col("in_raw")).alias("clock_in"), parse_clock_time(F.col("out_raw")).alias("clock_out")))
    bit = "if(clock_in is not null or clock_out is not null, shiftleft(1L, day % 64), 0L)"
    words = [F.expr(f"bit_or(if(day div 64 = {w}, {bit}, 0L))").alias(f"w{w}")
             for w in range((max(dates) - first).days // 64 + 1)]
    return days.groupBy(key).agg(
        F.sum("seconds").alias("seconds"), F.count_if(F.col("seconds") == 0).alias("idle"),
        F.bool_or("in_both").alias("in_both"), *words)


def attendance_metrics(in_df: DataFrame, out_df: DataFrame, key: str = KEY, weeks: float = 52,
                       standard_hours: float = 40, holidays: Collection[dt.date] | None = None) -> DataFrame:
    """Average weekly hours, days off and overtime per employee in both clock tables.

    Holidays are found in the tables, unless ``holidays`` names them. In that case a result depends on
    its own employee only.
    """
    if holidays is None:
        return metrics_and_holidays(in_df, out_df, key, weeks, standard_hours)[0]
    in_df, out_df = (df.drop(*[c for c, d in date_columns(df, key) if d in holidays]) for df in (in_df, out_df))
    return _metrics(employee_totals(in_df, out_df, key), 0, key, weeks, standard_hours)


def metrics_and_holidays(in_df: DataFrame, out_df: DataFrame, key: str = KEY, weeks: float = 52,
                         standard_hours: float = 40) -> tuple[DataFrame, list[dt.date]]:
    """The attendance metrics and the dates on which nobody has a valid time.

    Nobody works on a holiday, so an employee's days off are the idle dates less the holidays. These come
    from the date bits of all employees, so each clock table is scanned once.
    """
    dates = sorted({d for df in (in_df, out_df) for _, d in date_columns(df, key)})
    totals = materialize(employee_totals(in_df, out_df, key))
    words = totals.agg(*[F.bit_or(c) for c in totals.columns if c.startswith("w")]).first()
    days = [(d, (d - dates[0]).days) for d in dates]
    holidays = [d for d, day in days if not (words[day // 64] or 0) >> day % 64 & 1]
    return _metrics(totals, len(holidays), key, weeks, standard_hours), holidays


def _metrics(totals: DataFrame, holidays: int, key: str, weeks: float, standard_hours: float) -> DataFrame:
    avg = F.col("seconds") / F.lit(3600.0) / F.lit(float(weeks))
    return totals.filter("in_both").select(
        key, avg.alias("avg_workhours_per_week"), (F.col("idle") - holidays).cast("bigint").alias("Num_of_days_off"),
        threshold_flag(avg / F.lit(float(standard_hours)), 1).alias("overtime"))


def hours_by_month(in_df: DataFrame, out_df: DataFrame, key: str = KEY) -> DataFrame:
    """Hours, days present and days off per employee and calendar month."""
    days = daily_seconds(clock_days(in_df, out_df, key, how="inner"))
    both = F.col("clock_in").isNotNull() & F.col("clock_out").isNotNull()
    agg = days.groupBy(key, F.month("work_date").alias("month")).agg(
        F.sum("seconds").alias("_seconds"),
        F.count_if(both).alias("days_present"),
        F.count_if(F.col("seconds") == 0).alias("days_off"))
    return agg.select(key, F.col("month").cast("int"),
                      (F.col("_seconds") / F.lit(3600.0)).alias("hours"),
                      F.col("days_present").cast("bigint"), F.col("days_off").cast("bigint"))


def overwork_streaks(in_df: DataFrame, out_df: DataFrame, key: str = KEY,
                     standard_hours: float = 40) -> DataFrame:
    """Longest runs of consecutive weeks (Monday to Sunday) above ``standard_hours``: the Monday of
    the first week, the number of weeks and their hours.

    Days are summed to weeks first, so the window sees one row per employee and overworked week.
    Within a run, the week minus its place in the employee's order is the same date.
    """
    days = daily_seconds(clock_days(in_df, out_df, key, how="inner"))
    monday = F.date_sub("work_date", F.weekday("work_date"))
    weeks = days.groupBy(key, monday.alias("week")).agg(F.sum("seconds").alias("seconds")).filter(
        F.col("seconds") > F.lit(standard_hours * 3600.0))
    place = F.row_number().over(Window.partitionBy(key).orderBy("week"))
    return weeks.withColumn("_run", F.date_sub("week", place * 7)).groupBy(key, "_run").agg(
        F.min("week").alias("first_week"), F.count(F.lit(1)).cast("int").alias("weeks"),
        (F.sum("seconds") / F.lit(3600.0)).alias("hours")).drop("_run")


def junk_clock_values(in_df: DataFrame, out_df: DataFrame, key: str = KEY) -> DataFrame:
    """Values present but not valid times, with the side they came from, unshortened."""
    def side(df: DataFrame, name: str) -> DataFrame:
        long = unpivot_clock_table(df, key)
        bad = F.col("raw_value").isNotNull() & parse_clock_time(F.col("raw_value")).isNull()
        return long.filter(bad).select(F.lit(name).alias("side"), key, "work_date", "raw_value")
    return side(in_df, "in").unionByName(side(out_df, "out"))
