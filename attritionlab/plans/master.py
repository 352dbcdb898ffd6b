"""The employee master table: one clean row per employee from the HR export, both surveys and
the wide clock tables.

Steps: read the five sources with declared schemas; check keys (nulls and repeats per source,
differences between sources both ways); collapse exact repeats of survey rows; roll the
clock tables up to attendance metrics; join everything on EmployeeID (inner: employees in all
five sources); fill missing ratings with the column mode and missing counts of companies and
working years with the exact median, both fitted on the joined rows; add the age band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attritionlab.functions.columns import age_group, col
from attritionlab.operators.attendance import attendance_metrics
from attritionlab.operators.clean import fill_values, fit_median, fit_mode
from attritionlab.operators.quality import key_difference, key_uniqueness
from attritionlab.session import materialize
from attritionlab.sources.tables import EMPLOYEES_SCHEMA, read_hr_sources

KEY = "EmployeeID"
RATING_COLUMNS = ("EnvironmentSatisfaction", "JobSatisfaction", "WorkLifeBalance")
MEDIAN_COLUMNS = ("NumCompaniesWorked", "TotalWorkingYears")
MANAGER_COLUMNS = ("JobInvolvement", "PerformanceRating")
ATTENDANCE_COLUMNS = ("avg_workhours_per_week", "Num_of_days_off", "overtime")
MASTER_COLUMNS = (tuple(f.name for f in EMPLOYEES_SCHEMA.fields) + RATING_COLUMNS
                  + MANAGER_COLUMNS + ATTENDANCE_COLUMNS + ("AgeGroup",))


def write_key_checks(sources: dict[str, DataFrame], path: str) -> tuple[str, str]:
    """Write the key checks of the sources beside the master table at ``path``: null and repeated
    keys per source, and keys that one source has and another lacks, both ways. Returns the two
    folders."""
    checks, differences = f"{path}-key-checks", f"{path}-key-differences"
    key_uniqueness(sources).write.parquet(checks)
    key_difference(sources).write.parquet(differences)
    return checks, differences


def joined_sources(sources: dict[str, DataFrame], weeks: float = 52,
                   standard_hours: float = 40, metrics: DataFrame | None = None) -> DataFrame:
    """Employees present in all five sources, with survey repeats collapsed and attendance
    ``metrics`` attached (by default those of the clock tables). The joins are equi-joins on the key; Spark keeps the key partitioning
    from one join to the next, so each further source is shuffled once."""
    survey = sources["employee_survey"].dropDuplicates()
    if metrics is None:
        metrics = attendance_metrics(sources["in_time"], sources["out_time"], KEY, weeks, standard_hours)
    return (sources["employees"]
            .join(survey, KEY)
            .join(sources["manager_survey"].select(KEY, *MANAGER_COLUMNS), KEY)
            .join(metrics, KEY))


def employee_records(sources: dict[str, DataFrame]) -> DataFrame:
    """One uncleaned record per employee in all five sources: HR columns, ratings, and how many
    clock fields are filled in (``clock_ins``, ``clock_outs``). Exact repeats count once.

    The wide clock rows are reduced to a key and a count before they are shuffled."""
    records = sources["employees"].distinct()
    for name, columns in (("employee_survey", RATING_COLUMNS), ("manager_survey", MANAGER_COLUMNS)):
        records = records.join(sources[name].select(KEY, *columns).distinct(), KEY)
    for name, filled in (("in_time", "clock_ins"), ("out_time", "clock_outs")):
        days = F.array(*[col(c) for c in sources[name].columns if c != KEY])
        counts = sources[name].select(KEY, F.size(F.array_compact(days)).cast("long").alias(filled))
        records = records.join(counts.distinct(), KEY)
    return records


def employee_master(sources: dict[str, DataFrame], weeks: float = 52,
                    standard_hours: float = 40) -> DataFrame:
    """The 33-column master table (see module docstring). No output column is null."""
    joined = materialize(joined_sources(sources, weeks, standard_hours))
    return completed(joined, joined)


def completed(joined: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Fill the nulls of ``joined`` with modes and medians of the rows ``learn_from`` and add the
    age band."""
    return filled_master(joined, fit_fills(learn_from))


def fit_fills(joined: DataFrame) -> dict[str, object]:
    """What nulls are replaced by: modes of the ratings, medians of the counts."""
    return {**fit_mode(joined, RATING_COLUMNS, KEY), **fit_median(joined, MEDIAN_COLUMNS)}


def filled_master(joined: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Master rows from joined ones: nulls replaced by ``fills``, the age band added."""
    filled = fill_values(joined, fills, as_double=MEDIAN_COLUMNS)
    return filled.withColumn("AgeGroup", age_group(col("Age"))).select(
        *[col(c) for c in MASTER_COLUMNS])


def write_master(master: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the master table clustered by EmployeeID: hash-partitioned on the key and sorted
    within files, so later key lookups and joins read few row groups."""
    n = partitions or master.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (master.repartition(int(n), KEY).sortWithinPartitions(KEY)
     .write.mode("overwrite").parquet(path))


def master_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_master(read_hr_sources(spark, data_dir))


