"""Jobs: each reads the tables of a folder (``<data_dir>/<table>.parquet``) and returns the
DataFrame answering one question. These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attritionlab.functions.columns import TENURE_BANDS, age_group, band, col, encode_label, income_band, micros_between
from attritionlab.operators import attendance as att
from attritionlab.operators import clean, explore, features, profile, quality, swipes, tenure
from attritionlab.operators import logistic as lg
from attritionlab.operators import selection as sel
from attritionlab.plans import master as ms
from attritionlab.plans import model as md
from attritionlab.plans import scoring
from attritionlab.session import materialize, scratch_path
from attritionlab.sources.tables import HR_SOURCES, read_hr_sources, read_table

KEY = "EmployeeID"

# Numeric HR columns inspected for tails and outliers.
TAIL_COLUMNS = (
    "Age", "DistanceFromHome", "MonthlyIncome", "NumCompaniesWorked", "PercentSalaryHike",
    "TotalWorkingYears", "TrainingTimesLastYear", "YearsAtCompany", "YearsSinceLastPromotion",
    "YearsWithCurrManager")

# Skewed columns whose outliers are replaced by the median of the other values.
OUTLIER_COLUMNS = ("MonthlyIncome", "YearsSinceLastPromotion", "YearsAtCompany",
                   "TotalWorkingYears", "YearsWithCurrManager")

# Variables of the outcome crosstabs.
CROSSTAB_VARIABLES = (
    "BusinessTravel", "Department", "Education", "EducationField", "Gender", "JobLevel",
    "JobRole", "MaritalStatus", "StockOptionLevel", "NumCompaniesWorked",
    "YearsWithCurrManager", "DistanceFromHome", "TotalWorkingYears", "YearsSinceLastPromotion",
    "YearsAtCompany", "TrainingTimesLastYear")

# Variables of the box statistics.
BOX_VARIABLES = (
    "Age", "DistanceFromHome", "MonthlyIncome", "PercentSalaryHike", "TotalWorkingYears",
    "TrainingTimesLastYear", "YearsAtCompany", "YearsSinceLastPromotion", "YearsWithCurrManager")

# Histogram bin counts per variable.
HISTOGRAM_BINS = {
    "DistanceFromHome": 15, "Age": 25, "PercentSalaryHike": 15, "TotalWorkingYears": 40,
    "YearsSinceLastPromotion": 40, "YearsAtCompany": 10, "TrainingTimesLastYear": 10,
    "MonthlyIncome": 40}

# Tenure column pairs whose correlation decides which collinear term to drop.
TENURE_PAIRS = (
    ("TotalWorkingYears", "YearsAtCompany"), ("YearsAtCompany", "YearsWithCurrManager"),
    ("YearsAtCompany", "YearsSinceLastPromotion"), ("Age", "TotalWorkingYears"),
    ("JobLevel", "MonthlyIncome"))

SURVEY_RATINGS = ("EnvironmentSatisfaction", "JobSatisfaction", "WorkLifeBalance")


def _clock(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "in_time"), read_table(spark, data_dir, "out_time")


def _employees(spark, data_dir):
    return read_table(spark, data_dir, "employees")


def integer_columns(df: DataFrame, exclude=(KEY,)) -> list[str]:
    return [n for n, t in df.dtypes if t in ("int", "bigint", "smallint", "tinyint") and n not in exclude]


# --- attendance from the wide clock tables -------------------------------------------------

def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.holiday_dates(*_clock(spark, data_dir))


def badge_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.badge_unpivot(*_clock(spark, data_dir))


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.daily_hours(*_clock(spark, data_dir))


def junk_badge_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.junk_clock_values(*_clock(spark, data_dir))


def attendance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_metrics(*_clock(spark, data_dir))


def hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.hours_by_month(*_clock(spark, data_dir))


def overwork_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of weeks above the standard 40 hours per employee, to find who is overworked for
    long before they leave."""
    return att.overwork_streaks(*_clock(spark, data_dir))


def approx_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_percentiles(daily_hours(spark, data_dir), "hours", range(0, 101, 5))


def attrition_by_overtime_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate by overtime flag and age band, for employees in the HR export and both
    clock tables."""
    metrics = attendance_metrics(spark, data_dir).select(KEY, "overtime")
    emp = _employees(spark, data_dir).select(KEY, "Age", "Attrition")
    joined = emp.join(metrics, KEY)
    out = joined.groupBy("overtime", age_group(col("Age")).alias("AgeGroup")).agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(F.col("Attrition") == "Yes").cast("bigint").alias("leavers"))
    return out.withColumn("attrition_rate", F.col("leavers") / F.col("employees"))


# --- HR export: bands, cleaning, profiles --------------------------------------------------

def band_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employees(spark, data_dir)
    return emp.select(KEY, age_group(col("Age")).alias("AgeGroup"),
                      income_band(col("MonthlyIncome")).alias("IncomeBand"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = read_table(spark, data_dir, "employee_survey").dropDuplicates()
    return clean.impute_mode(survey, SURVEY_RATINGS, KEY)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employees(spark, data_dir).select(KEY, "NumCompaniesWorked", "TotalWorkingYears")
    return clean.impute_median(emp, ["NumCompaniesWorked", "TotalWorkingYears"])


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employees(spark, data_dir).select(KEY, *OUTLIER_COLUMNS)
    return clean.replace_outliers(emp, OUTLIER_COLUMNS)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employees(spark, data_dir)
    return profile.summary_stats(emp, integer_columns(emp))


def percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.percentile_profile(_employees(spark, data_dir), TAIL_COLUMNS)


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outlier_profile(_employees(spark, data_dir), TAIL_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(_employees(spark, data_dir))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.level_counts(_employees(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constant_columns(_employees(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_uniqueness(read_hr_sources(spark, data_dir))


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_difference(read_hr_sources(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {n: read_table(spark, data_dir, n)
              for n in ("employees", "employee_survey", "manager_survey")}
    return quality.null_profile(tables)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    names = HR_SOURCES + ("badge_swipes", "badge_readers")
    return quality.table_profile({n: read_table(spark, data_dir, n) for n in names})


def attrition_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate and mean survey satisfaction per department and job role."""
    emp = _employees(spark, data_dir).select(KEY, "Department", "JobRole", "Attrition")
    survey = read_table(spark, data_dir, "employee_survey").dropDuplicates().select(
        KEY, "EnvironmentSatisfaction", "JobSatisfaction")
    joined = emp.join(survey, KEY, "left")
    out = joined.groupBy("Department", "JobRole").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(F.col("Attrition") == "Yes").cast("bigint").alias("leavers"),
        F.avg("EnvironmentSatisfaction").alias("avg_environment_satisfaction"),
        F.avg("JobSatisfaction").alias("avg_job_satisfaction"))
    return out.select("Department", "JobRole", "employees", "leavers",
                      (F.col("leavers") / F.col("employees")).alias("attrition_rate"),
                      "avg_environment_satisfaction", "avg_job_satisfaction")


# --- exploration ---------------------------------------------------------------------------

def outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outcome_crosstab(_employees(spark, data_dir), CROSSTAB_VARIABLES)


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.grouped_box_stats(_employees(spark, data_dir), BOX_VARIABLES)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.histogram(_employees(spark, data_dir), HISTOGRAM_BINS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employees(spark, data_dir)
    return explore.correlation_matrix(emp, integer_columns(emp))


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pair_correlation(_employees(spark, data_dir), TENURE_PAIRS)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables behind the exploratory charts over the master table, in one long table:
    (chart, variable, level, outcome, stat, value)."""
    master = ms.master_from_folder(spark, data_dir).withColumn(
        "IncomeBand", income_band(col("MonthlyIncome")))
    cross_vars = [v for v in features.MODEL_CATEGORICAL if v != "overtime"] + [
        "NumCompaniesWorked", "YearsWithCurrManager", "DistanceFromHome", "TotalWorkingYears",
        "YearsSinceLastPromotion", "YearsAtCompany", "TrainingTimesLastYear", "IncomeBand"]
    cross = explore.outcome_crosstab(master, cross_vars).select(
        F.lit("crosstab").alias("chart"), "variable", "level",
        F.col("Attrition").alias("outcome"),
        F.inline(F.array(
            F.struct(F.lit("employees").alias("stat"), F.col("employees").cast("double").alias("value")),
            F.struct(F.lit("share").alias("stat"), F.col("share").alias("value")))))
    bins = dict(HISTOGRAM_BINS)
    bins["avg_workhours_per_week"] = 40
    hist = explore.histogram(master, bins).select(
        F.lit("histogram").alias("chart"), "variable", F.col("bin").cast("string").alias("level"),
        F.lit(None).cast("string").alias("outcome"),
        F.inline(F.array(
            F.struct(F.lit("lower").alias("stat"), F.col("lower").alias("value")),
            F.struct(F.lit("upper").alias("stat"), F.col("upper").alias("value")),
            F.struct(F.lit("count").alias("stat"), F.col("count").cast("double").alias("value")))))
    box_vars = list(BOX_VARIABLES) + ["avg_workhours_per_week", "Num_of_days_off"]
    stats = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    box = explore.grouped_box_stats(master, box_vars).select(
        F.lit("box").alias("chart"), "variable", F.lit(None).cast("string").alias("level"),
        F.col("Attrition").alias("outcome"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                           for s in stats])))
    return cross.unionByName(hist).unionByName(box)


def _leavers() -> list:
    left = encode_label(col("Attrition"))
    return [F.count("*").alias("employees"), F.sum(left).cast("bigint").alias("leavers"),
            F.avg(left).alias("attrition_rate")]


def attrition_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate per income band and job level."""
    return _employees(spark, data_dir).groupBy(
        income_band(col("MonthlyIncome")).alias("IncomeBand"), "JobLevel").agg(*_leavers())


def attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate per band of the career-length columns, nulls taking the median."""
    emp = _employees(spark, data_dir)
    filled = clean.fill_values(emp, clean.fit_median(emp, ms.MEDIAN_COLUMNS), as_double=ms.MEDIAN_COLUMNS)
    bands = F.inline(F.array(*[F.struct(F.lit(name).alias("variable"), band(col(name), *cuts).alias("band"))
                               for name, cuts in TENURE_BANDS.items()]))
    return filled.select("Attrition", bands).groupBy("variable", "band").agg(*_leavers())


# --- badge log -----------------------------------------------------------------------------

def _log(spark, data_dir):
    return read_table(spark, data_dir, "badge_swipes"), read_table(spark, data_dir, "badge_readers")


def badge_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw log: distinct swipes are written once under ``out_dir`` (default: a new
    folder in the checkpoint folder), partitioned by status (clean or the quarantine reason)
    and work_date, and the clean swipes are read back."""
    log, readers = _log(spark, data_dir)
    rows = log.count()
    tagged = swipes.tag_badge_log(log, readers, rows)
    out_dir = out_dir or scratch_path(spark, "badge-ingest")
    _, written = swipes.write_ingested(tagged, out_dir, expected_rows=rows)
    return (spark.read.schema(tagged.schema).parquet(written).filter(F.col("status") == swipes.CLEAN)
            .select(*swipes.LOG_COLUMNS, "work_date"))


def daily_first_last_swipe(spark: SparkSession, data_dir: str) -> DataFrame:
    log, _ = _log(spark, data_dir)
    return swipes.daily_first_last_swipe(log, expected_rows=log.count())


def attendance_metrics_from_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return swipes.attendance_metrics_from_swipes(_log(spark, data_dir)[0])


def reader_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    log, readers = _log(spark, data_dir)
    return swipes.reader_traffic(log, readers, expected_rows=log.count())


def late_swipe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    log, _ = _log(spark, data_dir)
    return swipes.late_swipe_report(log, expected_rows=log.count())


def reader_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes per reader and hour of day with the site's peak hour, to size turnstiles."""
    log, readers = _log(spark, data_dir)
    return swipes.reader_hourly_load(log, readers, expected_rows=log.count())


def attendance_anomalies(spark: SparkSession, data_dir: str, longest_hours: float = 12) -> DataFrame:
    """Employee-days that end before they start or last more than ``longest_hours``, from the
    wide export and from the badge log, for payroll follow-up."""
    export = badge_unpivot(spark, data_dir).select(
        F.lit("export").alias("source"), KEY, "work_date", "clock_in", "clock_out")
    log = swipes.daily_bounds(_log(spark, data_dir)[0]).select(
        F.lit("log").alias("source"), KEY, "work_date", F.col("first_in").alias("clock_in"),
        F.col("last_out").alias("clock_out"))
    micros = micros_between(F.col("clock_in"), F.col("clock_out"))
    issue = (F.when(micros < 0, "out_before_in")
             .when(micros > F.lit(int(longest_hours * 3_600_000_000)), "too_long"))
    return export.unionByName(log).select(
        "source", KEY, "work_date", issue.alias("issue"), "clock_in", "clock_out",
        (micros / F.lit(3_600_000_000.0)).alias("hours")).filter("issue is not null")


def swipes_at_retired_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return swipes.swipes_at_retired_readers(*_log(spark, data_dir))


def approx_site_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return swipes.approx_site_headcount(*_log(spark, data_dir))


def site_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of employees inside each site at once per day, for evacuation plans."""
    return swipes.site_peak_occupancy(*_log(spark, data_dir))


def site_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    log, readers = _log(spark, data_dir)
    return swipes.site_daily_headcount(log, readers, expected_rows=log.count())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(_log(spark, data_dir)[0])


def employee_attendance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days where the wide clock export and the raw badge log disagree (times
    truncated to whole seconds; null differs from a value)."""
    in_df, out_df = _clock(spark, data_dir)
    holidays = att.holiday_dates(in_df, out_df, KEY)
    export = att.clock_days(in_df, out_df, KEY, how="left", holidays=holidays)
    # Log days of employees in in_time on non-holiday dates; a log day with no export row
    # (a date the export lacks) is kept by the full join and reported.
    log = (swipes.daily_bounds(_log(spark, data_dir)[0])
           .join(in_df.select(KEY), KEY, "left_semi")
           .join(F.broadcast(holidays.select(F.col("holiday").alias("work_date"))),
                 "work_date", "left_anti"))
    j = export.join(log, [KEY, "work_date"], "full")

    def sec(name: str):
        part = F.col(name)
        return F.make_timestamp_ntz(F.year(part), F.month(part), F.day(part), F.hour(part),
                                    F.minute(part), F.second(part))

    out = j.select(KEY, "work_date", sec("clock_in").alias("export_in"), sec("first_in").alias("log_in"),
                   sec("clock_out").alias("export_out"), sec("last_out").alias("log_out"))
    differs = ~F.col("export_in").eqNullSafe(F.col("log_in")) | ~F.col("export_out").eqNullSafe(
        F.col("log_out"))
    return out.filter(differs)


# --- master, features and models -----------------------------------------------------------

def employee_master(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the master table and write it clustered by EmployeeID (default: a new folder in
    the checkpoint folder), with the key checks of the sources beside it; returns the written
    table."""
    sources = read_hr_sources(spark, data_dir)
    master = ms.employee_master(sources)
    out_path = out_path or scratch_path(spark, "employee-master")
    ms.write_master(master, out_path)
    ms.write_key_checks(sources, out_path)
    return spark.read.parquet(out_path)


def _master(spark, data_dir):
    return ms.master_from_folder(spark, data_dir)


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    return features.factor_levels_frame(spark, features.fit_factor_levels(master))


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    return features.dummy_encode(master, features.fit_factor_levels(master))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    spec = features.fit_design(master)
    return features.standardize(features.treated(master, spec), spec.moments)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    spec = features.fit_design(master)
    return features.design_long(features.design_wide(master, spec, unseen="zero"), spec)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.train_test_split(_employees(spark, data_dir).select(KEY), KEY, 0.7, 100)


def _final(spark, data_dir):
    design = md.build_design(_master(spark, data_dir))
    return design, md.fit_final_model(design)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit_ = _final(spark, data_dir)
    return lg.coefficient_table(spark, fit_, md.FINAL_MODEL_TERMS)


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit_ = _final(spark, data_dir)
    return lg.fit_statistics_table(spark, fit_)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit_ = _final(spark, data_dir)
    return lg.vif_table(spark, fit_, md.FINAL_MODEL_TERMS)


def outcome_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit_ = _final(spark, data_dir)
    return lg.drivers_table(spark, fit_)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    design, fit_ = _final(spark, data_dir)
    return lg.predict_probability(fit_, design.table, KEY, md.DEFAULT_CUTOFF)


def _stepwise(spark, data_dir):
    design = md.build_design(_master(spark, data_dir))
    return design, sel.stepwise_aic(design.table, md.usable_features(design))


def stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    _, (_, _, trace) = _stepwise(spark, data_dir)
    return spark.createDataFrame(trace, "step int, action string, feature string, aic double")


def _collinear(spark, data_dir):
    design, (step_fit, step_set, _) = _stepwise(spark, data_dir)
    return design, sel.prune_collinear(design.table, step_set, initial=step_fit)


def prune_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    _, (_, _, trace) = _collinear(spark, data_dir)
    return spark.createDataFrame(trace, "step int, dropped string, max_vif double")


def prune_insignificant(spark: SparkSession, data_dir: str) -> DataFrame:
    design, (vif_fit, vif_set, _) = _collinear(spark, data_dir)
    _, _, trace = sel.prune_insignificant(design.table, vif_set, initial=vif_fit)
    return spark.createDataFrame(trace, "step int, dropped string, p_value double")


# Features that the published analysis dropped by hand from its stepwise model, in its order.
HAND_DROPPED = (
    "EducationField_Life Sciences", "BusinessTravel_Travel_Rarely", "Department_Sales", "WorkLifeBalance_2",
    "overtime_1", "MaritalStatus_Married", "Num_of_days_off", "EducationField_Medical", "EducationField_Other",
    "JobRole_Sales Executive", "WorkLifeBalance_4", "StockOptionLevel_3", "JobRole_Research Director",
    "EducationField_Marketing", "Department_Research & Development", "StockOptionLevel_1", "Education_5",
    "EducationField_Technical Degree", "JobLevel_5", "JobRole_Manager", "JobInvolvement_3", "AgeGroup_41_50",
    "JobSatisfaction_2", "JobSatisfaction_3", "TrainingTimesLastYear", "WorkLifeBalance_3")


def prune_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each drop of an analyst's list costs the attrition model."""
    design = md.build_design(_master(spark, data_dir))
    start = md.present_terms(design, md.FINAL_MODEL_TERMS + HAND_DROPPED)
    return spark.createDataFrame(sel.prune_in_order(design.table, start, HAND_DROPPED),
                                 "step int, dropped string, p_value double, vif double, aic double")


# Features of a smaller published model that explains attrition by overtime instead of working hours.
OVERTIME_MODEL_TERMS = (
    "NumCompaniesWorked", "TotalWorkingYears", "AgeGroup_Under_30", "EnvironmentSatisfaction_2",
    "EnvironmentSatisfaction_3", "EnvironmentSatisfaction_4", "JobSatisfaction_4", "WorkLifeBalance_3",
    "BusinessTravel_Travel_Frequently", "BusinessTravel_Travel_Rarely", "Department_Research & Development",
    "Department_Sales", "MaritalStatus_Single", "overtime_1")


def rival_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three published attrition models, compared on employees they were not fitted on."""
    return md.compare_models(_master(spark, data_dir), {
        "pruned": md.FINAL_MODEL_TERMS, "stepwise": md.FINAL_MODEL_TERMS + HAND_DROPPED,
        "overtime": OVERTIME_MODEL_TERMS})


def model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that stepwise selection keeps, and holdout KS, over ten seeds of the 70% split. The searches
    start from the published analysis's own stepwise model."""
    return md.model_stability(_master(spark, data_dir), terms=md.FINAL_MODEL_TERMS + HAND_DROPPED)


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the attrition model flags or misjudges some groups of employees more than others."""
    return scoring.fairness_audit(*scoring.fit_model(read_hr_sources(spark, data_dir)))


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, hires, leavers and turnover rate per department and month."""
    return tenure.monthly_turnover(read_table(spark, data_dir, "employment_register"))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of newly hired people still there after each year of service, per department."""
    return tenure.retention_curve(read_table(spark, data_dir, "employment_register"))


def attendance_before_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hours and absence of later leavers develop in the weeks before they give notice."""
    return tenure.attendance_before_notice(
        daily_hours(spark, data_dir), read_table(spark, data_dir, "employment_register"))


def retention_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who are still there, ranked by attrition risk within their department, with what raises
    each one's risk most."""
    return scoring.watchlist(*scoring.fit_model(read_hr_sources(spark, data_dir)))


def _master_learned_from_training(spark, data_dir):
    """The master table with nulls filled from the training rows of the 70% split alone, so the
    held-out rows cannot change what a model learns."""
    joined = materialize(ms.joined_sources(read_hr_sources(spark, data_dir)))
    split = features.train_test_split(joined.select(KEY), KEY, 0.7, 100).filter("is_train")
    return ms.completed(joined, joined.join(split.select(KEY), KEY, "left_semi"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.holdout_evaluation(_master_learned_from_training(spark, data_dir))


def attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.attrition_model(_master_learned_from_training(spark, data_dir))
