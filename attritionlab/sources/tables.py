"""Declared schemas and readers for the HR and badge tables.

Inputs are read with declared schemas, never inferred, so a changed export fails loudly and the
scan plans only the columns a job uses. The wide clock tables have one text column per weekday;
their schema is the key plus one string per date column, whatever dates a file holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attritionlab.functions.columns import col, date_of_header, parse_clock_time

KEY = "EmployeeID"

EMPLOYEES_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Attrition", T.StringType()),
    T.StructField("BusinessTravel", T.StringType()),
    T.StructField("Department", T.StringType()),
    T.StructField("DistanceFromHome", T.IntegerType()),
    T.StructField("Education", T.IntegerType()),
    T.StructField("EducationField", T.StringType()),
    T.StructField("EmployeeCount", T.IntegerType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("JobLevel", T.IntegerType()),
    T.StructField("JobRole", T.StringType()),
    T.StructField("MaritalStatus", T.StringType()),
    T.StructField("MonthlyIncome", T.IntegerType()),
    T.StructField("NumCompaniesWorked", T.IntegerType()),
    T.StructField("Over18", T.StringType()),
    T.StructField("PercentSalaryHike", T.IntegerType()),
    T.StructField("StandardHours", T.IntegerType()),
    T.StructField("StockOptionLevel", T.IntegerType()),
    T.StructField("TotalWorkingYears", T.IntegerType()),
    T.StructField("TrainingTimesLastYear", T.IntegerType()),
    T.StructField("YearsAtCompany", T.IntegerType()),
    T.StructField("YearsSinceLastPromotion", T.IntegerType()),
    T.StructField("YearsWithCurrManager", T.IntegerType()),
])

EMPLOYEE_SURVEY_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("EnvironmentSatisfaction", T.IntegerType()),
    T.StructField("JobSatisfaction", T.IntegerType()),
    T.StructField("WorkLifeBalance", T.IntegerType()),
])

MANAGER_SURVEY_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("JobInvolvement", T.IntegerType()),
    T.StructField("PerformanceRating", T.IntegerType()),
])

BADGE_SWIPES_SCHEMA = T.StructType([
    T.StructField("swipe_id", T.LongType()),
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("reader_id", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("swipe_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("raw_payload", T.StringType()),
])

BADGE_READERS_SCHEMA = T.StructType([
    T.StructField("reader_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("reader_kind", T.StringType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
])

EMPLOYMENT_REGISTER_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("Department", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("notice_on", T.DateType()),
    T.StructField("left_on", T.DateType()),
])

DECLARED_SCHEMAS = {
    "employees": EMPLOYEES_SCHEMA,
    "employee_survey": EMPLOYEE_SURVEY_SCHEMA,
    "manager_survey": MANAGER_SURVEY_SCHEMA,
    "badge_swipes": BADGE_SWIPES_SCHEMA,
    "badge_readers": BADGE_READERS_SCHEMA,
    "employment_register": EMPLOYMENT_REGISTER_SCHEMA,
}

CLOCK_TABLES = ("in_time", "out_time")
HR_SOURCES = ("employees", "employee_survey", "manager_survey", "in_time", "out_time")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    if name in DECLARED_SCHEMAS:
        return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)
    if name in CLOCK_TABLES:
        return read_clock_table(spark, path)
    return spark.read.parquet(path)


def clock_table_schema(columns: list[str], key: str = KEY) -> T.StructType:
    """Schema of a wide clock table: the key, then one string column per date column."""
    return T.StructType(
        [T.StructField(key, T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns if c != key])


def read_clock_table(spark: SparkSession, path: str, key: str = KEY) -> DataFrame:
    """Read a wide clock table: key as bigint, every other column as text.

    The date columns differ from year to year, so the declared schema is built from the
    file's column names; types are fixed by the declaration.
    """
    names = spark.read.parquet(path).columns
    return spark.read.schema(clock_table_schema(names, key)).parquet(path)


def read_hr_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five HR sources keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in HR_SOURCES}


def _column_name(header: str) -> str:
    """The library's name of an exported column; date headers become 'dYYYY_MM_DD'."""
    day = date_of_header(header)
    return day.strftime("d%Y_%m_%d") if day else header


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   blank_header_name: str | None = None) -> DataFrame:
    """Read a headed CSV export with the columns and types of ``schema``, matched by name.

    ``NA`` and empty fields are null in every column; other text is kept as it stands, with its
    quotes, line breaks and outer white space. A missing column is an error. Without a schema
    every column is text. Spark names a blank header ``_c0``; ``blank_header_name`` renames it
    (exports often leave the key column unnamed).
    """
    df = (spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
          .option("multiLine", True).csv(path))
    if blank_header_name and "_c0" in df.columns:
        df = df.withColumnRenamed("_c0", blank_header_name)
    types = {f.name: f.dataType for f in schema.fields} if schema else dict.fromkeys(
        df.columns, T.StringType())
    missing = [name for name in types if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*[F.nullif(col(name), F.lit("")).cast(kind).alias(name)
                       for name, kind in types.items()])


def import_csv_exports(spark: SparkSession, csv_dir: str, table_dir: str) -> dict[str, DataFrame]:
    """Write the five HR exports ``<csv_dir>/<table>.csv`` as typed tables to ``table_dir`` and
    return them. Every job can then read ``table_dir``. All headers are checked before anything
    is written."""
    exports = {}
    for name in HR_SOURCES:
        df = read_csv_table(spark, table_path(csv_dir, name, "csv"), DECLARED_SCHEMAS.get(name), KEY)
        if name in CLOCK_TABLES:
            if KEY not in df.columns or len(df.columns) < 2:
                raise ValueError(f"{name}.csv needs a key column and date columns")
            df = df.select(*[col(c).cast("long" if c == KEY else "string").alias(_column_name(c))
                             for c in df.columns])
        exports[name] = df
    for name, df in exports.items():
        df.write.parquet(table_path(table_dir, name))
    return read_hr_sources(spark, table_dir)


def import_with_rejects(spark: SparkSession, csv_dir: str, table_dir: str) -> DataFrame:
    """Import the five HR exports although some fields do not fit their column's type.

    Writes the tables to ``table_dir``: every record with a valid key, its unfit fields null. The fields
    themselves go to ``<table_dir>/rejected_fields.parquet`` with their text as it stands, also those of
    records without a valid key, and are returned: file, record_key, column_name, raw_value. A clock field
    must be a valid time.
    """
    exports = {}
    for name in HR_SOURCES:
        df = read_csv_table(spark, table_path(csv_dir, name, "csv"), blank_header_name=KEY)
        df = df.select(*[col(c).alias(_column_name(c)) for c in df.columns])
        schema = DECLARED_SCHEMAS.get(name) or clock_table_schema(df.columns)
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing or len(df.columns) < 2:
            raise ValueError(f"{name}.csv lacks the columns {', '.join(missing) or 'of dates'}")
        exports[name] = df, schema
    rejected = []
    for name, (df, schema) in exports.items():
        def fitting(value, kind: T.DataType, clock: bool):
            return F.when(parse_clock_time(value).isNotNull(), value) if clock else value.try_cast(kind)

        clock = {f.name: name in CLOCK_TABLES and f.name != KEY for f in schema.fields}
        cells = F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), col(f.name).alias("raw_value"))
                                   for f in schema.fields]))
        fields = df.select(F.lit(name).alias("file"), col(KEY).alias("record_key"), cells)
        # One test per type, not per column: the clock tables have hundreds of columns.
        fits = F.lit(False)
        for kind, is_clock in dict.fromkeys((f.dataType, clock[f.name]) for f in schema.fields):
            own = [f.name for f in schema.fields if (f.dataType, clock[f.name]) == (kind, is_clock)]
            fits = fits | (F.col("column_name").isin(own) & fitting(F.col("raw_value"), kind, is_clock).isNotNull())
        rejected.append(fields.where(F.col("raw_value").isNotNull() & ~fits))
        (df.where(col(KEY).try_cast("long").isNotNull())
         .select(*[fitting(col(f.name), f.dataType, clock[f.name]).alias(f.name) for f in schema.fields])
         .write.parquet(table_path(table_dir, name)))
    path = table_path(table_dir, "rejected_fields")
    for part in rejected:
        part.write.mode("append").parquet(path)
    return spark.read.parquet(path)
