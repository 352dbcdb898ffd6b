"""Data-quality checks on keyed tables: key uniqueness, key coverage, nulls, shape, distinct
values, constant columns and level frequencies.

Each check is one or two aggregations per table. Results are sized by tables, columns or
levels, never by rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attritionlab.functions.columns import col

KEY = "EmployeeID"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  as_text: bool = True, name_col: str = "column_name",
                  value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` to (keep..., column_name, value) with one ``stack`` generator.

    Values are cast to text when ``as_text`` (integers print in plain decimal), else to double.
    """
    cast = "STRING" if as_text else "DOUBLE"
    parts = ", ".join(f"{sql_string(c)}, CAST({quote(c)} AS {cast})" for c in columns)
    gen = f"stack({len(columns)}, {parts}) AS ({quote(name_col)}, {quote(value_col)})"
    return df.selectExpr(*[quote(k) for k in keep], gen)


def key_uniqueness(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per table: rows, null keys, distinct keys (case-folded text) and repeated keys.

    One shuffle per table: rows are counted per key with map-side partial aggregation, then
    the per-key counts are summarised.
    """
    out = None
    for name, df in tables.items():
        folded = F.lower(col(key).cast("string"))
        per_key = df.groupBy(folded.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        summary = per_key.agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
             .cast("bigint").alias("null_keys"),
            F.count_if(F.col("_k").isNotNull()).cast("bigint").alias("distinct_keys"),
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).cast("bigint")
             .alias("repeated_keys"))
        summary = summary.select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            "null_keys", "distinct_keys", "repeated_keys",
            ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("is_key"))
        out = summary if out is None else out.unionByName(summary)
    return out


def key_difference(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """(from_table, to_table, key) for each distinct key of from_table missing from to_table.

    All tables' keys are unioned with their table name and grouped once by key; each key's
    set of tables (at most one entry per table) yields its missing pairs. One shuffle
    replaces a pair of anti-joins per ordered table pair.
    """
    names = list(tables)
    keyed = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("_t"), col(key).alias(key)).filter(
            F.col(key).isNotNull())
        keyed = part if keyed is None else keyed.unionByName(part)
    sets = keyed.groupBy(key).agg(F.collect_set("_t").alias("_present"))
    all_names = F.array(*[F.lit(n) for n in names])
    return (sets
            .withColumn("from_table", F.explode("_present"))
            .withColumn("to_table", F.explode(F.array_except(all_names, F.col("_present"))))
            .select("from_table", "to_table", key))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls (an empty string is not null) and has_nulls."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        wide = df.agg(*aggs)
        parts = ", ".join(f"{sql_string(c)}, _n{i}" for i, c in enumerate(cols))
        long = wide.selectExpr("_rows", f"stack({len(cols)}, {parts}) AS (column_name, nulls)")
        long = long.select(F.lit(name).alias("table_name"), "column_name",
                           F.col("_rows").cast("bigint").alias("rows"),
                           F.col("nulls").cast("bigint").alias("nulls"),
                           (F.col("nulls") > 0).alias("has_nulls"))
        out = long if out is None else out.unionByName(long)
    return out


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): 1-based position, Spark simple type string, row and column counts.

    Column metadata comes from the schemas (sized by columns); row counts are one aggregate
    per table.
    """
    spark = next(iter(tables.values())).sparkSession
    meta = []
    for name, df in tables.items():
        fields = df.schema.fields
        for pos, field in enumerate(fields, start=1):
            meta.append((name, field.name, pos, field.dataType.simpleString(), len(fields)))
    meta_df = spark.createDataFrame(meta, T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("columns", T.IntegerType()),
    ]))
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return meta_df.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "data_type", "rows", "columns")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column, null counting as one value when present.

    Columns are unpivoted to text, made distinct per (column, value) with partial
    aggregation, then counted per column.
    """
    columns = list(columns or df.columns)
    long = stack_columns(df, columns)
    return (long.select("column_name", "value").distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values")))


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``kept`` is false for a column with one value in every row (or null in every row).

    One pass of min, max and non-null count per column; a value plus some nulls is kept.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.min(col(c)).cast("string").alias(f"_lo{i}"),
                 F.max(col(c)).cast("string").alias(f"_hi{i}"),
                 F.count(col(c)).alias(f"_nn{i}")]
    wide = df.agg(*aggs)
    flags = []
    for i, _ in enumerate(columns):
        constant = ((F.col(f"_nn{i}") == 0)
                    | ((F.col(f"_nn{i}") == F.col("_rows")) & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))))
        flags.append((~constant).alias(f"_k{i}"))
    flagged = wide.select(*flags)
    parts = ", ".join(f"{sql_string(c)}, _k{i}" for i, c in enumerate(columns))
    return flagged.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, kept)")


def level_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows and share of rows per (column, level) of text columns; null is a level."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = stack_columns(df, columns, value_col="level")
    counts = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("rows") / total)


def level_drift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How the levels of ``columns`` are spread in ``old`` rows and in ``new`` ones.

    Returns (variable, level, old_share, new_share, status, shift), one row per level found in either;
    null is a level. ``status`` is 'new', 'gone' or 'both'. ``shift`` is the total variation distance
    between the variable's two distributions: 0 if they are equal, 1 if they share no level.
    """
    sides = {"old": old, "new": new}
    long = None
    for side, df in sides.items():
        rows = stack_columns(df, columns, name_col="variable", value_col="level").withColumn("_side", F.lit(side))
        long = rows if long is None else long.unionByName(rows)
    counts = long.groupBy("variable", "level").agg(
        *[F.count_if(F.col("_side") == side).alias(f"_{side}") for side in sides])
    variable = Window.partitionBy("variable")  # a row per level
    shares = counts.withColumns({f"{side}_share": F.coalesce(
        F.try_divide(F.col(f"_{side}"), F.sum(f"_{side}").over(variable)), F.lit(0.0)) for side in sides})
    status = F.when(F.col("_old") == 0, "new").when(F.col("_new") == 0, "gone").otherwise("both")
    return shares.select(
        "variable", "level", "old_share", "new_share", status.alias("status"),
        (F.sum(F.abs(F.col("new_share") - F.col("old_share"))).over(variable) / 2).alias("shift"))
