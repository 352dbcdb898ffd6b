"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, scan and mix.

Each stage of STAGES takes (spark, docs, data_dir) and returns the documents it keeps. ``run``
writes every stage's result as Parquet to the shared checkpoint folder and reads it back, so
a stage that fails is repeated from the last result, and nothing upstream is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attritionlab.llm.benchmark_leaks import without_leaks
from attritionlab.llm.mixing import mix_sources
from attritionlab.llm.near_duplicates import keep_one_per_group
from attritionlab.llm.quality_rules import keep_good
from attritionlab.llm.secret_scan import mask_secrets
from attritionlab.session import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return keep_one_per_group(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mark."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: documents in training order, repeated as their source's target asks."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the mixture."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
