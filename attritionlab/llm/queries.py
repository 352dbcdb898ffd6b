"""Corpus jobs over a folder of tables: each reads its tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attritionlab.llm.benchmark_leaks import benchmark_leaks
from attritionlab.llm.filter_audit import filter_audit
from attritionlab.llm.language import document_languages
from attritionlab.llm.licences import licence_report
from attritionlab.llm.mixing import mixture_report
from attritionlab.llm.near_duplicates import near_duplicates
from attritionlab.llm.personal_data import personal_data_report
from attritionlab.llm.quality_model import quality_scores
from attritionlab.llm.quality_rules import ablations, quality_report, rule_ledger
from attritionlab.llm.repeated_bytes import repeated_bytes_report
from attritionlab.llm.repeated_passages import passage_report
from attritionlab.llm.secret_scan import secret_report
from attritionlab.llm.vector_codes import compression_report


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes from each document."""
    return mixture_report(_read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(_read(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and the rules' verdict."""
    return quality_report(_read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return document_languages(_read(spark, data_dir, "documents"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_report(_read(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(_read(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_scores(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat an earlier one."""
    return passage_report(_read(spark, data_dir, "documents"))


def leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-byte codes for the parts of every embedding, so that an index of them fits in memory."""
    return compression_report(_read(spark, data_dir, "embeddings"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    return repeated_bytes_report(_read(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes per language, for every order in which they could run."""
    return filter_audit(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that fail each quality rule, and those that fail nothing else."""
    return ablations(rule_ledger(_read(spark, data_dir, "documents").select("doc_id", "text")))
