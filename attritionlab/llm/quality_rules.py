"""Quality rules with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy, which is a named set of rules, is applied by a bitwise and, and a changed
policy needs no second look at the texts. Ablations (what each rule alone costs) are counts per
combination of bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.measures import MEASURES, measure
from attritionlab.llm.text import blocks

# Rule name -> condition under which a document fails it. The place in this list is the rule's bit,
# so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "n_capitals > n_small",
}
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of ``docs``: its columns, MEASURES, then ``failed``.

    A column of ``docs`` that shares a name with a measurement is left out, except for the key
    and the text. A null text has no words and fails the rules that ask for some.
    """
    kept = [c for c in docs.columns if c.lower() not in {*MEASURES, "failed"}]
    fields = [f for f in docs.select(kept).schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(fields))
            rows = [measure(block, i) for block in blocks(texts) for i in range(len(block))]
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(MEASURES))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(fields)], *columns],
                                             names=[*[f.name for f in fields], *MEASURES])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields],
                        *[f"{m} bigint" for m in MEASURES]])
    measured = docs.select(*kept, F.col("text").cast("binary").alias("measured text")).mapInArrow(run, schema)
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str):
    """Condition on a ledger: no rule of the policy failed."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str = "web-1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that fail nothing else.

    The second count is what the policy would keep more if it dropped the rule. Documents are
    first counted per combination of bits, so what is compared does not grow with the corpus.
    """
    mask = F.lit(policy_mask(policy))
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule))
                                         .cast("long").alias("bit")) for rule in POLICIES[policy]]))
    return (combinations.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("failed_alone")))


def quality_report(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """One row per document: the measurements, whether the base rules reject it and whether the
    policy keeps it."""
    return rule_ledger(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        (passes("base-1") & passes(policy)).alias("kept"), "failed")


def keep_good(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows and columns of ``docs`` that pass a policy."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return rule_ledger(row).where(passes(policy)).select("row.*")
