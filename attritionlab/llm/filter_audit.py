"""How a chain of document filters interacts, for every order in which it could run.

Each filter has its own table of the ids that fail it. The documents are then divided filter by filter:
a left-semi join takes those that fail, a left-anti join those that pass. What is left after any prefix
of filters is a union of the resulting cells, so one pass through the filters answers all orders. Only
counts per cell and part are combined further: survivors, removals, documents that an earlier filter
had removed already, labels lost, and each filter's removals summed over all orders.

A null text counts as empty and a null language as the part ''. A document is identified by its id and
its text, so repeated rows count one by one. A document without an id never counts as a repeat. Labels
of a repeated id count if any of its rows has them. Other columns are ignored; empty tables give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.storage import stored
from attritionlab.llm.text import blocks

ID = ("doc_id", "digest")
# Filter -> condition under which a document fails it.
CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_marks > 0",
}
REPEATED = "E"
MARKS = list(b"#$%&*|")
_CAPITALS = slice(ord("A"), ord("Z") + 1)


def _measured(docs: DataFrame) -> DataFrame:
    """Id, part and measurements of every document; ``digest`` stands for the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(2)):
                for i in range(len(block)):
                    text, words = block.text(i), block.words(i)
                    counts = np.bincount(text, minlength=256)
                    rows.append((hashlib.blake2b(text, digest_size=16).digest(), len(words),
                                 len(np.unique(words)), int(counts[_CAPITALS].sum()),
                                 int(len(text) - counts[0x80:0xC0].sum()), int(counts[MARKS].sum())))
            digests, *numbers = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()),
                 *[pa.array(n, pa.int64()) for n in numbers]],
                names=["doc_id", "part", "digest", "n_words", "n_distinct", "n_capitals", "n_chars", "n_marks"])

    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, part string, digest binary, n_words long, n_distinct long, n_capitals long, "
             "n_chars long, n_marks long")


def failing_ids(measured: DataFrame) -> dict[str, DataFrame]:
    """One stored table of ids per filter: those that fail it.

    A repeated text is found by ids too: each text has a first id, and every other id fails.
    """
    failing = {name: measured.where(condition).select(*ID) for name, condition in CONDITIONS.items()}
    known = measured.where("doc_id is not null").select(*ID)
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing[REPEATED] = known.join(first, list(ID), "left_anti")
    return {name: stored(ids) for name, ids in failing.items()}


def _cells(docs: DataFrame, failing: dict[str, DataFrame], counts: list[str]) -> DataFrame:
    """Sums of ``counts`` per part and set of failed filters (``failed``, a bit per filter)."""
    cells = docs.withColumn("failed", F.lit(0))
    for place, ids in enumerate(failing.values()):
        same = cells["doc_id"].eqNullSafe(ids["doc_id"]) & (cells["digest"] == ids["digest"])
        caught = cells.join(ids, same, "left_semi").withColumn("failed", F.col("failed") + (1 << place))
        cells = caught.unionByName(cells.join(ids, same, "left_anti"))
        if place < len(failing) - 1:
            cells = stored(cells)
    return cells.groupBy("part", "failed").agg(F.count("*").alias("docs"), *[F.sum(c).alias(c) for c in counts])


def interactions(cells: DataFrame, filters: list[str]) -> DataFrame:
    """One row per part, order of ``filters`` and step, from the documents per set of failed filters."""
    spark, orders = cells.sparkSession, factorial(len(filters))
    bit = {name: 1 << place for place, name in enumerate(filters)}
    steps = [("".join(order), step + 1, sum(bit[f] for f in order[:step]), bit[name])
             for order in permutations(filters) for step, name in enumerate(order)]
    moves = ", ".join(f"struct({before} AS before, {own} AS own)"
                      for before, own in sorted({(before, own) for _, _, before, own in steps}))
    moved = cells.select("*", F.expr(f"inline(array({moves}))"))

    def total(condition: str, column: str = "docs"):
        return F.sum(F.expr(f"if({condition}, {column}, 0)")).cast("long")

    removed = "failed & before = 0 and failed & own <> 0"
    sums = moved.groupBy("part", "before", "own").agg(
        total("failed & (before | own) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("failed & before <> 0 and failed & own <> 0").alias("redundant"),
        total("failed = own").alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total("failed & own <> 0", f"docs * {orders} div bit_count(failed)").alias("shapley"))
    order_table = spark.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return sums.join(F.broadcast(order_table), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters over ``docs`` (doc_id, text, lang) with ``labels`` (doc_id, quality, toxic).

    Returns part, filter_order, step and, for the filter at that step: kept (documents left after it),
    removed, redundant (failing but removed before), unique_fails (failing nothing else), good_lost and
    toxic_lost (removed ones with that label), and shapley (its removals summed over all orders).
    """
    measured = stored(_measured(docs))
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.expr("if(quality = 1, 1, 0)")).alias("good"), F.max(F.expr("if(toxic = 1, 1, 0)")).alias("toxic"))
    ids = measured.select(*ID, "part").join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    failing = failing_ids(measured)
    return interactions(_cells(ids, failing, ["good", "toxic"]), list(failing))
