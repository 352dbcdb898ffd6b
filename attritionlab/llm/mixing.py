"""Mixing document sources to target weights by weighted fair queueing.

Every source gets a share of the total word count in proportion to its weight, but no more than a
few passes over its own words; what a small source cannot fill is shared out again by weight.
Documents queue in shuffled order within their source. The virtual finish time of a document is
the source's words up to and including it over the source's target, so all sources move towards
their targets at the same pace. The mixture is the queue in order of finish time, cut where the
total budget is reached. The document at which a source is cut is still taken if that brings the
source nearer to its target.

Only DataFrame functions are used. Running totals within a source are taken per hash bucket and
shifted by the totals of the buckets before, so a source with a third of all documents is spread
over many tasks. The cut is found by narrowing a histogram of finish times, not by a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from attritionlab.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 10_000
TICKS = 1 << 40  # finish times are whole ticks; a source reaches its target at this one


def source_targets(sizes: DataFrame, budget: Column, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes`` (source_size, weight, ... one row per source).

    ``budget`` is shared out by weight; a source stops at ``max_repeats`` times its size and the
    rest is shared again until no source is above. With sources ordered by how soon they stop,
    the final words per unit of weight are the largest of budget left over weight left.
    """
    cap = F.col("source_size") * max_repeats
    by_stop = W.orderBy(cap / F.col("weight"), "source_key")
    stopped = F.coalesce(F.sum(cap).over(by_stop.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, W.unboundedFollowing))
    rate = F.max("rate").over(W.partitionBy())
    return (sizes.withColumn("rate", (budget - stopped) / open_weight)
            .withColumn("target", F.least(cap.cast("double"), rate * F.col("weight"))).drop("rate"))


def mixture_schedule(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                     max_repeats: int = 3) -> DataFrame:
    """Decide how often a mixture takes each document of ``docs`` (doc_id, text, source).

    ``weights`` go to the sources in code-point order, the null source last, and repeat. The
    budget is the word count of all documents. Returns one row per input row: row_key, doc_id,
    size (words; 0 for null text), source_size, target, taken (words, repeats counted) and
    ticks, the finish times of the copies taken. Documents without words are never taken. The
    order depends on doc_id and text alone, so runs agree.
    """
    sized = stored(docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    order = W.orderBy(F.col("source_key") == "", "source_key")
    place = (F.row_number().over(order) - 1) % len(weights)
    sources = (sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
               .withColumn("budget", F.sum("source_size").over(W.partitionBy())))
    sources = stored(source_targets(sources, F.col("budget"), max_repeats))

    buckets = 64 + sized.count() // BUCKET_ROWS
    queued = sized.withColumn("bucket", F.pmod(F.xxhash64("row_key"), F.lit(buckets)))
    earlier = W.partitionBy("source_key").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (queued.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
               .select("source_key", "bucket",
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
               .join(sources, "source_key"))
    within = (W.partitionBy("source_key", "bucket").orderBy("row_key")
              .rowsBetween(W.unboundedPreceding, 0))
    words = F.col("offset") + F.col("within")
    timed = stored(queued.withColumn("within", F.sum("size").over(within))
                   .join(offsets, ["source_key", "bucket"])
                   .withColumn("ticks", F.when(F.col("size") > 0, F.transform(
                       F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda copy: F.floor(F.least(
                           (copy * F.col("source_size") + words) / F.col("target"), F.lit(1e6))
                           * TICKS))).otherwise(F.array().cast("array<bigint>"))))
    cut = _cut(timed.select(F.explode("ticks").alias("tick"), "size", "budget"))
    half = F.col("size") / F.col("target") * (TICKS / 2)
    taken = F.filter("ticks", lambda tick: (tick < cut) | (
        (tick - 2 * half < cut) & (tick - half < TICKS)))
    return timed.select("row_key", "doc_id", "size", "source_size", "target",
                        (F.size(taken) * F.col("size")).cast("long").alias("taken"),
                        taken.alias("ticks"))


def _cut(copies: DataFrame) -> int:
    """First tick at which the copies up to and including it exceed the budget."""
    low, high, spent = 0, 1 << 62, 0
    for shift in (28, 16, 0):
        step = F.shiftright("tick", shift)
        row = (copies.where((F.col("tick") >= low) & (F.col("tick") < high))
               .groupBy(F.least(step, F.lit((low >> shift) + (1 << 14))).alias("step"))
               .agg(F.sum("size").alias("words"), F.max("budget").alias("budget"))
               .withColumn("through", F.sum("words").over(W.orderBy("step")) + spent)
               .where("through > budget").orderBy("step").first())
        if row is None:
            return high
        low, high = row["step"] << shift, (row["step"] + 1) << shift
        spent = row["through"] - row["words"]
    return low


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                max_repeats: int = 3) -> DataFrame:
    """The mixture itself: the rows of ``docs``, repeats included, in order of finish time.

    All columns of ``docs`` are kept; rows equal in doc_id and text are taken alike.
    """
    schedule = (mixture_schedule(docs, weights, max_repeats).where("taken > 0")
                .groupBy("row_key").agg(F.first("ticks").alias("ticks")))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    copies = (docs.select(F.xxhash64("doc_id", "text").alias("row_key"), row)
              .join(schedule, "row_key").select("row", F.explode("ticks").alias("tick")))
    return copies.repartitionByRange("tick").sortWithinPartitions("tick").select("row.*")


def mixture_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words taken."""
    return mixture_schedule(docs).select("doc_id", "size", "source_size", "target", "taken")
