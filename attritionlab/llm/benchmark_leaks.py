"""Benchmark items that leaked into a corpus, by SimHash of item-sized windows.

Texts and items are lower-cased words without punctuation. For an item of n words, every run of n
words of a document is a window with a 64-bit SimHash: each word votes for the bits of its hash.
Candidates come from an exact index of the items' shingles, runs of five words; those whose
fingerprint differs from the item's in at most RADIUS bits are then checked by the exact
weighted similarity of its five-word shingles to the item's, where a shingle weighs less the more
different items of the whole benchmark hold it (common phrases say little). A shingle that the item
lacks weighs as much as the item's own do on average, so a changed word costs the same however common
the item's phrases are.

Only windows with one of the item's shingles can be similar at all, so only those are fingerprinted.
Items are collected in groups of ITEM_GROUP, one pass over the documents each, so what is sent to
the executors has a fixed bound whatever the size of the benchmark.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.storage import stored
from attritionlab.llm.text import SPACES, Block, blocks, shingles, windows

SHINGLE_WORDS = 5
RADIUS = 15
ITEM_GROUP = 20_000
SEPARATORS = SPACES + string.punctuation.encode()
_BITS = np.arange(64, dtype=np.uint64)
# First bit of each of the RADIUS + 1 blocks, and the end of the last.
_EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)


def simhashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the runs of ``size`` words at ``starts``."""
    low, high = int(starts.min()), int(starts.max()) + size
    votes = ((words[low:high, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])
    ones = sums[starts - low + size] - sums[starts - low] > 0
    return (ones.astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def block_values(fingerprints: np.ndarray) -> np.ndarray:
    """Value of each block of bits, one column per block."""
    return np.column_stack([(fingerprints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)
                            for a, b in zip(_EDGES[:-1], _EDGES[1:])])


class Items:
    """Benchmark items (item_id, text) ready for look-up.

    ``holders`` counts the different items that hold a shingle, for shingles of more than one.
    """

    def __init__(self, rows: list[tuple[int, bytes]], holders: dict[int, int]):
        self.ids = [item for item, _ in rows]
        found = [block.words(i) for block in blocks(pa.array([t for _, t in rows], pa.binary()),
                                                    SEPARATORS, True) for i in range(len(block))]
        self.sizes = np.array([len(w) for w in found], int)
        self.shingles = [np.unique(shingles(w, SHINGLE_WORDS)) for w in found]
        self.weight = {s: 1 / holders.get(s, 1) for own in self.shingles for s in own.tolist()}
        self.known = np.array(sorted(self.weight), np.uint64)
        self.holding = defaultdict(list)
        for i, own in enumerate(self.shingles):
            for s in own.tolist():
                self.holding[s].append(i)
        prints = [simhashes(w, np.zeros(1, int), len(w))[0] if len(w) else 0 for w in found]
        self.prints = np.array(prints, np.uint64)
        self.blocks = block_values(self.prints)

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of shared shingles over the weight of all; foreign shingles weigh the item's mean."""
        own = set(self.shingles[item].tolist())
        other = set(shingles(window, SHINGLE_WORDS).tolist())
        if own == other:
            return 1.0
        total = math.fsum(self.weight[s] for s in own)
        return math.fsum(self.weight[s] for s in own & other) / (total + len(other - own) * total / len(own))

    def leaks(self, words: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Per item found in a text: its best similarity and the word where that window starts."""
        out: dict[int, tuple[float, int]] = {}
        if not len(words) or not len(self.known):
            return out
        runs = shingles(words, SHINGLE_WORDS)
        hits = np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)] == runs)
        at = defaultdict(list)
        for hit in hits.tolist():
            for item in self.holding[int(runs[hit])]:
                at[item].append(hit)
        for item, places in at.items():
            size = min(int(self.sizes[item]), len(words))
            reach = np.arange(max(size - SHINGLE_WORDS, 0) + 1)
            starts = np.unique(np.array(places)[:, None] - reach)
            starts = starts[(starts >= 0) & (starts <= len(words) - size)]
            if not len(starts):
                continue
            for low in range(0, len(starts), 4096):
                some = starts[low:low + 4096]
                prints = np.concatenate([simhashes(words, part, size) for part in np.split(
                    some, np.flatnonzero(np.diff(some) > size) + 1)])
                near = (block_values(prints) == self.blocks[item]).any(axis=1)
                near &= np.bitwise_count(prints ^ self.prints[item]) <= RADIUS
                for start in some[near].tolist():
                    value = self.similarity(item, words[start:start + size])
                    if value >= least and value > out.get(item, (0, 0))[0]:
                        out[item] = value, start
        return out


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, hash of all words, shingle) for the shingles of each item (part, text)."""
    for batch in batches:
        for block in _text_blocks(batch.column(1)):
            for i in range(len(block)):
                words = block.words(i)
                if len(words):
                    own = np.unique(shingles(words, SHINGLE_WORDS))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), batch.column(0)[block.row + i].as_py(), np.int64)),
                         pa.array(np.repeat(windows(words, len(words)), len(own)).view(np.int64)),
                         pa.array(own.view(np.int64))], names=["part", "words", "shingle"])


def _item_groups(benchmark: DataFrame) -> Iterator[Items]:
    groups = -(-benchmark.count() // ITEM_GROUP)
    if not groups:
        return
    keyed = benchmark.select(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)).cast("long").alias("part"),
                             "item_id", F.col("text").cast("binary"))
    held = stored(keyed.select("part", "text").mapInArrow(
        _item_shingles, "part long, words long, shingle long").distinct())
    common = stored(held.select("words", "shingle").distinct().groupBy("shingle").count().where("count > 1"))
    for k in range(groups):
        rows = keyed.where(F.col("part") == k).select("item_id", "text").collect()
        holders = common.join(held.where(F.col("part") == k), "shingle", "left_semi").collect()
        yield Items([(row[0], bytes(row[1]) if row[1] is not None else b"") for row in sorted(rows, key=str)],
                    {row[0] % (1 << 64): row[1] for row in holders})


def _text_blocks(column: pa.Array) -> Iterator[Block]:
    return blocks(column, SEPARATORS, True)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Find the items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Returns (doc_id, item_id, similarity, start_word) for each document and item whose best window
    reaches the similarity ``least``. Null and empty texts and items match nothing. An item of
    fewer than five words matches only a text that consists of just its words, not a longer one.
    """
    out = None
    for items in _item_groups(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(batch.column(0)[block.row + i].as_py(), items.ids[item], *best)
                        for block in _text_blocks(batch.column(1)) for i in range(len(block))
                        for item, best in sorted(items.leaks(block.words(i), least).items())]
                columns = list(zip(*rows)) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64())],
                    names=["doc_id", "item_id", "similarity", "start_word"])
        found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
            run, "doc_id long, item_id long, similarity double, start_word long")
        out = found if out is None else out.union(found)
    if out is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, similarity double, start_word long")
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows and columns of ``docs`` whose text holds no benchmark item."""
    place = docs.columns.index("text")
    for items in _item_groups(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(place).cast(pa.binary())
                clean = [not items.leaks(block.words(i), least)
                         for block in _text_blocks(texts) for i in range(len(block))]
                yield batch.filter(pa.array(clean, pa.bool_()))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
