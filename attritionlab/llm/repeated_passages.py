"""Passages that repeat an earlier document, found by seed and extend.

A passage is a run of at least WINDOW words. Every run of WINDOW words holds SPREAD shorter runs of
SEED words; the one with the least hash is its anchor, so equal passages have equal anchors at equal
places (winnowing). Anchors are counted first, and only those that occur again take part. Documents are
joined on their anchors. Around a shared anchor the match is
extended both ways by comparing the windows that hold the anchor, by 64-bit hashes of all their
words, and a window counts when a document with a smaller id has it too. Overlapping windows add up to the
maximal repeated passages, which are cut out; the first document keeps its copy.

Anchors held by very many documents are not joined in one task: what surrounds them is compared by
aggregates over hashes, which sum up copies before the shuffle.

Null texts have no words. Documents with a null id are left whole and take no part. Passages
repeated only within one document stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.storage import stored
from attritionlab.llm.text import blocks, windows

WINDOW = 50
SEED = 20
SPREAD = WINDOW - SEED + 1
# An anchor is frequent when it has more than FREQUENT_ROWS rows and more than one in MAX_FREQUENT of
# the rows of all such anchors. So there are fewer than MAX_FREQUENT, a list of at most 8 MB.
FREQUENT_ROWS = 1000
MAX_FREQUENT = 1_000_000
# Anchors that occur more than once are marked in a table of bits, at most 32 MB; MIN_BITS is what one
# bitmap of Spark's holds.
MIN_BITS, MAX_BITS = 1 << 15, 1 << 28


def anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, first window, windows) for each run of consecutive windows with equal anchors.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; windows are counted from the first word of all.
    """
    count = len(words) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width = windows(words, SEED), 1
    while 2 * width <= SPREAD:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:count], least[SPREAD - width:][:count])
    # The last WINDOW - 1 words of a text start no window.
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    whole = np.arange(count) + WINDOW <= bounds[text + 1]
    same = np.r_[False, (least[1:] == least[:-1]) & whole[1:] & whole[:-1], False]
    first, last = np.flatnonzero(whole & ~same[:-1]), np.flatnonzero(whole & ~same[1:])
    return text[first], least[first], first, last - first + 1


def _bits_of(held: DataFrame, anchors_held: int) -> np.ndarray:
    """A table of bits, those of the anchors in ``held`` set; the low bits of an anchor are its place.

    Another anchor's bit may be set too: it costs rows to compare, not results.
    """
    size = min(max(1 << (16 * anchors_held).bit_length(), MIN_BITS), MAX_BITS)
    place = F.col("anchor").bitwiseAND(F.lit(size - 1)) + 1
    parts = held.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("place")
                        ).repartition("part").groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    bits = np.zeros((size // MIN_BITS, MIN_BITS // 8), np.uint8)
    for row in parts.collect():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word ranges of ``docs`` (doc_id, text) that repeat a document with a smaller id.

    Returns (row_key, ranges): for documents with any, an array of (first, last) word positions,
    ``last`` exclusive, which may overlap. row_key is the hash of doc_id and text.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.col("text").cast("binary"))
    held = stored(texts.select("text").mapInArrow(_anchor_hashes, "anchor long").groupBy("anchor")
                  .count().where("count > 1"))
    many = F.col("count") > FREQUENT_ROWS
    anchors_held, rows = held.agg(F.count("*"), F.sum(F.when(many, F.col("count")))).first()
    frequent = np.array(sorted(r["anchor"] for r in held.where(
        many & (F.col("count") * MAX_FREQUENT > (rows or 0))).select("anchor").collect()), np.int64)
    bits = _bits_of(held, anchors_held)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                text, anchor, first, sizes = anchors(block.hashes, block.bounds)
                place = anchor & np.uint64(8 * len(bits) - 1)
                shared = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                text, anchor, first, sizes = (x[shared] for x in (text, anchor, first, sizes))
                if not len(text):
                    continue
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                offsets = np.r_[0, np.cumsum(8 * sizes)].astype(np.int32)
                hashes = pa.BinaryArray.from_buffers(
                    pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(windows(block.hashes, WINDOW)[at])])
                row = pa.array(block.row + text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), batch.column(1).take(row), batch.column(0).take(row),
                     pa.array((first - block.bounds[text]).astype(np.int32)), hashes],
                    names=["anchor", "doc_id", "row_key", "first", "windows"])

    schema = "anchor long, doc_id long, row_key long, first int, windows binary"
    posted = texts.mapInArrow(post, schema)
    if not len(frequent):
        return _merged(_extended(posted))
    posted = stored(posted)

    def is_frequent(anchor: pa.Array) -> np.ndarray:
        values = anchor.to_numpy()
        return frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values

    def only(frequent_ones: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(is_frequent(batch.column(0)) == frequent_ones))
        return posted.mapInArrow(run, schema)

    # Whole stretches around a frequent anchor are compared first, so copies cost one row per
    # stretch; only the first document of each stretch is compared window by window.
    crowd = stored(only(True)).withColumn("stretch", F.xxhash64("anchor", "windows"))
    crowd = crowd.join(crowd.groupBy("stretch").agg(F.min("doc_id").alias("leader")), "stretch")
    copied = crowd.where("doc_id > leader").select(
        "row_key", F.col("first").cast("long").alias("first"),
        (F.col("first") + F.length("windows") / 8 - 1 + WINDOW).cast("long").alias("last"))
    leaders = crowd.where("doc_id = leader").select(*posted.columns)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, place, window = _windows_of(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), batch.column(1).take(pa.array(row)),
                     batch.column(2).take(pa.array(row)), pa.array(place)],
                    names=["window", "doc_id", "row_key", "first"])

    single = leaders.mapInArrow(spread, "window long, doc_id long, row_key long, first long")
    earliest = single.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    crowded = (single.join(earliest.where("earliest < latest"), "window").where("doc_id > earliest")
               .select("row_key", "first", (F.col("first") + WINDOW).alias("last")))
    return _merged(_extended(only(False)).union(copied).union(crowded))


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            found = anchors(block.hashes, block.bounds)[1]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["anchor"])


def _windows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position in the document, hash) of every window."""
    raw = batch.column(4).to_pylist()
    sizes = np.array([len(x) // 8 for x in raw])
    row = np.repeat(np.arange(len(raw)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return row, batch.column(3).to_numpy()[row] + within, np.frombuffer(b"".join(raw), np.uint64)


def _extended(posted: DataFrame) -> DataFrame:
    """Windows (row_key, first, last) around shared anchors that an earlier document has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if waiting is not None:
                batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
            keys = batch.column(0).to_numpy()
            if not len(keys):
                continue
            whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
            waiting = batch.slice(whole)
            yield from _compared(batch.slice(0, whole))
        if waiting is not None:
            yield from _compared(waiting)
    return (posted.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(run, "row_key long, first long, last long"))


def _compared(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keys = batch.column(0).to_numpy()
    same = keys[1:] == keys[:-1]
    shared = np.r_[same, False] | np.r_[False, same] if len(keys) else np.zeros(0, bool)
    if not shared.any():
        return
    batch = batch.filter(pa.array(shared))
    row, place, window = _windows_of(batch)
    ids = batch.column(1).to_numpy()[row]
    _, earliest, which = np.unique(window, return_index=True, return_inverse=True)
    repeated = np.flatnonzero(ids > ids[earliest[which]])
    if len(repeated):
        starts = np.r_[True, (row[repeated][1:] != row[repeated][:-1]) | (np.diff(place[repeated]) != 1)]
        low, high = repeated[starts], repeated[np.r_[starts[1:], True]]
        yield pa.RecordBatch.from_arrays(
            [batch.column(2).take(pa.array(row[low])), pa.array(place[low]), pa.array(place[high] + WINDOW)],
            names=["row_key", "first", "last"])


def _merged(found: DataFrame) -> DataFrame:
    return found.groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``docs`` (doc_id, text; other columns are ignored).

    Returns (doc_id, text, n_words, n_removed, kept_sha256), one row per input row. ``text`` is
    the words that stay, joined by spaces; kept_sha256 is the digest of its UTF-8 bytes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                if ranges.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, ranges.values.field(0).to_numpy(), 1)
                    np.add.at(change, ranges.values.field(1).to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                names=["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    keyed = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(repeated_passages(docs), "row_key", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")


def passage_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many were cut and a digest of what stays."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
