"""Remove repeated byte strings from texts with a family of suffix arrays that grows batch by batch.

Documents come in batches of rising ids. A batch gets a suffix array: a table of places in its texts,
ordered by what the text says from there on. Places are sampled by content: among the SEED-byte strings
within any LENGTH bytes the one with the least hash is the anchor, so equal strings have equal anchors. An
entry stands for the stretch of all LENGTH-byte strings around one anchor; entries are ordered by the
hashes of the anchor and of the stretch, so what begins alike lies side by side. A new batch is merged
against each existing level and keeps only stretches that no level has. Levels of equal size are merged
before the next batch, so their number grows with the logarithm of the number of batches.

At the end, a stretch that is in no level with its own place has an earlier copy and goes. Where one anchor
has several stretches, a repeat may begin or end inside them: their single LENGTH-byte strings are compared.
Where it has very many, the stretches are cut into cells of fewer strings, which share longer text and so fall
into smaller groups; cells without a like are done.

Strings are compared by 64-bit hashes, stretches by two. A null text is empty. Documents without an id stay
whole and take no part. Rows with the same id are one document: they do not remove each other's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attritionlab.llm.text import BLOCK_BYTES, byte_hashes, hash_spans, windows
from attritionlab.session import scratch_path

LENGTH = 100
SEED = 20
SPREAD = LENGTH - SEED + 1
BATCHES = 4
ENTRY = ["seed", "stretch"]
# Stretches of one anchor, or cells of one core, that are compared in one go. Larger groups are cut into cells.
GROUP = 500
# Strings in a cell, from cut to cut. Single strings with the same core are equal.
CELLS = [27, 9, 3, 1]
# A place is the first byte of a stretch, below a few bits of the text's hash: rows that share an id may
# hold different texts.
_OFFSET_BITS = 40


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive whole texts of about BLOCK_BYTES."""
    texts = pc.fill_null(texts, b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        after = min(after, len(texts))
        yield row, data[offsets[row]:offsets[after]], offsets[row:after + 1] - offsets[row]
        row = after


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first string, last string, anchor, seed hash) of every stretch in texts that lie one after the other.

    Strings and anchors are named by where they start in ``data``.
    """
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    seeds = windows(byte_hashes(data), SEED)
    # The low bits hold the place, so that of equal seeds the first is the anchor.
    low = np.uint64(len(data).bit_length())
    least, width = (seeds >> low << low) | np.arange(len(seeds), dtype=np.uint64), 1
    while 2 * width <= SPREAD:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:strings], least[SPREAD - width:][:strings])
    anchor = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    # The last LENGTH - 1 bytes of a text start no string.
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 1)
    np.add.at(change, offsets[1:], -1)
    whole = np.cumsum(change)[:strings] == 0
    same = np.r_[False, (anchor[1:] == anchor[:-1]) & whole[1:] & whole[:-1], False]
    first, last = np.flatnonzero(whole & ~same[:-1]), np.flatnonzero(whole & ~same[1:])
    return np.searchsorted(offsets, first, "right") - 1, first, last, anchor[first], seeds[anchor[first]]


def _versions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A few bits of every text's hash, above the bits of an offset."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros(len(offsets) - 1, np.int64)
    hashes = hash_spans(data, offsets[:-1][full], offsets[1:][full])
    out[full] = (hashes >> np.uint64(_OFFSET_BITS + 1)).astype(np.int64) << _OFFSET_BITS
    return out


def suffix_array(docs: DataFrame) -> DataFrame:
    """The distinct stretches of ``docs`` (doc_id, text as binary), each with its first place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in _blocks(batch.column(1)):
                text, first, last, _, seed = stretches(data, offsets)
                place = _versions(data, offsets)[text] + first - offsets[text]
                whole = hash_spans(data, first, last + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids[row + text]),
                     pa.array(place)], names=[*ENTRY, "doc_id", "place"])

    found = docs.select("doc_id", "text").mapInArrow(run, "seed long, stretch long, doc_id long, place long")
    return found.groupBy(*ENTRY).agg(F.min(F.struct("doc_id", "place")).alias("at")).select(*ENTRY, "at.*")


class SuffixIndex:
    """Levels of suffix arrays over the batches added so far; ids must rise from batch to batch.

    A level is a table in buckets by its order, so merging it with a new batch moves only the batch.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[tuple[int, str]] = []  # batches in the level, its table
        self.paths: dict[str, str] = {}

    def add(self, docs: DataFrame) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._written(self.spark.table(older).unionByName(self.spark.table(newer)))))
            self._drop(older)
            self._drop(newer)
        own = suffix_array(docs)
        for _, level in self.levels:
            own = own.join(self.spark.table(level).select(*ENTRY), ENTRY, "left_anti")
        self.levels.append((1, self._written(own)))

    def entries(self) -> DataFrame:
        """All distinct stretches with their first places."""
        found = self.spark.table(self.levels[0][1])
        for _, level in self.levels[1:]:
            found = found.unionByName(self.spark.table(level))
        return found

    def _written(self, level: DataFrame) -> str:
        path = scratch_path(self.spark, "suffix_level")
        name = path.rsplit("/", 1)[1].replace("-", "_")
        level.write.bucketBy(self.buckets, *ENTRY).sortBy(*ENTRY).option("path", path).saveAsTable(name)
        self.paths[name] = path
        return name

    def _drop(self, name: str) -> None:
        """Remove a level that this index wrote and has merged into another."""
        self.spark.sql(f"DROP TABLE {name}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "suffix-rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _contested(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """The text of every stretch whose anchor has other stretches too: seed, crowded, doc_id, place, anchor, bytes.

    ``crowded`` says that there are more than GROUP; ``anchor`` is where the anchor starts in ``bytes``.
    """
    held = entries.groupBy("seed").count().where("count > 1")
    wanted = entries.join(held, "seed").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("place", (F.col("count") > GROUP).alias("crowded")))).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for row, data, offsets in _blocks(batch.column(1)):
                text, first, last, anchor, seed = stretches(data, offsets)
                place = _versions(data, offsets)[text] + first - offsets[text]
                at, crowded = [], []
                for i in range(len(offsets) - 1):
                    own = slice(*np.searchsorted(text, [i, i + 1]))
                    asked, many = (lists[row + i].values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                    found = np.isin(place[own], asked)
                    at.append(own.start + np.flatnonzero(found))
                    crowded.append(many[np.searchsorted(asked, place[own][found])])
                at = np.concatenate(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[at].view(np.int64)), pa.array(np.concatenate(crowded)),
                     pa.array(ids[row + text[at]]), pa.array(place[at]), pa.array(anchor[at] - first[at]),
                     pa.array([data[a:b].tobytes() for a, b in zip(first[at], last[at] + LENGTH)], pa.binary())],
                    names=["seed", "crowded", "doc_id", "place", "anchor", "bytes"])

    return _written(texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        run, "seed long, crowded boolean, doc_id long, place long, anchor long, bytes binary"))


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows one after the other, and where each row's begin and end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the strings of each anchor; rows (seed, doc_id, place, bytes) come in this order."""
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        if len(batch):
            seed = batch.column(0).to_numpy()
            whole = int(np.flatnonzero(seed == seed[-1])[0])  # the last anchor's rows may go on
            waiting = batch.slice(whole)
            if whole:
                yield _later(batch.slice(0, whole))
    if waiting is not None:
        yield _later(waiting)


def _later(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs of strings that an earlier row has too."""
    data, offsets = _joined(batch.column(3))
    sizes = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = windows(byte_hashes(data), LENGTH)[offsets[row] + within]
    ids, place = batch.column(1).to_numpy()[row], batch.column(2).to_numpy()[row] + within
    _, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
    source = earliest[which]
    later = np.flatnonzero((ids != ids[source]) | (place != place[source]))
    run = np.flatnonzero(np.r_[True, (np.diff(row[later]) != 0) | (np.diff(place[later]) != 1)][:len(later)])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[later[run]]), pa.array(place[later[run]]), pa.array(np.diff(np.r_[run, len(later)]))],
        names=["doc_id", "place", "strings"])


def _cells(rows: DataFrame, width: int) -> DataFrame:
    """Cut stretches (doc_id, place, anchor, bytes) into cells of up to ``width`` strings.

    The cells are counted from the anchor, so equal strings lie in equal cells. ``core`` is the hash of what all
    strings of a full cell share, ``whole`` that of the cell's own text; ``stretch`` is the place of its row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, place, anchor = (batch.column(k).to_numpy() for k in range(3))
            data, offsets = _joined(batch.column(3))
            # A string's distance is how far before the anchor it starts.
            nearest = anchor - (np.diff(offsets) - LENGTH)
            cells = anchor // width - nearest // width + 1
            row = np.repeat(np.arange(len(cells)), cells)
            low = (anchor // width + np.cumsum(cells) - cells)[row] - np.arange(len(row))
            low *= width
            first = anchor[row] - np.minimum(low + width - 1, anchor[row])
            last = anchor[row] - np.maximum(low, nearest[row])
            core = offsets[row] + anchor[row] - low
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_spans(data, core, core + LENGTH + 1 - width).view(np.int64)),
                 pa.array(hash_spans(data, offsets[row] + first, offsets[row] + last + LENGTH).view(np.int64)),
                 pa.array(ids[row]), pa.array(place[row] + first), pa.array(last - first + 1), pa.array(place[row])],
                names=["core", "whole", "doc_id", "place", "strings", "stretch"])

    return rows.select("doc_id", "place", "anchor", "bytes").mapInArrow(
        run, "core long, whole long, doc_id long, place long, strings long, stretch long")


def _repeats(rows: DataFrame) -> DataFrame:
    """Runs of strings that an earlier row of the same seed has too; rows are as _contested returns them.

    Crowded rows are cut into cells. A cell with an earlier copy repeats as a whole; of the others those that share
    their core are the rows of the next turn, with the core as their seed. So a stretch makes a few rows, not one for
    each of its strings.
    """
    found = []
    for width in CELLS:
        found.append(_written(
            rows.where("not crowded").select("seed", "doc_id", "place", "bytes").repartition("seed")
            .sortWithinPartitions("seed", "doc_id", "place")
            .mapInArrow(_compared, "doc_id long, place long, strings long")))
        rows = rows.where("crowded")
        if rows.isEmpty():
            break
        cells = _written(_cells(rows, width))
        first = cells.groupBy("core", "whole").agg(
            F.min(F.struct("doc_id", "place", "strings", "stretch")).alias("first"), F.count("*").alias("n"))
        copies = cells.join(first.where("n > 1"), ["core", "whole"]).where(
            F.struct("doc_id", "place") != F.struct("first.doc_id", "first.place"))
        found.append(copies.select("doc_id", "place", "strings"))
        shared = first.groupBy("core").count().where("count > 1")
        cut = first.join(shared, "core").selectExpr(
            "core as seed", f"count > {GROUP} as crowded", "first.doc_id", "first.stretch as place",
            "first.place - first.stretch as skip", "first.strings")
        rows = _written(rows.drop("seed", "crowded").join(cut, ["doc_id", "place"]).selectExpr(
            "seed", "crowded", "doc_id", "place + skip as place", "anchor - skip as anchor",
            f"substring(bytes, int(skip) + 1, int(strings) + {LENGTH - 1}) as bytes"))
    return reduce(DataFrame.union, found)


def repeated_strings(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """What of ``docs`` (doc_id, text as binary) is new and what repeats: doc_id, place, strings.

    ``strings`` is 0 for a stretch that is the first of its kind. Above 0 it is the number of consecutive
    strings from ``place`` on that repeat an earlier place although their stretch is new.
    """
    bounds = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    index = SuffixIndex(docs.sparkSession)
    for low, high in zip([None, *bounds], [*bounds, None]):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        index.add(docs.where(above if high is None else above & (F.col("doc_id") <= high)))
    entries = index.entries()
    return entries.select("doc_id", "place", F.lit(0).cast("long").alias("strings")).union(
        _repeats(_contested(docs, entries)))


def without_repeated_strings(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Cut every LENGTH-byte string that also starts earlier out of ``docs`` (doc_id, text).

    Earlier means in a document with a smaller id, or before in the same one. Returns one row per input
    row: doc_id, text (what stays, as binary: a cut can fall inside a character), n_bytes, n_removed,
    n_spans (runs cut out) and kept_sha256.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    known = texts.where(f"doc_id is not null and length(text) >= {LENGTH}")
    found = repeated_strings(known, batches).groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "strings")).alias("found"))

    def cut(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            ids, lists, rows = batch.column(0), batch.column(2), []
            for row, data, offsets in _blocks(batch.column(1)):
                text, first, last, *_ = stretches(data, offsets)
                versions = _versions(data, offsets)
                for i in range(len(offsets) - 1):
                    body = data[offsets[i]:offsets[i + 1]]
                    change = np.zeros(len(body) + 1, np.int64)
                    if ids[row + i].is_valid and len(body) >= LENGTH:
                        own = slice(*np.searchsorted(text, [i, i + 1]))
                        place, strings = np.zeros(0, np.int64), np.zeros(0, np.int64)
                        if lists[row + i].is_valid:
                            place, strings = (lists[row + i].values.field(k).to_numpy() for k in range(2))
                            same = place >> _OFFSET_BITS == versions[i] >> _OFFSET_BITS
                            place, strings = place[same] - versions[i], strings[same]
                        copied = ~np.isin(first[own] - offsets[i], place[strings == 0])
                        begins = np.r_[(first[own] - offsets[i])[copied], place[strings > 0]]
                        ends = np.r_[(last[own] - offsets[i])[copied], (place + strings - 1)[strings > 0]] + LENGTH
                        np.add.at(change, begins, 1)
                        np.add.at(change, ends, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept = body[~gone].tobytes()
                    rows.append((kept, len(body), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()),
                                 hashlib.sha256(kept).hexdigest()))
            kept, *numbers, digests = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(kept, pa.binary()), *[pa.array(n, pa.int64()) for n in numbers],
                 pa.array(digests, pa.string())],
                names=["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, how many were cut in how many runs, and a digest of the rest."""
    return without_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
