"""Near-duplicate documents by MinHash, through an inverted join of signature coordinates.

Two documents are linked when their sets of word shingles have at least the given similarity
(intersection over union); a group is everything that links reach.

1. Each text becomes its set of shingles, and the set a signature of 48 minima. Equal sets are
   one class, represented by its smallest id, so exact copies are never compared.
2. Representatives are posted under each (coordinate, value) pair. Similar sets agree in at least
   ``matches`` coordinates with near certainty, so a pair must meet within the rarest
   ``48 - matches + 1`` postings of either side: only this prefix is joined, and documents with
   fewer than ``matches`` shared postings are skipped.
3. Within a posting list, collisions of whole signatures are counted and lists are merged with
   skips: a document that has joined a class is not compared again. A very long list is taken as
   one class without counting, which can only add candidates.
4. Candidates are confirmed on their full sets, again by classes. A large class is dealt over
   many tasks: each part meets the class's first document, and what that does not link meets
   every other part.

Null or blank texts have no shingles and no links. Texts shorter than a shingle are one shingle.
Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.components import connected_components
from attritionlab.llm.storage import stored
from attritionlab.llm.text import blocks, shingles

COORDINATES = 48
GROUP_ROWS = 2000
_MULTIPLIERS = np.random.default_rng(48).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * 2 + 1


def needed_matches(similarity: float, miss: float = 1e-5) -> int:
    """Largest count of equal coordinates that a pair of this similarity misses with a
    probability of at most ``miss``."""
    below = 0.0
    for count in range(COORDINATES + 1):
        below += comb(COORDINATES, count) * similarity ** count * (1 - similarity) ** (COORDINATES - count)
        if below > miss:
            return max(count, 1)
    return COORDINATES


def signature(shingle_set: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingle_set), 4096):
        spread = (shingle_set[at:at + 4096, None] * _MULTIPLIERS) >> np.uint64(32)
        np.minimum(least, spread.min(axis=0), out=least)
    return least.astype(np.uint32)


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """Group the near duplicates of ``docs`` (doc_id: long, text; other columns are ignored).

    Returns (doc_id, n_shingles, component_id, kept), one row per input row: the size of the
    document's shingle set, the smallest id of its group and whether it is that document.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for block in blocks(batch.column(1), fold_case=True):
                for i in range(len(block)):
                    found = np.unique(shingles(block.words(i), shingle_words))
                    sizes.append(len(found))
                    keys.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                    signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "size", "key", "signature"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = stored(texts.mapInArrow(
        describe, "doc_id long, size long, key binary, signature binary"))
    classes = stored(described.where("size > 0 and doc_id is not null").groupBy("key")
                     .agg(F.min(F.struct("doc_id", "signature")).alias("one"))
                     .select("key", F.col("one.doc_id").alias("id"), "one.signature"))
    candidates = connected_components(_candidate_links(classes, needed_matches(percent / 100)))
    groups = connected_components(_confirmed_links(texts, candidates, percent, shingle_words))
    labels = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "key", F.coalesce("component", "id").alias("component"))
    return described.join(labels, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_per_group(docs: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """The rows and columns of ``docs`` without near duplicates of a document with a smaller id."""
    dropped = near_duplicates(docs, percent, shingle_words).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def _candidate_links(classes: DataFrame, matches: int) -> DataFrame:
    """Links (a, b) that connect all pairs agreeing in ``matches`` coordinates."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _signatures(batch.column(1)).astype(np.int64)
            terms = values + (np.arange(COORDINATES, dtype=np.int64) << 32)
            ids = np.repeat(batch.column(0).to_numpy(), COORDINATES)
            yield pa.RecordBatch.from_arrays([pa.array(terms.ravel()), pa.array(ids)],
                                             names=["term", "id"])

    postings = classes.select("id", "signature").mapInArrow(post, "term long, id long")
    lengths = postings.groupBy("term").agg(F.count("*").alias("holders")).where("holders > 1")
    prefix = (postings.join(lengths, "term").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "term"))).alias("terms"))
              .where(F.size("terms") >= matches)
              .select("id", F.explode(F.slice("terms", F.lit(1), F.size("terms") - matches + 1))
                      .alias("posting"))
              .select("id", "posting.*"))
    prefix = stored(prefix)
    long_lists = prefix.where(F.col("holders") > GROUP_ROWS)
    merged = long_lists.join(long_lists.groupBy("term").agg(F.min("id").alias("first")), "term")
    short_lists = (prefix.where(F.col("holders") <= GROUP_ROWS)
                   .join(classes.select("id", "signature"), "id")
                   .select(F.col("term").alias("key"), "id", F.col("signature").alias("content")))

    def agree(contents: pa.Array) -> Callable:
        values = _signatures(contents)
        return lambda i, rest: (values[rest] == values[i]).sum(axis=1) >= matches

    return _linked_in_groups(short_lists, agree).union(merged.select("first", "id"))


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _confirmed_links(texts: DataFrame, candidates: DataFrame, percent: int,
                     shingle_words: int) -> DataFrame:
    """Links (a, b) that connect all candidates whose full sets are similar enough."""
    members = candidates.select("component", F.col("node").alias("id"))
    members = members.union(members.select("component", F.col("component").alias("id")).distinct())
    sizes = candidates.groupBy("component").agg(
        F.ceil((F.count("*") + 1) / GROUP_ROWS).cast("int").alias("parts"))
    members = stored(members.join(sizes, "component").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)

    def agree(contents: pa.Array) -> Callable:
        return _similar([np.frombuffer(x, np.uint64) for x in contents.to_pylist()], percent)

    def links(dealt: DataFrame) -> DataFrame:
        with_text = texts.join(dealt, F.col("doc_id") == F.col("id")).select("keys", "id", "text")
        sets = with_text.mapInArrow(_shingle_sets(shingle_words),
                                    "keys array<long>, id long, content binary")
        return _linked_in_groups(sets.select(F.explode("keys").alias("key"), "id", "content"), agree)

    first = links(members.select("id", F.transform(
        F.when(F.col("id") == F.col("component"), every_part).otherwise(F.array("part")),
        lambda part: F.xxhash64("component", part)).alias("keys")))
    large = members.where("parts > 1")
    if large.isEmpty():
        return first
    first = stored(first)
    joined = connected_components(first).select(F.col("node").alias("id"), F.col("component").alias("reached"))
    large = large.join(joined, "id", "left").withColumn(
        "left_over", F.coalesce("reached", "id") != F.col("component"))
    rests = large.where("left_over").groupBy("component").agg(
        F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("rests"))
    own_rest = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rests")).cast("int")
    as_part = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), 
                          lambda rest: F.xxhash64("component", "part", rest))
    as_rest = F.when(F.col("left_over"), F.transform(
        every_part, lambda part: F.xxhash64("component", part, own_rest)))
    return first.union(links(large.join(rests, "component").select("id", F.array_distinct(
        F.concat(as_part, F.coalesce(as_rest, F.array().cast("array<long>")))).alias("keys"))))


def _shingle_sets(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), fold_case=True):
                sets = [np.unique(shingles(block.words(i), shingle_words)).tobytes()
                        for i in range(len(block))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(block)),
                     batch.column(1).slice(block.row, len(block)), pa.array(sets, pa.binary())],
                    names=["keys", "id", "content"])
    return run


def _similar(sets: list[np.ndarray], percent: int) -> Callable:
    """Predicate over full sets: 100 * intersection >= percent * union."""
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    held = np.zeros(len(flat) + 1, bool)
    packed: dict = {"rows": None}

    def run(i: int, rest: np.ndarray) -> np.ndarray:
        if packed["rows"] is None or 2 * len(rest) < len(packed["rows"]):
            packed["rows"] = rest
            packed["flat"] = np.concatenate([flat[starts[r]:starts[r + 1]] for r in rest])
            packed["starts"] = np.r_[0, np.cumsum(sizes[rest])[:-1]]
        own = flat[starts[i]:starts[i + 1]]
        held[own] = True
        shared = np.add.reduceat(held[packed["flat"]].astype(np.int32), packed["starts"])
        held[own] = False
        shared = shared[np.searchsorted(packed["rows"], rest)]
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
    return run


def _linked_in_groups(rows: DataFrame, agree: Callable) -> DataFrame:
    """Links (a, b) that connect what ``agree`` connects among the rows (key, id, content) of
    one key. Rows arrive sorted by key, so a task holds one group at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, contents in _groups(batches):
            linked = agree(contents)
            rest, a, b = np.arange(len(ids)), [], []
            while len(rest) > 1:
                root, queue, rest = rest[0], [rest[0]], rest[1:]
                while queue and len(rest):
                    joined = linked(queue.pop(), rest)
                    queue.extend(rest[joined])
                    b.extend(ids[rest[joined]])
                    rest = rest[~joined]
                a.extend([ids[root]] * (len(b) - len(a)))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                                 names=["a", "b"])
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(ids, contents) of each key that has several rows."""
    open_key, held = None, []

    def close() -> Iterator[tuple[np.ndarray, pa.Array]]:
        if sum(map(len, held)) > 1:
            table = pa.Table.from_batches(held).combine_chunks()
            yield table.column(1).to_numpy(), table.column(2).combine_chunks()

    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if keys[low] != open_key:
                yield from close()
                open_key, held = keys[low], []
            held.append(batch.slice(low, high - low))
    yield from close()
