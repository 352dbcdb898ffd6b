"""Compress vectors to one byte per part: product quantisation with exact k-means on metric trees.

Vectors are cut into equal parts, and every part gets a codebook. To find each part's nearest entry, the
parts of a chunk of vectors are first arranged in balls: anchors are chosen one after the other, each the
point farthest from its own anchor and taking over the points nearer to it; then the closest balls are
joined upwards into a tree. A ball keeps the sum and the number of its points. In every round a ball
inherits the entries that could still own one of its points and drops those that cannot; once a single
entry is left, the ball's sum and number are added to it without a look at the points. The trees are built
once and stored, and all rounds use them.

Components are multiplied by SCALE, rounded down and then whole numbers, so results are exact and do not
depend on how the rows are dealt. Vectors with null or non-finite components are dropped. Shorter vectors
are filled up with zeros, and components beyond 2**16 count as that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 1 << 24
CHUNK = 4096
ANCHORS = 64
_CHUNKS = "vec_id array<long>, label array<string>, points binary, ball binary, sums binary, counts binary, " \
          "radii binary, children binary"


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of vectors as rows of ``width`` scaled whole numbers."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -LIMIT, LIMIT)
    return out


def _farthest_anchors(points: np.ndarray) -> np.ndarray:
    """The ball of every point."""
    anchors, ball = [points[0]], np.zeros(len(points), np.int64)
    apart = ((points - points[0]) ** 2).sum(axis=1)
    while len(anchors) < ANCHORS and apart.max() > 0:
        new = points[apart.argmax()]
        # A point less than half as far from its anchor as the new one is cannot change hands.
        between = ((np.array(anchors) - new) ** 2).sum(axis=1)
        near = np.flatnonzero(4 * apart > between[ball])
        to_new = ((points[near] - new) ** 2).sum(axis=1)
        taken = to_new < apart[near]
        ball[near[taken]], apart[near[taken]] = len(anchors), to_new[taken]
        anchors.append(new)
    return ball


def build_tree(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """(ball of each point, sums, counts, radii, children) of the balls over ``points``.

    The first ANCHORS balls hold points, the others two balls each; the last one used is the root.
    """
    ball = _farthest_anchors(points)
    used, size = ball.max() + 1, 2 * ANCHORS - 1
    sums, counts = np.zeros((size, points.shape[1]), np.int64), np.zeros(size, np.int64)
    radii, children = np.zeros(size), np.full((size, 2), -1, np.int64)
    np.add.at(sums, ball, points)
    counts[:ANCHORS] = np.bincount(ball, minlength=ANCHORS)
    centres = sums / np.maximum(counts, 1)[:, None]
    np.maximum.at(radii, ball, np.sqrt(((points - centres[ball]) ** 2).sum(axis=1)))
    # cost[i, j]: diameter of a ball around both.
    cost = np.full((size, size), np.inf)
    for i in range(used):
        cost[i, :i] = np.sqrt(((centres[:i] - centres[i]) ** 2).sum(axis=1)) + radii[:i] + radii[i]
    for new in range(ANCHORS, ANCHORS + used - 1):
        a, b = divmod(int(cost[:new, :new].argmin()), new)
        children[new], counts[new], sums[new] = (a, b), counts[a] + counts[b], sums[a] + sums[b]
        centres[new] = sums[new] / counts[new]
        radii[new] = max(np.sqrt(((centres[i] - centres[new]) ** 2).sum()) + radii[i] for i in (a, b))
        for i in (a, b):
            cost[i, :], cost[:, i] = np.inf, np.inf
        open_balls = np.flatnonzero((counts[:new] > 0) & ~np.isin(np.arange(new), children[:new + 1]))
        cost[new, open_balls] = (np.sqrt(((centres[open_balls] - centres[new]) ** 2).sum(axis=1))
                                 + radii[open_balls] + radii[new])
    return ball, sums, counts, radii, children


def owners(points: np.ndarray, tree: tuple[np.ndarray, ...],
           codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Who owns which points: (balls, entry of each such ball, points, entry of each such point).

    The balls are the largest ones that a single entry owns; the points are all others.
    """
    ball, sums, counts, radii, children = tree
    order = np.argsort(ball, kind="stable")
    bounds = np.searchsorted(ball[order], np.arange(ANCHORS + 1))
    _, distinct = np.unique(codebook, axis=0, return_index=True)  # of equal entries the first owns all
    used = int(ball.max()) + 1
    whole, rows, nearest = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    waiting = [(ANCHORS + used - 2 if used > 1 else 0, np.sort(distinct))]
    while waiting:
        node, entries = waiting.pop()
        if len(entries) > 1:
            near = codebook[entries]
            apart = ((near - sums[node] / counts[node]) ** 2).sum(axis=1)
            best = apart.argmin()
            # How much nearer than the best one an entry can be for some point of the ball.
            reach = 2 * radii[node] * np.sqrt(((near - near[best]) ** 2).sum(axis=1))
            entries = entries[apart - apart[best] <= reach + 1e-6 + 1e-9 * (apart + reach)]
        if len(entries) == 1:
            whole.append((node, entries[0]))
        elif node >= ANCHORS:
            waiting += [(int(child), entries) for child in children[node]]
        else:
            rows.append(order[bounds[node]:bounds[node + 1]])
            apart = ((points[rows[-1]][:, None, :] - codebook[entries]) ** 2).sum(axis=2)
            nearest.append(entries[apart.argmin(axis=1)])
    balls, entries = np.array(whole, np.int64).reshape(-1, 2).T
    return balls, entries, np.concatenate(rows), np.concatenate(nearest)


def nearest_entries(points: np.ndarray, tree: tuple[np.ndarray, ...], codebook: np.ndarray) -> np.ndarray:
    """The entry nearest to each point, the first among equally near ones."""
    balls, owner, rows, nearest = owners(points, tree, codebook)
    of_ball = np.zeros(2 * ANCHORS - 1, np.int64)
    of_ball[balls] = owner
    below = np.zeros(2 * ANCHORS - 1, bool)
    below[balls] = True
    for node in range(2 * ANCHORS - 2, ANCHORS - 1, -1):
        if below[node]:
            below[tree[4][node]], of_ball[tree[4][node]] = True, of_ball[node]
    codes = of_ball[tree[0]]
    codes[rows] = nearest
    return codes


def _chunks(vectors: DataFrame, width: int) -> DataFrame:
    """Chunks of vectors with a tree per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                points = whole_numbers(batch.column(2), width)
                trees = [build_tree(part) for part in np.split(points, PARTS, axis=1)]
                ball, *others = (np.stack(x) for x in zip(*trees))
                packed = [points.astype(np.int32), ball.astype(np.uint8), *others]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.ListArray.from_arrays([0, len(batch)], batch.column(i)) for i in range(2)],
                     *[pa.array([x.tobytes()], pa.binary()) for x in packed]],
                    names=["vec_id", "label", "points", "ball", "sums", "counts", "radii", "children"])
    return stored(vectors.mapInArrow(run, _CHUNKS))


def _unpacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """(row, points, trees) of every chunk."""
    step, size = width // PARTS, 2 * ANCHORS - 1
    shapes = [("uint8", (-1,)), ("int64", (size, step)), ("int64", (size,)), ("float64", (size,)), ("int64", (size, 2))]
    for row in range(len(batch)):
        points = np.frombuffer(batch.column(2)[row].as_py(), np.int32).reshape(-1, width).astype(np.int64)
        stacks = [np.frombuffer(batch.column(3 + i)[row].as_py(), kind).reshape(PARTS, *shape)
                  for i, (kind, shape) in enumerate(shapes)]
        yield row, np.split(points, PARTS, axis=1), list(zip(*stacks))


def _next_codebooks(chunks: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """Every entry moved to the mean, rounded down, of the parts that it owns."""
    step = width // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], step + 1), np.int64)
        for batch in batches:
            for _, points, trees in _unpacked(batch, width):
                for part in range(PARTS):
                    balls, owner, rows, nearest = owners(points[part], trees[part], codebooks[part])
                    _, sums, counts, _, _ = trees[part]
                    np.add.at(totals[part], owner, np.c_[sums[balls], counts[balls]])
                    np.add.at(totals[part], nearest, np.c_[points[part][rows], np.ones(len(rows), np.int64)])
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals.reshape(-1)[found])],
                                         names=["place", "total"])

    totals = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (step + 1), np.int64)
    for row in chunks.mapInArrow(run, "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]
    totals = totals.reshape(*codebooks.shape[:2], step + 1)
    counts = totals[:, :, step:]
    return np.where(counts > 0, totals[:, :, :step] // np.maximum(counts, 1), codebooks)


def compress_vectors(embeddings: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``embeddings`` (vec_id, embedding, label) and the codebooks (part, entry, component).

    Codebooks start from the vectors with the smallest ids. The DataFrame has vec_id, label (as text),
    code (two hex digits per part) and error, the squared distance to what the code stands for.
    """
    spark = embeddings.sparkSession
    usable = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity'))")
    width = -(-(usable.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS) * PARTS
    if not width:
        return spark.createDataFrame([], "vec_id long, label string, code string, error long"), np.zeros(
            (PARTS, 0, 0), np.int64)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select(
        "embedding").toArrow()["embedding"].combine_chunks()
    codebooks = np.stack(np.split(whole_numbers(first, width), PARTS, axis=1))
    chunks = _chunks(usable, width)
    for _ in range(rounds):
        codebooks = _next_codebooks(chunks, codebooks, width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, points, trees in _unpacked(batch, width):
                codes = np.stack([nearest_entries(*x) for x in zip(points, trees, codebooks)], axis=1)
                errors = sum(((points[p] - codebooks[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(PARTS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row].values, batch.column(1)[row].values,
                     pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()), pa.array(errors)],
                    names=["vec_id", "label", "code", "error"])

    return chunks.mapInArrow(encode, "vec_id long, label string, code string, error long"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components, by part and entry, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compression_report(embeddings: DataFrame) -> DataFrame:
    """One row per usable vector: its code, its error, the error of all vectors with its label, and a
    digest of the codebooks."""
    coded, codebooks = compress_vectors(embeddings)
    coded = stored(coded)
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
