"""Language of whole texts by the nearest centroid of n-gram vectors.

A text is its byte trigrams (letters folded, everything else but letters a space), hashed into
DIMENSIONS counts, weighted by how rare a trigram is and scaled to length one. Each language has
several centroids, clustered from a bounded sample of its labelled texts, since one language comes
in several styles. The nearest centroid by cosine gives the language; a text further from it than
nearly all sampled texts were from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.text import blocks

DIMENSIONS = 4096
UNKNOWN = "und"
_PIECE = 1 << 16


def _folded() -> np.ndarray:
    table = np.full(256, 0x20, np.uint32)
    table[0x80:] = np.arange(0x80, 0x100)
    for letter in range(ord("a"), ord("z") + 1):
        table[letter] = table[letter - 32] = letter
    return table


_FOLD = _folded()


def trigram_counts(text: np.ndarray) -> np.ndarray:
    """Hashed trigram counts of a text's bytes."""
    counts = np.zeros(DIMENSIONS)
    for at in range(0, max(len(text) - 2, 0), _PIECE):
        piece = _FOLD[text[at:at + _PIECE + 2]]
        grams = (piece[:-2] << 16) | (piece[1:-1] << 8) | piece[2:]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


@dataclass(frozen=True)
class Centroids:
    """Languages of the centroids, the centroids, the rarity of each dimension and, per
    centroid's language, the least cosine that is not rejected."""
    languages: tuple[str, ...]
    points: np.ndarray
    rarity: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.rarity)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means of unit rows, started from rows that lie far apart."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.vstack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres


def train_centroids(docs: DataFrame, per_language: int = 200, clusters: int = 3) -> Centroids:
    """Learn from ``docs`` (doc_id, text, lang), all with a language.

    Rarity is counted over all texts, repeated rows one by one. Centroids come from about
    ``per_language`` texts of each language, chosen by a hash of doc_id. A language whose chosen texts
    are all blank is left out; an empty table gives a model without languages.
    """
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                for i in range(len(block)):
                    total[:-1] += trigram_counts(block.text(i)) > 0
                total[-1] += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)],
                                         names=["dimension", "holders"])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [trigram_counts(block.text(i)).astype(np.float32).tobytes()
                    for block in blocks(batch.column(0)) for i in range(len(block))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)],
                                             names=["counts", "lang"])

    text = F.col("text").cast("binary").alias("text")
    held = np.zeros(DIMENSIONS + 1)
    for dimension, count in (docs.select(text).mapInArrow(holders, "dimension long, holders long")
                             .groupBy("dimension").agg(F.sum("holders")).collect()):
        held[dimension] = count
    rarity = np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1
    sizes = dict(docs.groupBy("lang").count().collect())
    if not sizes:
        return Centroids((), np.zeros((0, DIMENSIONS)), rarity, np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = docs.where(place < share[F.col("lang")]).select(text, "lang").mapInArrow(
        sampled, "counts binary, lang string").orderBy("lang", "counts").collect()
    languages, points, least = [], [], []
    for language in sorted({row["lang"] for row in chosen}):
        counts = np.array([np.frombuffer(r["counts"], np.float32) for r in chosen if r["lang"] == language])
        rows = unit(np.log1p(counts) * rarity)
        usable = rows[np.linalg.norm(rows, axis=1) > 0.5]
        if len(usable):
            own = cluster(usable, clusters)
            languages += [language] * len(own)
            points.append(own)
            least += [0.8 * np.quantile((rows @ own.T).max(axis=1), 0.01)] * len(own)
    return Centroids(tuple(languages), np.vstack([np.zeros((0, DIMENSIONS)), *points]), rarity, np.array(least))


def predict_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` (doc_id, text).

    ``score`` is the cosine to the nearest centroid. A text that is null or has no letter is
    UNKNOWN with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = [], [], []
            for block in blocks(batch.column(1)):
                counts = np.array([trigram_counts(block.text(i)) for i in range(len(block))])
                cosine = model.vectors(counts) @ model.points.T
                for i, readable in enumerate(batch.column(2)[block.row:block.row + len(block)].to_pylist()):
                    best = int(cosine[i].argmax()) if readable and model.languages else None
                    names.append(UNKNOWN if best is None else model.languages[best])
                    scores.append(0.0 if best is None else float(np.clip(cosine[i, best], 0, 1)))
                    rejected.append(best is None or bool(cosine[i, best] < model.least[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", F.col("text").cast("binary"), readable).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out_fold() -> Column:
    """Documents that a language model never learns from: crc32 of the id as text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out fold and predict all documents."""
    model = train_centroids(docs.where(~held_out_fold() & F.col("lang").isNotNull()))
    return predict_language(docs, model).select(
        "doc_id", held_out_fold().alias("held_out"), "lang_pred", "score", "rejected")
