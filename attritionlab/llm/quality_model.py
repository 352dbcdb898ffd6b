"""Text quality as a regularised quadratic discriminant over document statistics.

Each class of labelled documents is a normal distribution over transformed statistics of the text.
Class covariances are shrunk towards the pooled one and its diagonal, so a rare class stays well
conditioned. A score is the logistic of the difference of the two log densities, each a Mahalanobis
distance under a Cholesky factor that is computed once. Means and covariances are sums over all
labelled rows, taken where the rows are; only those few sums reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.measures import measure
from attritionlab.llm.storage import stored
from attritionlab.llm.text import blocks

N_FEATURES = 11


def features(measures: np.ndarray) -> np.ndarray:
    """Transformed statistics of rows of MEASURES; all are finite, also for empty texts."""
    (n_words, chars, symbols, lines, dup_lines, repeated, distinct, capitals, small, digits,
     marks) = measures.astype(float).T
    words, letters = np.maximum(n_words, 1), np.maximum(capitals + small, 1)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole + 1))

    return np.column_stack([
        np.log1p(n_words), np.log1p(chars / words), share(symbols, words), share(dup_lines, lines),
        share(repeated, words), distinct / words ** 0.9, share(capitals, letters),
        share(digits, chars), share(marks, words), np.log1p(words / np.maximum(lines, 1)),
        small / np.maximum(chars, 1)])


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean and the inverse of the covariance's Cholesky factor."""
    priors: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray] | None = None
    whitening: tuple[np.ndarray, np.ndarray] | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of features."""
        if self.means is None:
            return np.full(len(x), self.priors[1])
        density = [np.log(prior) + np.log(np.diag(w)).sum() - 0.5 * (((x - mean) @ w.T) ** 2).sum(axis=1)
                   for prior, mean, w in zip(self.priors, self.means, self.whitening)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
    """Discriminant from per-class counts, sums and sums of outer products.

    With a class missing there is nothing to tell apart: every score is the share of class 1, or
    one half without any labels.
    """
    if counts.min() < 2:
        share = counts[1] / counts.sum() if counts.sum() else 0.5
        return Discriminant((1 - share, share))
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / (counts.sum() - 2)
    target = 0.5 * pooled + 0.5 * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(pooled))
    whitening = []
    for k in (0, 1):
        own = scatter[k] / (counts[k] - 1)
        whitening.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * own + shrinkage * target)))
    return Discriminant(tuple(counts / counts.sum()), tuple(means), tuple(whitening))


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features: array of N_FEATURES doubles) of whole texts, one row per input row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(block, i) for block in blocks(batch.column(1)) for i in range(len(block))]
            found = features(np.array(rows)) if rows else np.zeros((0, N_FEATURES))
            column = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["doc_id", "features"])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, features array<double>")


def train_discriminant(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of ``labelled`` (features, label 0 or 1); other labels are ignored."""
    size = 1 + N_FEATURES + N_FEATURES ** 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size))
        for batch in batches:
            x = np.array(batch.column(0).flatten()).reshape(-1, N_FEATURES)
            label = batch.column(1).to_numpy()
            for k in (0, 1):
                own = x[label == k]
                total[k] += np.r_[len(own), own.sum(axis=0), (own.T @ own).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * size)), pa.array(total.ravel())],
                                         names=["place", "value"])

    parts = (labelled.where("label in (0, 1)").select("features", F.col("label").cast("long"))
             .mapInArrow(sums, "place long, value double"))
    total = np.zeros(2 * size)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    total = total.reshape(2, size)
    return fit(total[:, 0], total[:, 1:1 + N_FEATURES],
               total[:, 1 + N_FEATURES:].reshape(2, N_FEATURES, N_FEATURES), shrinkage)


def score_quality(described: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows of text_features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))],
                                             names=["doc_id", "score"])
    return described.mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """Score every document of ``docs`` by a model of ``labels`` (doc_id, quality).

    Documents whose crc32 of the id as text is a multiple of five are held out: their labels are
    never learned from. Returns (doc_id, held_out, score, predicted), one row per input row.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    described = stored(text_features(docs))
    labelled = described.where(~held_out).join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return score_quality(described, train_discriminant(labelled)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= cutoff).cast("int").alias("predicted"))
