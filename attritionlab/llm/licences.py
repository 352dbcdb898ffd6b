"""Licence notices in documents, by a trained paragraph classifier.

Every line of a text is a sparse vector of hashed words and word pairs, and so is every run of lines
without a blank one between them that a notice could be wrapped over. A multinomial logistic
regression tells the licence families and "none" apart. It learns from notices spelled out
from the templates below and from ordinary paragraphs of the corpus itself. Half of those paragraphs
are kept back to set how probable a family must be: above nearly everything that is no notice. A
prediction is confirmed by comparing the paragraph with the family's templates.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.text import SPACES, Block, blocks, mix

BITS = 14
SEPARATORS = SPACES + string.punctuation.encode()
NONE = "none"
# How each licence family is named in notices, and sentences that open its text.
TEMPLATES = {
    "Apache": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache License"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License",
              "Creative Commons Attribution License"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Creative Commons Attribution-NonCommercial License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Creative Commons Attribution-ShareAlike License"),
    "GPL": ("GNU General Public License, version 3", "GNU General Public License, version 2", "GPL-3.0",
            "GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"),
    "MIT": ("MIT License", "The MIT License (MIT)", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "MPL": ("Mozilla Public License, version 2.0", "MPL-2.0", "Mozilla Public License"),
}
# Short names, which count only right beside a word that makes them a notice.
SHORT_NAMES = {
    "Apache": ("Apache",), "BSD": ("BSD",), "CC-BY": ("CC BY",), "CC-BY-NC": ("CC BY-NC",), "CC-BY-SA": ("CC BY-SA",),
    "GPL": tuple(gnu + name for gnu in ("", "GNU ") for name in (
        "GPL", "GPLv2", "GPLv3", "LGPL", "LGPLv2", "LGPLv3", "AGPL", "AGPLv3")),
    "MIT": ("MIT",), "MPL": ("MPL", "MPLv2"),
}
BESIDE = ("under {}", "under the {}", "terms of {}", "terms of the {}", "License: {}", "License-Identifier: {}",
          "{} License", "{} licensed")
NOTICES = ("{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.",
           "This work is licensed under the {}.", "This software is distributed under the terms of the {}.",
           "Available under the {}; see the file for details.", "License: {}")


@dataclass(frozen=True)
class NoticeModel:
    """Classes, their weights per hashed term, intercepts, and the least probability of a notice."""
    classes: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    least: float


def _terms(block: Block) -> np.ndarray:
    """Hashed terms of a block: each word, then the pair it begins. Words a to b, b exclusive, and
    their pairs are the terms 2 * a to 2 * b - 1."""
    terms = np.empty(max(2 * len(block.hashes) - 1, 0), np.uint64)
    terms[::2] = block.hashes
    terms[1::2] = mix(block.hashes[:-1] * np.uint64(3) + block.hashes[1:])
    return (terms >> np.uint64(64 - BITS)).astype(np.int64)


def _term_rows(texts: list[str]) -> list[np.ndarray]:
    """Hashed terms of each text taken as one paragraph; texts without words are left out."""
    out = []
    for block in blocks(pa.array([t.encode() for t in texts], pa.binary()), SEPARATORS, True):
        terms = _terms(block)
        out.extend(terms[2 * a:2 * b - 1] for a, b in zip(block.bounds[:-1], block.bounds[1:]) if a < b)
    return out


def _runs(block: Block, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end, first line, last line) of each line with words, and of each run of lines
    that a notice of at most ``longest`` words can be wrapped over.

    Lines are counted over the block's lines with words. Of the outer lines of a run only the
    words are taken that such a notice can reach.
    """
    breaks = np.sort(np.r_[np.flatnonzero(block.data == ord("\n")), block.offsets[1:-1] - 0.5])
    line = np.searchsorted(breaks, block.starts)
    start = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else np.zeros(0, int)
    end = np.r_[start[1:], len(line)] if len(line) else start
    text = np.searchsorted(block.bounds, start, "right")
    apart = (np.diff(line[start]) > 1) | (np.diff(text) > 0)
    paragraph = np.r_[0, np.cumsum(apart)]
    found = [(start, end, np.arange(len(start)), np.arange(len(start)))]
    for more in range(1, len(start)):
        a = np.arange(len(start) - more)
        a = a[(paragraph[a] == paragraph[a + more]) & (start[a + more] - end[a] <= longest - 2)]
        if not len(a):
            break
        b = a + more
        found.append((np.maximum(start[a], end[a] - longest), np.minimum(end[b], start[b] + longest), a, b))
    return tuple(np.concatenate(column) for column in zip(*found))


def train_notices(docs: DataFrame, ordinary: int = 2000) -> NoticeModel:
    """Fit on the spelled-out templates and about ``ordinary`` paragraphs, one from each of that
    many documents, chosen by a hash of the text. Paragraphs that mention a licence are not
    taken as ordinary."""
    spark = docs.sparkSession
    share = min(1.0, 4 * ordinary / max(docs.count(), 1))
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.lower(x).rlike("licen[sc]e") & x.rlike("[a-zA-Z]"))
    sample = [row[0] for row in docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
              .select(F.left(F.try_element_at(lines, F.lit(-1)), F.lit(2000)).alias("line"))
              .where("line is not null").orderBy(F.xxhash64("line")).limit(2 * ordinary).collect()]
    sample = sample or ["no text here", "nothing to see"]
    classes = (NONE, *TEMPLATES)
    labelled = [(classes.index(family), terms) for family, names in TEMPLATES.items()
                for terms in _term_rows([notice.format(name) for name in names for notice in NOTICES])]
    labelled += [(classes.index(family), terms) for family, names in SHORT_NAMES.items()
                 for terms in _term_rows([notice.format(name) for name in names for notice in NOTICES])]
    labelled += [(0, terms) for terms in _term_rows(sample[::2])]
    rows = []
    for label, terms in labelled:
        places, times = np.unique(terms, return_counts=True)
        rows.append((float(label), Vectors.sparse(1 << BITS, places.tolist(), (times / np.sqrt(len(terms))).tolist())))
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1))
    model = NoticeModel(classes, fitted.coefficientMatrix.toArray().T.astype(np.float32),
                        fitted.interceptVector.toArray(), 0.0)
    apart = _term_rows(sample[1::2])
    noise = [1 - _probabilities(model, terms, np.zeros(1, int), np.array([len(terms)]))[0, 0] for terms in apart]
    return NoticeModel(model.classes, model.weights, model.intercepts,
                       max(0.5, float(np.quantile(noise, 0.999)) if noise else 0.5))


def _probabilities(model: NoticeModel, terms: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Probability of each class for each range of terms."""
    sums = np.zeros((len(terms) + 1, len(model.classes)))
    np.cumsum(model.weights[terms], axis=0, dtype=np.float64, out=sums[1:])
    scores = (sums[end] - sums[first]) / np.sqrt(end - first)[:, None] + model.intercepts
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def licence_notices(docs: DataFrame, model: NoticeModel, confirmed: float = 0.8) -> DataFrame:
    """Notices in ``docs`` (doc_id, text; other columns are ignored).

    Returns (doc_id, line, family, probability, template_share) for each line, or run of lines,
    that the model gives to a licence family and that holds at least ``confirmed`` of the terms of
    one of its templates. ``line`` is the first of a run. Of runs that
    overlap, the one that holds most of its template counts, then the shortest. Null and empty texts have no notices. Lines count from 0.
    """
    templates = {family: [set(terms.tolist()) for terms in _term_rows(
        [*names, *[beside.format(name) for name in SHORT_NAMES[family] for beside in BESIDE]])]
        for family, names in TEMPLATES.items()}
    longest = max((len(terms) + 1) // 2 for names in TEMPLATES.values() for terms in _term_rows(
        [notice.format(name) for name in names for notice in NOTICES]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1), SEPARATORS, True):
                terms = _terms(block)
                if not len(terms):
                    continue
                word, end, line, last = _runs(block, longest)
                chance = _probabilities(model, terms, 2 * word, 2 * end - 1)
                likely = np.flatnonzero(1 - chance[:, 0] >= model.least)
                notices = []
                for p in likely.tolist():
                    best = 1 + int(chance[p, 1:].argmax())
                    own = set(terms[2 * word[p]:2 * end[p] - 1].tolist())
                    share = max(len(own & t) / len(t) for t in templates[model.classes[best]])
                    if share >= confirmed:
                        notices.append((-share, last[p] - line[p], -chance[p, best], p, best))
                taken = set()
                for share, _, probability, p, best in sorted(notices):
                    lines = range(line[p], last[p] + 1)
                    if taken.isdisjoint(lines):
                        taken.update(lines)
                        doc = int(np.searchsorted(block.bounds, word[p], "right")) - 1
                        before = block.data[block.offsets[doc]:block.starts[word[p]]]
                        rows.append((batch.column(0)[block.row + doc].as_py(), int((before == ord("\n")).sum()),
                                     model.classes[best], float(-probability), float(-share)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()))],
                names=["doc_id", "line", "family", "probability", "template_share"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, line long, family string, probability double, template_share double")


def licence_report(docs: DataFrame) -> DataFrame:
    """Train on the corpus and list its licence notices."""
    return licence_notices(docs, train_notices(docs))
