"""The filter audit and vector codes against plain recomputation."""

import hashlib
from itertools import permutations

import numpy as np
import pytest

from attritionlab.llm import vector_codes as codes
from attritionlab.llm.filter_audit import filter_audit
from plain_words import words


def failures(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        found = words(text)
        capitals = sum("A" <= c <= "Z" for c in text)
        yield {name for name, fails in {
            "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
            "C": 100 * capitals > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and first[text] < i}.items() if fails}


def expected_audit(rows, labels):
    failed, out = list(failures(rows)), {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [(f, *labels.get(i, (0, 0))) for (i, _, lang), f in zip(rows, failed) if (lang or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [x for x in own if name in x[0] and not x[0] & before]
                removals[name] += len(removed)
                out[part, order, step] = [
                    sum(not x[0] & {*before, name} for x in own), len(removed),
                    sum(name in x[0] for x in own) - len(removed), sum(x[0] == {name} for x in own),
                    sum(x[1] == 1 for x in removed), sum(x[2] == 1 for x in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return out


def test_every_order_of_filters(spark):
    long = " ".join(f"w{i}" for i in range(210))
    texts = [long, long, long + " #", "same " * 250, "short", "short", "A B C", None, "", long.upper(), "é|" * 3,
             long + " x", long]
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    rows += [(3, "same " * 250, "en"), (None, "short", "de"), (None, "no id " + long, "")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 12)] + [(2, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, failed string")
    found = filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    known = {i: (q, t) for i, q, t in labels[:12]} | {2: (0, 1)}
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected_audit(rows, known)
    assert len(found) == 3 * 120 * 5
    assert filter_audit(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def plain_codes(rows, rounds=2):
    usable = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    parts = np.array([np.floor(np.array(v) * 256) for _, v, _ in usable]).astype(int).reshape(len(usable), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def assign():
        return np.array([((parts[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(16)])
    for _ in range(rounds):
        owner = assign()
        for p in range(16):
            for k in set(owner[p].tolist()):
                own = parts[owner[p] == k, p]
                books[p, k] = own.sum(axis=0) // len(own)
    owner = assign()
    errors = sum(((parts[:, p] - books[p][owner[p]]) ** 2).sum(axis=1) for p in range(16))
    labels = [label for *_, label in usable]
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in owner[:, n]), int(errors[n]),
                int(sum(e for e, other in zip(errors, labels) if other == label)), digest)
            for n, (i, _, label) in enumerate(usable)}


@pytest.mark.parametrize("rows,spread", [(3000, 0.0), (700, 0.02), (20, 0.1)], ids=["even", "clusters", "few rows"])
def test_codes(spark, monkeypatch, rows, spread):
    monkeypatch.setattr(codes, "CHUNK", 500)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 32)) * 0.2
    values = centres[rng.integers(0, 30, rows)] + rng.normal(size=(rows, 32)) * spread if spread else (
        rng.normal(size=(rows, 32)) * 0.2)
    data = [(i, [float(x) for x in np.float32(v)], None if i % 7 == 0 else i % 4) for i, v in enumerate(values)]
    data = [(i, data[5][1], label) if i % 3 == 0 else (i, v, label) for i, v, label in data]  # a common vector
    data += [(-1, None, 1), (-2, [float("nan")] * 32, 1), (-3, [float("inf")] * 32, 1), (-4, [None] + [0.0] * 31, 1)]
    table = spark.createDataFrame([(*r, "clash") for r in data],
                                  "vec_id long, embedding array<float>, label int, error string").repartition(3)
    found = codes.compression_report(table).collect()
    assert {r.vec_id: tuple(r[1:]) for r in found} == plain_codes(data)
    assert len(found) == rows


def test_codes_of_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    assert codes.compression_report(spark.createDataFrame([], kind)).collect() == []
    rows = [(1, [1e30] * 20, None), (1, [1e30] * 20, None), (None, [0.5], 3), (2, [], 3)]
    assert codes.compression_report(spark.createDataFrame(rows, kind)).count() == 4
