"""Removal of repeated byte strings against brute force."""

import hashlib
import random

import pytest

from attritionlab.llm import repeated_bytes as rb


def expected(rows):
    first, out = {}, []
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 99) if i is not None else ():
            key = data[at:at + 100]
            first[key] = min(first.get(key, (i, at)), (i, at))
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99) if i is not None else ():
            if first[data[at:at + 100]] < (i, at):
                gone[at:at + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), sum(1 for r in bytes(gone).split(b"\0") if r),
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def reported(docs):
    return sorted(map(tuple, rb.repeated_bytes_report(docs).collect()), key=str)


@pytest.mark.parametrize("group", [500, 2], ids=["one group each", "several groups"])
def test_copies_and_passages(make_docs, copies, monkeypatch, group):
    monkeypatch.setattr(rb, "GROUP", group)
    rng = random.Random(3)
    texts = copies + ["ä" * 300, "ab" * 400, "x" * 99, "x" * 100, "x" * 101, copies[0][:250] + copies[1][40:400]]
    for _ in range(30):
        base = rng.choice(copies[:12]) or ""
        at = rng.randrange(200)
        texts.append(f"{rng.random()} " + base[at:at + rng.randrange(90, 260)] + f" {rng.random()}")
    rng.shuffle(texts)
    assert reported(make_docs(texts)) == expected(list(enumerate(texts)))


def test_a_common_phrase_costs_a_few_rows_a_text(make_docs, monkeypatch):
    rng = random.Random(5)
    phrase, other = ("".join(rng.choices("abcdefgh ", k=k)) for k in (95, 130))
    texts = ["".join(rng.choices("stuvwxyz ", k=150)) + (other if i % 20 == 0 else phrase)
             + "".join(rng.choices("stuvwxyz ", k=150)) for i in range(200)]
    written, rows = rb._written, []

    def counted(table):
        out = written(table)
        rows.append(out.count())
        return out

    monkeypatch.setattr(rb, "GROUP", 5)
    monkeypatch.setattr(rb, "_written", counted)
    assert reported(make_docs(texts)) == expected(list(enumerate(texts)))
    assert max(rows) < 5 * len(texts)


def test_levels_merge_when_equal(spark, make_docs, copies):
    texts = [t for t in copies if t]
    index = rb.SuffixIndex(spark)
    docs = make_docs(texts).selectExpr("doc_id", "cast(text as binary) as text")
    for k in range(6):
        index.add(docs.where(f"doc_id * 6 >= {k * len(texts)} and doc_id * 6 < {(k + 1) * len(texts)}"))
    assert [size for size, _ in index.levels] == [4, 1, 1]
    assert sorted(index.entries().collect()) == sorted(rb.suffix_array(docs).collect())


def test_odd_rows(spark, copies):
    text = copies[0] * 2
    rows = [(5, text), (5, text), (None, text), (None, None), (6, None), (6, ""), (7, text[:150]), (7, "é" * 60)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, place string")
    assert reported(docs) == expected(rows)
    assert rb.repeated_bytes_report(docs.limit(0)).collect() == []
    long = spark.createDataFrame([(1, "".join(chr(97 + i * i % 23) for i in range(1_500_000)))], "doc_id long, text string")
    assert [r.n_bytes - r.n_removed for r in rb.repeated_bytes_report(long).collect()] == [23]
