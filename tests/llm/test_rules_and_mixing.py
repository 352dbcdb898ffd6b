"""Quality rules and the source mixture against plain computations."""

import re
from collections import Counter

import pytest

from attritionlab.llm.mixing import mix_sources, mixture_report
from attritionlab.llm.quality_rules import ablations, keep_good, quality_report, rule_ledger
from plain_words import words


def measures(text):
    text = text or ""
    found, seen, repeated_lines = words(text), set(), 0
    for line in text.split("\n"):
        if words(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))


def test_quality_measures(make_docs, copies):
    texts = [*copies, "a b c a b c\na b c\n a b c\na b c", "é # ü\r\n# \x0b$", "spam spam " * 40]
    for row in quality_report(make_docs(texts)).collect():
        expected = measures(texts[row.doc_id])
        assert tuple(row)[1:6] == expected
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert row.base_failed == failed
        assert not (failed and row.kept)


def test_ablations_count_documents_that_only_one_rule_rejects(make_docs, copies):
    docs = make_docs([*copies, "# " * 60, "few words"])
    kept = keep_good(docs).count()
    found = {r.rule: r for r in ablations(rule_ledger(docs)).collect()}
    assert found["few_words"].failed_alone > 0
    assert kept + sum(r.failed_alone for r in found.values()) <= docs.count()


def fair_targets(sizes, weights, budget, repeats):
    """Share the budget by weight, stop full sources, share the rest again."""
    target, open_sources = {s: 0.0 for s in sizes}, set(sizes)
    while open_sources:
        left = budget - sum(target[s] for s in sizes if s not in open_sources)
        total = sum(weights[s] for s in open_sources)
        share = {s: left * weights[s] / total for s in open_sources}
        full = {s for s in open_sources if share[s] > repeats * sizes[s]}
        target.update({s: repeats * sizes[s] if s in full else share[s] for s in open_sources})
        if not full:
            break
        open_sources -= full
    return target


def test_mixture_meets_its_targets(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr(
        "doc_id", "text", "case when doc_id % 50 = 0 then null when doc_id % 3 = 0 then 's0' "
                          "when doc_id % 97 = 1 then 's1' else concat('t', doc_id % 4) end as source")
    rows = mixture_report(docs).collect()
    assert sorted(rows) == sorted(mixture_report(docs.repartition(5)).collect())
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    sizes, taken = Counter(), Counter()
    for row in rows:
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        assert row.taken <= 3 * row.size
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets = fair_targets(sizes, weights, sum(sizes.values()), 3)
    largest = max(r.size for r in rows)
    for row in rows:
        assert row.target == pytest.approx(targets[source[row.doc_id]])
        assert row.source_size == sizes[source[row.doc_id]]
    assert all(abs(taken[s] - targets[s]) <= largest for s in sizes)
    mixture = mix_sources(docs)
    assert mixture.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixture.select("text").collect()) == sum(taken.values())


def test_a_source_with_one_document_near_its_target_is_taken(spark):
    texts = [("a", "word " * 1000)] + [("b", "word " * 10)] * 39 + [("b", "word " * 7)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in mixture_report(docs).collect()}
    assert taken[0] == 1000
    assert abs(sum(taken.values()) - taken[0] - 1397 * 2 / 7) <= 5
