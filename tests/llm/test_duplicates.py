"""Near duplicates, repeated passages and components against brute force."""

import hashlib
from itertools import combinations

import pytest

from attritionlab.llm import near_duplicates as near
from attritionlab.llm import repeated_passages as passages
from attritionlab.llm.components import connected_components
from plain_words import lower, words


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def groups(n, links):
    parent = list(range(n))
    for a, b in links:
        a, b = find(parent, a), find(parent, b)
        parent[max(a, b)] = min(a, b)
    return [find(parent, i) for i in range(n)]


def expected_groups(texts, percent):
    sets = []
    for text in texts:
        found = words(lower(text))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return [len(s) for s in sets], groups(len(sets), links)


@pytest.mark.parametrize("group_rows", [2000, 4], ids=["whole groups", "dealt over tasks"])
@pytest.mark.parametrize("percent", [85])
def test_near_duplicates(make_docs, copies, monkeypatch, group_rows, percent):
    monkeypatch.setattr(near, "GROUP_ROWS", group_rows)
    sizes, component = expected_groups(copies, percent)
    found = sorted(near.near_duplicates(make_docs(copies), percent).collect())
    assert [(r.n_shingles, r.component_id) for r in found] == list(zip(sizes, component))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_match_threshold_misses_almost_nothing():
    assert near.needed_matches(1.0) == near.COORDINATES
    assert 20 < near.needed_matches(0.8) < near.needed_matches(0.9) < near.COORDINATES


@pytest.mark.parametrize("frequent", [1000, 2], ids=["joined", "frequent anchors"])
def test_repeated_passages(make_docs, copies, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT_ROWS", frequent)
    first, expected = {}, []
    for i, text in enumerate(copies):
        found = words(text)
        cut = set()
        for k in range(len(found) - 49):
            if first.setdefault(tuple(found[k:k + 50]), i) < i:
                cut.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(found) if k not in cut)
        expected.append((i, len(found), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    assert [tuple(r) for r in sorted(passages.passage_report(make_docs(copies)).collect())] == expected


@pytest.mark.parametrize("frequent", [1000, 1], ids=["joined", "frequent anchors"])
def test_passages_whose_hashes_agree_in_half_their_bits_differ(make_docs, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT_ROWS", frequent)
    common = " ".join(f"common{i}" for i in range(49))
    docs = make_docs([f"{common} end13182", f"{common} end398279"])
    assert [r.n_removed for r in passages.passage_report(docs).collect()] == [0, 0]


def test_only_anchors_that_occur_again_are_compared(make_docs, monkeypatch):
    compared, extended = [], passages._extended
    monkeypatch.setattr(passages, "_extended", lambda posted: compared.append(posted.count()) or extended(posted))
    texts = [" ".join(f"word{i}x{k}" for k in range(300)) for i in range(40)]
    texts.append("new " + texts[7])
    assert [r.doc_id for r in passages.passage_report(make_docs(texts)).where("n_removed > 0").collect()] == [40]
    assert 0 < compared[0] < 100


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 95), (7, 300)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90, 95: 90, 300: 0}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
