"""Trained models: held-out accuracy, and leaks of benchmark items."""

import os
import random

import numpy as np

from attritionlab.llm import benchmark_leaks as leaks
from attritionlab.llm.benchmark_leaks import benchmark_leaks, without_leaks
from attritionlab.llm.language import document_languages
from attritionlab.llm.licences import licence_report
from attritionlab.llm.quality_model import quality_scores


def table(spark, name, size="sf0.01"):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{size}/{name}.parquet")


def test_language_of_held_out_documents(spark):
    docs = table(spark, "documents")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = document_languages(docs).collect()
    held_out = [r for r in found if r.held_out]
    assert len(found) == len(truth) and 0.15 < len(held_out) / len(found) < 0.35
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_of_held_out_documents(spark):
    labels = {r.doc_id: r.quality for r in table(spark, "labels", "sf0.1").collect()}
    found = quality_scores(table(spark, "documents", "sf0.1"), table(spark, "labels", "sf0.1")).collect()
    held_out = [r for r in found if r.held_out and r.doc_id in labels]
    good = np.array([r.score for r in held_out if labels[r.doc_id] == 1])
    poor = np.array([r.score for r in held_out if labels[r.doc_id] == 0])
    assert (good[:, None] > poor).mean() > 0.95
    assert all(r.predicted == int(r.score >= 0.3) for r in found)


def test_licence_notices(spark, make_docs):
    """The notices are made up for the test."""
    rng = random.Random(3)
    other = [" ".join(rng.choices("the cat sat on a mat and was licensed to drive".split(), k=12)) for _ in range(300)]
    texts = [*other, "intro\n\nReleased under the MIT License.\nend", "License: Apache-2.0",
             "text\nThis work is licensed under the GNU General Public License, version 3."]
    found = {(r.doc_id, r.line): r.family for r in licence_report(make_docs(texts)).collect()}
    assert found == {(300, 2): "MIT", (301, 0): "Apache", (302, 1): "GPL"}


def test_short_and_wrapped_licence_notices(spark, make_docs):
    """The notices are made up for the test."""
    rng = random.Random(4)
    other = [" ".join(rng.choices("the cat sat on a mat under the tree and was licensed to drive".split(), k=12))
             for _ in range(300)]
    texts = ["Released under the GNU General Public License.", "Licensed under GPLv3.", "License: MIT",
             "Copyright\n\nThis program is free software: you can redistribute it and/or modify\n"
             "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation.",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
             "the cat sat\non a mat. Released under the Mozilla\nPublic License, version 2.0.\nthe cat sat",
             "Released under the Mozilla\n\nPublic hearing"]
    found = {(r.doc_id, r.line): r.family for r in licence_report(make_docs([*texts, *other])).collect()}
    assert found == {(0, 0): "GPL", (1, 0): "GPL", (2, 0): "MIT", (3, 3): "GPL", (4, 0): "BSD", (5, 1): "MPL"}


def test_benchmark_items_are_found_in_place(spark, make_docs):
    rng = random.Random(5)

    def text(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))

    items = [text(n) for n in (12, 30, 60, 3)]
    changed = items[2].split()
    changed[30] = "different"
    docs = [text(200), text(50) + " " + items[0] + " " + text(9), items[1].upper() + "!", "x. " + " ".join(changed),
            " ".join(items[2].split()[:25]), text(5) + " " + items[3], None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(make_docs(docs), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2)}
    assert found[1, 0].start_word == 50 and found[1, 0].similarity == 1
    assert 0.8 <= found[3, 2].similarity < 1
    assert sorted(r.doc_id for r in without_leaks(make_docs(docs), benchmark).collect()) == [0, 4, 5, 6]


def test_leaks_do_not_depend_on_repeated_items_or_groups(spark, make_docs, monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(50)]
    near = [*words[:49], "other"]
    docs = make_docs(["before " + " ".join([*words[:25], "changed", *words[26:]]) + " after"])
    items = [" ".join(words)] * 5 + [" ".join(near)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted(benchmark_leaks(docs, benchmark).collect())
    assert [r.item_id for r in found] == [0, 1, 2, 3, 4]
    assert without_leaks(docs, benchmark).count() == 0
    monkeypatch.setattr(leaks, "ITEM_GROUP", 3)
    assert sorted(benchmark_leaks(docs, benchmark).collect()) == found


def test_a_language_with_blank_texts_only_is_left_out(spark):
    rows = [(i, "der Hund und die Katze laufen " * 3, "de") for i in range(20)]
    blank = [(i, " " * (i % 3), "xx") for i in range(20, 40)]
    for docs, expected in ((rows + blank, {"de", "und"}), (blank, {"und"})):
        found = document_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()
        assert {r.lang_pred for r in found} == expected
