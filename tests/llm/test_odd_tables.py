"""Every operator gives a defined result for empty tables and odd rows."""

import pytest
from pyspark.sql import functions as F

from attritionlab.llm.benchmark_leaks import benchmark_leaks, without_leaks
from attritionlab.llm.language import document_languages
from attritionlab.llm.licences import licence_report
from attritionlab.llm.mixing import mix_sources, mixture_report
from attritionlab.llm.near_duplicates import keep_one_per_group, near_duplicates
from attritionlab.llm.personal_data import personal_data_report
from attritionlab.llm.quality_model import quality_scores
from attritionlab.llm.quality_rules import keep_good, quality_report
from attritionlab.llm.repeated_passages import passage_report
from attritionlab.llm.secret_scan import mask_secrets, secret_report

PER_DOCUMENT = (mixture_report, personal_data_report, quality_report, document_languages, secret_report,
                near_duplicates, passage_report)
KEEP_COLUMNS = (mix_sources, keep_good, keep_one_per_group, mask_secrets)
# Names that the operators use themselves, so a clash would show.
CLASHING = ("row_key", "size", "key", "tick", "row", "failed", "n_words", "secrets", "component_id", "label")


@pytest.fixture(scope="module")
def odd(spark, make_docs):
    long_text = "word" * 40_000 + " " + "ab cd. " * 30_000
    docs = make_docs(["", None, " ", "a b c", long_text, "x" * 9, "12 34 5", "\n\n"]).union(
        spark.createDataFrame([(3, "a b c", None, None, None), (3, "a b c", None, None, None),
                               (None, "no id", None, None, None)],
                              "doc_id long, text string, lang string, source string, n_chars long"))
    return docs.select("*", *[F.lit("clash").alias(name) for name in CLASHING])


@pytest.mark.parametrize("operator", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_per_document(operator, odd):
    found = operator(odd)
    assert found.count() == odd.count()
    assert operator(odd.limit(0)).collect() == []


@pytest.mark.parametrize("operator", KEEP_COLUMNS, ids=lambda f: f.__name__)
def test_columns_are_kept(operator, odd):
    found = operator(odd)
    assert found.columns == odd.columns
    assert found.where("size <> 'clash'").count() == 0
    assert operator(odd.limit(0)).collect() == []


def test_models_and_reports_take_odd_tables(spark, odd):
    labels = spark.createDataFrame([(0, 1), (3, None), (4, 0)], "doc_id long, quality int")
    assert quality_scores(odd, labels).count() == odd.count()
    scores = [r.score for r in quality_scores(odd, labels.limit(0)).collect()]
    assert set(scores) == {0.5}
    assert licence_report(odd).collect() == []
    items = spark.createDataFrame([(1, None), (2, ""), (3, "a b c")], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(odd, items).collect()} == {3}
    assert without_leaks(odd, items).columns == odd.columns
    assert without_leaks(odd, items).where("doc_id = 3").count() == 0
    assert benchmark_leaks(odd, items.limit(0)).collect() == []
