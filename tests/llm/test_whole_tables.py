"""Every operator on empty tables, null and odd texts, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

from flowmetry.llm import decontamination, html_extraction, language_id, pii, quality_classifier, quality_rules, secret_scan, simhash_dedup, source_mixing, substring_dedup, token_counts

from .samples import COLUMNS, odd_documents


def _benchmark(spark):
    return spark.createDataFrame([(1, "one"), (2, None), (None, "same words same words"), (2, "")], "item_id int, text string")


SAME_ROWS = {
    "tokens": lambda spark, docs: token_counts.count_tokens(docs),
    "matches": lambda spark, docs: decontamination.find_matches(spark, docs, _benchmark(spark)),
    "html": lambda spark, docs: html_extraction.extract_text(docs, page="text", into="main"),
    "personal data": lambda spark, docs: pii.mask_personal_data(docs),
    "secrets": lambda spark, docs: secret_scan.scan(docs),
    "passages": lambda spark, docs: substring_dedup.remove_repeats(spark, docs),
    "no model": lambda spark, docs: quality_classifier.score(spark, docs, None),
    "near copies": lambda spark, docs: simhash_dedup.near_duplicates(spark, docs),
    "rules": lambda spark, docs: quality_rules.judged(spark, docs),
    "language": lambda spark, docs: language_id.identify(spark, docs, None),
}


@pytest.mark.parametrize("name", SAME_ROWS)
def test_each_row_has_one_result(spark, name):
    docs = odd_documents(spark)
    result = SAME_ROWS[name](spark, docs).select("doc_id").collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in result) == sorted((r.doc_id is None, r.doc_id) for r in docs.select("doc_id").collect())
    assert SAME_ROWS[name](spark, docs.limit(0)).count() == 0


FILTERS = {
    "near copies": simhash_dedup.remove_near_duplicates,
    "rules": quality_rules.remove_poor_texts,
    "benchmark": lambda spark, docs: decontamination.remove_contaminated(spark, docs, _benchmark(spark)),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns(spark, name):
    docs = odd_documents(spark)
    kept = FILTERS[name](spark, docs)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).count() == 0
    assert FILTERS[name](spark, spark.createDataFrame([], COLUMNS)).count() == 0


def test_mix_of_odd_documents(spark):
    docs = odd_documents(spark)
    mixed = source_mixing.mix(spark, docs, domain=F.lit("all"), epochs=1)
    assert set(mixed.columns) == set(docs.columns)
    assert mixed.where("doc_id = 8").count() == 1
    assert source_mixing.mix(spark, docs.limit(0), domain=F.lit("all")).count() == 0


@pytest.mark.parametrize(("name", "find"), [
    ("personal_data", lambda spark, docs: pii.find_personal_data(docs)), ("matches", lambda spark, docs: decontamination.find_matches(spark, docs, _benchmark(spark))),
    ("secrets", lambda spark, docs: secret_scan.scan(docs)), ("language", lambda spark, docs: language_id.identify(spark, docs, None))])
def test_result_replaces_a_column_of_its_name(spark, name, find):
    found = find(spark, odd_documents(spark).withColumnRenamed("stats", name))
    assert found.columns.count(name) == 1 and found.where(F.col(name).isNull()).count() == 0
