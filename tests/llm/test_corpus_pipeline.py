"""The stages from documents to tokens, on null ids, repeated rows, odd texts and no rows at all."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house and the garden are with their trees in that street where we walk every day"
GERMAN = "das haus und der garten mit den bäumen stehen in dieser straße durch die wir täglich gehen"


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(k, text, lang, "web", len(text) if text else None) for k, text, lang in rows], SCHEMA)


def texts_after(stage, spark, rows: list[tuple], folder: str = "") -> Counter:
    given = documents(spark, rows)
    kept = stage(spark, given, folder)
    assert kept.columns == given.columns
    return Counter((r.doc_id, r.text) for r in kept.collect())


def test_documents_without_a_language_go(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (2, GERMAN, "de"), (None, ENGLISH, None), (3, None, "en"), (4, "", "en"), (5, "12 + 3", None)]
    kept = texts_after(corpus_pipeline.keep_languages, spark, rows)
    assert kept == Counter([(1, ENGLISH), (2, GERMAN), (2, GERMAN), (None, ENGLISH)])


def test_one_document_of_each_group_stays(spark):
    near = ENGLISH * 4 + " and more"
    rows = [(5, ENGLISH * 4, "en"), (7, near, "en"), (9, GERMAN, "de"), (9, GERMAN, "de"), (10, GERMAN, "de"), (11, None, None), (12, "", None), (13, "two words", None)]
    kept = texts_after(corpus_pipeline.keep_one_of_each_group, spark, rows)
    assert kept == Counter([(5, ENGLISH * 4), (9, GERMAN), (11, None), (12, ""), (13, "two words")])


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    items = spark.createDataFrame([(1, ENGLISH), (2, None)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "before " + ENGLISH.upper() + " after", "en"), (2, GERMAN, "de"), (None, GERMAN, "de"), (3, None, None), (4, "", None)]
    kept = texts_after(corpus_pipeline.drop_benchmark_leaks, spark, rows, str(tmp_path))
    assert kept == Counter([(2, GERMAN), (None, GERMAN), (3, None), (4, "")])


def test_secrets_are_masked_and_all_documents_stay(spark):
    """The credential is made up."""
    secret = "the token = abcdef-123456-XYZ, and"
    rows = [(1, secret, "en"), (1, secret, "en"), (None, secret, "en"), (2, None, None), (3, "", None), (4, ENGLISH, "en")]
    kept = texts_after(corpus_pipeline.hide_secrets, spark, rows)
    masked = "the [SECRET], and"
    assert kept == Counter([(1, masked), (1, masked), (None, masked), (2, None), (3, ""), (4, ENGLISH)])


def test_tokens_decode_to_the_text(spark):
    rows = [(1, GERMAN, "de"), (1, GERMAN, "de"), (None, ENGLISH, "en"), (2, None, None), (3, "", None)]
    found = corpus_pipeline.tokenize(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((k, text or "") for k, text, _ in rows)
    assert all((r.n_tokens > 0) == bool(r.text) and len(r.token_ids) == 4 * r.n_tokens for r in found)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_no_documents(spark, small_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, documents(spark, []), small_dir).count() == 0


def test_the_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r.text and r.n_tokens for r in found)
    assert len({r.text for r in found}) == len(found)
