"""Stages of the corpus preparation on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline as corpus

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], DOCS)


def _left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


@pytest.mark.parametrize("label", [None, "xa"])
def test_texts_with_letters_stay_without_languages_to_learn(spark, label):
    # document 6 is held out, so its label teaches nothing
    docs = _docs(spark, [(1, "some text", None), (2, "école", None), (3, "12 !", None), (6, "words", label), (5, None, None)])
    assert _left(corpus.known_language(spark, docs, "")) == [(1, "some text"), (2, "école"), (6, "words")]


def test_language_stage_judges_each_text_by_itself(spark):
    rows = [(1, "some text", "xa"), (None, "more text", "xa"), (None, "12", "xa"), (2, "34", "xa"), (2, "last text", "xa")]
    found = _left(corpus.known_language(spark, _docs(spark, rows), ""))
    assert found == sorted([(1, "some text"), (None, "more text"), (2, "last text")], key=repr)


def test_one_document_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [
        *[(5, one), (5, one), (None, one), (3, one + " end")],
        *[(5, two), (None, three), (None, three), (None, three + " end")],
    ]
    found = _left(corpus.distinct_documents(spark, _docs(spark, [(*r, "xa") for r in rows]), ""))
    assert found[:-1] == [(3, one + " end"), (5, two)] and len(found) == 3
    assert found[-1][0] is None and found[-1][1].startswith(three)


def test_benchmark_stage_judges_each_text_by_itself(spark, tmp_path):
    passage = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {passage}"), (1, "clean"), (None, "clean too"), (None, passage)]
    found = _left(corpus.without_benchmarks(spark, _docs(spark, [(*r, "xa") for r in rows]), str(tmp_path)))
    assert found == [(1, "clean"), (None, "clean too")]
