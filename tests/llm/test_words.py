"""Spelling variants, ranked search and the compression classifier on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from meterflow.llm.common import labelled_texts
from meterflow.llm.compression import learn_quality, score_quality
from meterflow.llm.search import rank_documents, terms_of
from meterflow.llm.spelling import SlicedIndex, usual_forms, word_counts

DOCS = "doc_id long, text string, item string"


def _edited(rng, word, letters="abé"):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]])


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 12))) for _ in range(150)}
    words |= {_edited(rng, w) for w in sorted(words) for _ in range(3)} - {""}
    return {w: rng.choice((1, 1, 2, 9, 20, 400)) for w in sorted(words)}


def test_sliced_index(vocabulary):
    words = list(vocabulary)
    index = SlicedIndex(words)
    for w in words:
        found = [words[i] for i in index.near(w)]
        assert len(found) == len(set(found)) and set(found) == {x for x in words if _one_edit(w, x)}


@pytest.mark.parametrize("indexed", [4096, 3])
def test_usual_forms_equal_brute_force(spark, vocabulary, indexed, monkeypatch):
    monkeypatch.setattr("meterflow.llm.spelling.INDEXED", indexed)
    form, near = {}, {w: [x for x in vocabulary if _one_edit(w, x)] for w in vocabulary}
    for w, n in vocabulary.items():
        best = min(near[w], key=lambda x: (-vocabulary[x], x), default=None)
        form[w] = best if best and vocabulary[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = usual_forms(spark.createDataFrame(list(vocabulary.items()), "word string, n long")).collect()
    want = [(w, form[w], root(w), n, len(near[w]), vocabulary.get(form[w])) for w, n in vocabulary.items()]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert any(form[form[w]] for w in form if form[w])  # some forms have a form themselves


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr("meterflow.llm.spelling.MEMO_ENTRIES", 2)
    texts = ["Élément, élément ÉLément", "Seventh seventh2seventh sixths", None, "", "x" * 100_000, "once-only-seven-letters", "SEVENTH×Letters"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    often = {"Élément": 2, "seventh": 3}
    assert {r.word: r.n for r in word_counts(docs).collect()} == often
    rare = {"élément": 1, "x" * 100_000: 1, "letters": 1, "seventh×letters": 1}  # × lies among the letters from U+00C0
    assert {r.word: r.n for r in word_counts(docs, least_count=1).collect()} == often | rare


def _ranking(docs, queries, k):
    counts = [(i, Counter(terms_of(t.encode() if t else None))) for i, t in docs]
    full = [c for _, c in counts if c]
    n_docs, n_terms = len(full), sum(sum(c.values()) for c in full)
    holding, out = Counter(t for c in full for t in c), []
    for item in {i for i, _ in queries}:
        terms = {t for i, text in queries if i == item for t in terms_of(text.encode() if text else None)}
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms & c.keys()
            )
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("at_once", [8192, 200])
def test_ranking_equals_brute_force(spark, at_once, monkeypatch):
    monkeypatch.setattr("meterflow.llm.search.TERMS_AT_ONCE", at_once)
    monkeypatch.setattr("meterflow.llm.search.FIRST_LOOK", 2)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Then"]

    def text(n):
        return ", ".join(rng.choice(words[: rng.randrange(1, len(words))]) for _ in range(n))

    docs = [(i, text(rng.randrange(1, 40))) for i in range(2500)]
    docs += docs[:30] + [(None, docs[5][1]), (3000, None), (3001, ""), (3002, "?! -"), (3003, "w1 " * 50_000)]
    docs += [(i, "w59 then") for i in range(4000, 4100)]  # more equal scores than ranks
    queries = [(f"q{i}", text(rng.randrange(1, 15))) for i in range(40)] + [("q1", "w7 w8"), ("none", None), ("odd", "..."), ("rare", "W59 unseen"), (None, "é w3")]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS).repartition(3)
    found = rank_documents(rows, spark.createDataFrame(queries + queries[:3], "item_id string, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == _ranking(docs, queries, 7)


def test_search_without_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a b", None)], DOCS), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert rank_documents(docs, queries.limit(0)).count() == rank_documents(docs.limit(0), queries).count() == 0


def _quality_rows(n):
    rng = random.Random(5)
    syllables = "ba ke lo mi tru pli zo ne".split()
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(60, 300))]
        good = int(i % 4 > 0)
        text = " ".join(words) if good else rng.choice((" | ".join(words), " ".join(words[:2] * len(words)), "!! ".join(words).upper()))
        rows.append((i, text, good))
    return rows


def test_quality_on_unseen_texts(spark):
    rows = _quality_rows(1200)
    odd = [(2000, None, 1), (2001, "", 0), (None, "x", 1), (2002, "ba " * 200_000, None)]
    table = spark.createDataFrame(rows + odd + odd, "doc_id long, text string, quality int")
    labels = table.where("doc_id % 5 > 0").select("doc_id", "quality").distinct()
    model = learn_quality(labelled_texts(table, labels, "quality", 600))
    found = score_quality(table, model).collect()
    assert len(found) == 1208 and all(0 <= r.score <= 1 for r in found)
    truth = {i: good for i, _, good in rows}
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 1200 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    assert learn_quality(labelled_texts(table, labels.where("quality = 1"), "quality", 600)) is None
    assert {r.score for r in score_quality(table, None).collect()} == {0.5}
    assert learn_quality(labelled_texts(table.limit(0), labels, "quality", 600)) is None


def test_few_texts_still_make_a_model(spark):
    table = spark.createDataFrame([(i, f"{i} some text", i % 2) for i in range(24)], "doc_id long, text string, quality int")
    assert score_quality(table, learn_quality(labelled_texts(table, table, "quality", 600))).count() == 24


def test_labelled_texts_are_bounded_and_count_copies_once(spark):
    rows = [(i, "copy", 1) for i in range(500)] + [(500 + i, f"text {i}", 1) for i in range(40)] + [(900, "bad", 0), (901, None, 0), (None, "x", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = labelled_texts(table.drop("label"), table.drop("text"), "label", 10).collect()
    assert Counter(r.label for r in found) == {1: 10, 0: 1}
    assert len({bytes(r.text) for r in found}) == 11 and {r.weight for r in found if r.label} == {4.1}
