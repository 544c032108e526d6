"""Quality rules, languages, toxicity and web pages on small made-up texts."""

from __future__ import annotations

import random

import pytest

from meterflow.llm.language import identify_language, learn_profiles
from meterflow.llm.quality import COUNTS, judge_quality, measure
from meterflow.llm.toxicity import _shared_counts, learn_toxicity, score_toxicity
from meterflow.llm.webpages import extract_text, learn_content_model, main_text

DOCS = "doc_id long, text string, lang string, source string, toxic int, score string"
SYLLABLES = {"xa": "ba ke lo mi".split(), "xb": "tru shë zzo pli".split(), None: "ba tru".split()}


def _text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(("xa", "xa", "xb"))
        text, toxic = _text(rng, lang, rng.randrange(60, 200)), int(i % 6 == 0)
        if toxic:
            text = text.replace(" ", " vilewort ", 2)
        if i % 50 == 7:
            text = text.replace(" ", "#$% ")
        rows.append((i, text, lang, f"s{i % 3}", toxic, ""))
    rows += [(1000, None, "xa", "s0", 0, ""), (1001, "", None, None, None, ""), (1002, "12 34 !", "xb", "s1", 1, "")]
    return spark.createDataFrame(rows + rows[-3:], DOCS).cache()


def test_counts():
    assert dict(zip(COUNTS, measure("É# b c\nx É# b c\n\nÉ# b c\n".encode()), strict=True)) == {
        "n_words": 10, "word_chars": 13, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 9, "n_lines": 3, "n_upper": 0,
    }
    assert measure(b"a a a a")[4] == 4 and measure(b"a b c d a b")[4] == 0 and measure(None) == (0,) * 7


def test_rules_reject_what_is_unusual_for_its_group(spark, docs):
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(rows) == 603
    for i, r in rows.items():
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        if not r.base_failed:
            assert r.kept == (i % 50 != 7)


def test_small_source_with_a_style_of_its_own_is_kept(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, "xa", 80), "xa", "prose", 0, "") for i in range(800)]
    rows += [(i, _text(rng, "xa", 80).replace(" ", " | ", rng.randrange(12, 20)), "xa", "tables", 0, "") for i in range(800, 950)]
    assert all(r.kept for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect())


def test_languages(spark, docs):
    found = identify_language(docs, learn_profiles(docs.where("doc_id % 2 = 0")))
    truth = {r.doc_id: r.lang for r in docs.collect()}
    rows = found.collect()
    assert len(rows) == 606 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == (truth[r.doc_id] if r.doc_id < 1000 else "und") for r in rows)
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark, docs):
    model = learn_toxicity(docs, docs.where("doc_id % 5 > 0"))
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 606 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.doc_id < 600 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 6 == 0) for r in unseen) >= 0.97 * len(unseen)
    assert {r.score for r in rows if r.doc_id >= 1000} == {0.0}
    assert learn_toxicity(docs, docs.where("toxic = 0")) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_copies_of_a_labelled_text_teach_once(spark, docs):
    copies = docs.where("doc_id = 6").crossJoin(spark.range(300)).select(docs.columns)
    once, often = learn_toxicity(docs, docs), learn_toxicity(docs, docs.union(copies))
    assert often.ratios == pytest.approx(once.ratios) and often.middle == pytest.approx(once.middle)


def test_shared_counts_have_every_word_of_the_corpus(spark, monkeypatch):
    monkeypatch.setattr("meterflow.llm.toxicity.MEMO_ENTRIES", 2)
    texts = spark.createDataFrame([("one two two",), ("Two three",), (None,)], "text string").selectExpr("binary(text) text")
    assert {bytes(r.word): r.texts for r in _shared_counts(texts).collect()} == {b"one": 1, b"two": 2, b"three": 1}


def test_pages(spark):
    article = "<h1>A  title</h1><p>Some &amp; more <b>bold</b>\n text.<p>Second&nbsp;block<ul><li>one<li>two</ul>"
    page = f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav><!-- <p>x</p> --><article>{article}</article><footer>(c) us</footer></body></html>"
    want = "A title\nSome & more bold text.\nSecond block\none\ntwo"
    pages = [(1, page), (2, None), (3, ""), (4, page[: page.index("<footer>") + 4]), (1, page), (5, "<div class='ad'>Buy this</div>")]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert sorted((r.page_id, r.text) for r in rows) == [(1, want), (1, want), (2, ""), (3, ""), (4, want), (5, "")]
    assert main_text("<" * 50_000 + "<div " * 20_000, learn_content_model()) == ""


def test_page_without_html5_elements():
    story = " ".join(["word"] * 60)
    page = f"<body><div id=menu><ul><li><a>x</a></li></ul></div><div class=content><p>{story}</p><p>End.</p></div><div class=comments><p>{story}</p></div></body>"
    assert main_text(page, learn_content_model()) == f"{story}\nEnd."


def test_text_outside_blocks_and_around_drawings_and_formulas():
    model, story = learn_content_model(), " ".join(["word"] * 60)
    assert main_text("Some text, <b>bold</b><br>and more", model) == "Some text, bold and more"
    assert main_text(f"<html><body>{story} <i>end</i></body></html>", model) == f"{story} end"
    assert main_text(f"<body><nav><a href=/x/>Home</a></nav>{story}<footer>(c) us</footer></body>", model) == story
    assert main_text("<a href=/x/>Home</a> <a href=/y/>About us</a>", model) == ""
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    page = f"<article><p>{story}<svg class='x'/> after</p><math/><p>{story}, so {formula}.</p><svg><text>no</text></svg></article>"
    assert main_text(page, model) == f"{story} after\n{story}, so x=2."


def test_elements_left_open():
    model, story = learn_content_model(), " ".join(["word"] * 60)
    assert main_text(f"<html><head><title>t</title><meta x><p>{story}</p><p>{story} end.</p>", model) == f"{story}\n{story} end."
    assert main_text(f"<article><p>{story}<svg><path d=x><g><text>no</text><p>{story} after</p></article>", model) == f"{story}\n{story} after"
    drawing = "<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg>"
    assert main_text(f"<article><p>{story} {drawing}end</p></article>", model) == f"{story} end"


def test_paragraphs_right_inside_the_page():
    model, story = learn_content_model(), " ".join(["word"] * 60)
    for start in ("", "<head><title>t</title>", "<html><head><title>t</title></head><body>"):
        page = f"{start}<h1>About it</h1><p>{story}</p><p>The end of it.</p>"
        assert main_text(page, model) == f"About it\n{story}\nThe end of it."
        menu = "<nav><ul><li><a href=/>Home</a></li></ul></nav>"
        assert main_text(f"{start}{menu}<p>{story}</p><footer><p>(c) us</p></footer>", model) == story


def test_linked_list_items_of_an_article_stay():
    model, story = learn_content_model(), " ".join(["word"] * 60)
    links = "<ul><li><a href=/x/>One link</a></li><li>and more</li></ul>"
    page = f"<body><nav>{links}</nav><article><p>{story}</p>{links}<p>{story}</p></article><aside>{links}</aside><footer>(c)</footer></body>"
    assert main_text(page, model) == f"{story}\nOne link\nand more\n{story}"


def test_a_language_known_mostly_from_copies_of_one_text(spark):
    rng = random.Random(2)
    texts = [(i, _text(rng, lang, 80), lang, None, None, "") for i, lang in enumerate(["xa", "xb"] * 60)]
    copied = spark.range(1_000_000).selectExpr("id doc_id", "'zzo pli' text", "'xb' lang", "'' source", "0 toxic", "'' score")
    profiles = learn_profiles(spark.createDataFrame(texts, DOCS).union(copied), per_language=50)
    assert set(profiles) == {"xa", "xb"}
    found = identify_language(spark.createDataFrame(texts, DOCS), profiles)
    assert {(r.doc_id, r.lang_pred) for r in found.collect()} == {(t[0], t[2]) for t in texts}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert judge_quality(none).count() == 0 and learn_profiles(none) == {} and learn_toxicity(none, none) is None
    assert identify_language(none, {}).count() == score_toxicity(none, None).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
