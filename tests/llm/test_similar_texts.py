"""Near duplicates, repeated lines and benchmark passages against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from meterflow.llm.decontamination import find_contamination
from meterflow.llm.lines import drop_repeated_lines
from meterflow.llm.minhash import near_duplicates

DOCS = "doc_id long, text string, kept string"  # ``kept`` clashes with a result's name


def _words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Documents with edited copies, repeats, and odd rows."""
    rng = random.Random(5)
    out = []
    for _ in range(12):
        base = _words(rng, rng.randrange(30, 120))
        out.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
            out.append(" ".join(copy))
    long = " ".join(_words(rng, 20_000))
    odd = [None, "", " \t\n", "one two", "One TWO", "one", long, long + " end", "ÉCOLE école", out[0]]
    return list(enumerate(out + odd))


def _groups(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, texts, size):
    docs = spark.createDataFrame([(i, t, "no") for i, t in texts], DOCS).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=size).collect()}
    assert found == _groups(texts, size, 80)


def test_large_family_is_compared_block_against_block(spark, monkeypatch, texts):
    monkeypatch.setattr("meterflow.llm.minhash.BLOCK", 3)
    docs = spark.createDataFrame([(i, t, "no") for i, t in texts], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=4).collect()}
    assert found == _groups(texts, 4, 80)


def test_near_copies_of_one_text_are_compared_with_their_leader_only(spark, monkeypatch):
    monkeypatch.setattr("meterflow.llm.minhash.BLOCK", 10)
    monkeypatch.setattr("meterflow.llm.minhash.linked_pairs", lambda sets, similarity: 1 / 0)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], "x", *base[i + 1 :]]), "") for i in range(100)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 100


def test_null_ids_and_repeated_rows_of_near_duplicates(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(3, text, ""), (3, text, ""), (None, text, ""), (2, text, ""), (2, "other words", "")], DOCS)
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert rows == [(0, 3, 2), (2, 1, 2), (2, 3, 2), (3, 3, 2), (3, 3, 2)]


def _within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    if abs(len(a) - len(b)) != 1:
        return False
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    bases = [_words(rng, n) for n in (6, 7, 8, 9, 30) for _ in range(5)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(1, 7)):
            line = list(rng.choice(bases)) if rng.random() < 0.6 else _words(rng, rng.randrange(0, 12))
            for _ in range(rng.choice((0, 1, 1, 2))):
                if line:
                    at, kind = rng.randrange(len(line)), rng.randrange(3)
                    line[at : at + (kind > 0)] = [f"y{rng.randrange(99)}"] * (kind < 2)
            lines.append(rng.choice(" \t").join(line) + rng.choice(("", " ")))
        docs.append((i, "\n".join(lines), ""))
    docs += [(60, None, ""), (61, "", ""), (62, "\n\n", ""), (63, docs[0][1], ""), (64, "a b\na b", "")]
    earlier, want = [], {}
    for i, text, _ in docs:
        rest = []
        for line in (text or "").split("\n"):
            w = line.split()
            repeated = w in earlier or (len(w) >= 6 and any(len(e) >= 6 and _within_one_edit(w, e) for e in earlier))
            if w:
                earlier.append(w)
            if not repeated:
                rest.append(line)
        want[i] = None if text is None else "\n".join(rest)
    found = drop_repeated_lines(spark.createDataFrame(docs, DOCS).repartition(4))
    assert found.columns == ["doc_id", "text", "kept", "n_lines", "n_dropped"]
    rows = found.collect()
    assert {r.doc_id: r.text for r in rows} == want
    assert sum(r.n_dropped for r in rows) > 20


def test_short_lines_go_only_if_repeated_exactly(spark):
    docs = [(1, "All rights reserved.\n\nfirst", ""), (2, "second\n\nAll  rights reserved.", ""), (3, "No rights reserved.", "")]
    rows = drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.text for r in rows} == {1: docs[0][1], 2: "second\n", 3: docs[2][1]}


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    items = [(k, " ".join(_words(rng, n))) for k, n in enumerate((25, 10, 4, 12, 1))] + [(9, None), (10, "!?"), (None, "w1 w2")]
    docs = []
    for i in range(80):
        words = _words(rng, rng.randrange(0, 60))
        passage = rng.choice(items[:5])[1].upper().split()
        cut = rng.randrange(len(passage))
        words[5:5] = passage[cut if rng.random() < 0.5 else 0 :]
        docs.append((i, rng.choice((" ", ", ", "\n--")).join(words), ""))
    docs += [(100, None, ""), (101, "", ""), (102, "É É", ""), (103, docs[0][1], "")]

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    want = {}
    for i, text, _ in docs:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage) if item is not None else []
            for a in range(max(1, len(p) - 9)) if p else ():
                window = p[a : a + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found), bool(hit))
    result = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    rows = result.collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in rows} == want
    assert all(sum(s["end"] - s["at"] for s in r.spans) == r.n_hit for r in rows)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some text", "")], DOCS)
    assert near_duplicates(docs).count() == drop_repeated_lines(docs).count() == find_contamination(docs, items).count() == 0
    assert [r.contaminated for r in find_contamination(one, items).collect()] == [False]
