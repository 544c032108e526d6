"""Packing, token shards and balanced shards: exact round trips. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterflow.llm.common import tokenizer_json
from meterflow.llm.packing import pack_documents, piece_lengths
from meterflow.llm.sharding import best_fit_decreasing, shard_documents
from meterflow.llm.tokens import Encoder, by_size, spaced_words
from meterflow.llm.wavelet import WaveletMatrix, read_token_shards, write_token_shards

DOCS = "doc_id long, text string, size string"
TEXTS = [None, "", " ", "Hello,  world!\n\nIt's 12,34  fine ", "É é  <|endoftext|> x   y\x1c z", "😀😀 ça !?", "word " * 5000, "a", "a"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, t, "") for i, t in enumerate(TEXTS)]
    rows += [(100 + i, " ".join(rng.choice("alpha beta, Gamma don't 7 x. été".split()) for _ in range(rng.randrange(900))), "") for i in range(60)]
    return rows


def _encoded(name, rows, end):
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t, _ in rows}


def test_packed_pieces_hold_every_id_once(spark, docs):
    pieces = pack_documents(spark.createDataFrame(docs, DOCS).repartition(3), tokenizer_json("word_bpe_49k.json")).collect()
    want = _encoded("word_bpe_49k.json", docs, 1)
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.doc_tokens == len(want[p.doc_id])
        by_doc[p.doc_id][p.start] = ids
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {k: [x for s in sorted(v) for x in v[s]] for k, v in by_doc.items()} == want
    padding = 0
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.01 * sum(map(len, want.values()))


def test_words_have_the_ids_of_running_text():
    rng = random.Random(2)
    parts = ["a", "B", "é", "don't", "'s", "'", "''", "_", "7", "½", "²", ",", ".", "<|", "-", "\u0301", " ", "  ", "\n", "\u00a0", "漢"]
    rows = [(i, "".join(rng.choices(parts, k=12)), "") for i in range(3000)]
    found = Encoder(tokenizer_json("byte_bpe_50k.json"), spaced_words).encode([t.encode() for _, t, _ in rows], 0)
    assert {i: ids.tolist() for i, ids in enumerate(found)} == _encoded("byte_bpe_50k.json", rows, 0)


def test_repeated_words_are_looked_up_once():
    texts = [b"one two, one", b"", " two,\n\nà la\nà\u00a0 b".encode()]
    words, places, bounds = spaced_words(texts)
    assert len(set(words)) == len(words) < len(places) and bounds.tolist() == [0, 4, 4, len(places)]
    assert [b"".join(words[i] for i in places[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)] == texts


def test_white_space_and_letters_of_all_kinds_keep_their_ids():
    rng = random.Random(4)
    parts = ["a", "é", "Ω", "Жд", "ª", "ʰ", "'s", ",", "—", "7", " ", "\n", "\t", "\r\n", "\x1c", "\x00", "\x85", "\u00a0", "\u2003", "\u3000"]
    rows = [(i, "".join(rng.choices(parts, k=10)), "") for i in range(5000)]
    found = Encoder(tokenizer_json("byte_bpe_50k.json"), spaced_words).encode([t.encode() for _, t, _ in rows], 0)
    assert {i: ids.tolist() for i, ids in enumerate(found)} == _encoded("byte_bpe_50k.json", rows, 0)


def test_batches_are_cut_by_size():
    texts = [None, b"a" * 5, b"b" * 30, b"", b"c" * 5, b"d" * 5]
    parts = [p.column("text").to_pylist() for p in by_size(pa.record_batch({"text": texts}), size=10)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert [p.num_rows for p in by_size(pa.record_batch({"text": pa.array([], pa.binary())}))] == [0]


def test_cuts_fill_bins():
    for n in range(1, 5000):
        lengths = piece_lengths(n, 2048, 16)
        assert sum(lengths) == n and all(2048 - 2048 // k * k <= 45 for k in lengths if 2048 // k * k < 2032) and len(lengths) < 9


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(2)
    for n in (0, 1, 7, 2000):
        tokens = rng.integers(0, 40, n).astype(np.uint16)
        m = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens, 16).to_bytes())
        assert (m.tokens() == tokens).all()
        for at in range(0, n, 97):
            assert m.access(at) == tokens[at]
        for token in (0, 3, 39, 41, 1 << 17):
            places = np.flatnonzero(tokens == token)
            assert m.rank(token) == len(places) and m.rank(token, n // 2) == (places < n // 2).sum()
            assert [m.select(token, k) for k in range(0, len(places), 9)] == places[::9].tolist()
            with pytest.raises(IndexError):
                m.select(token, len(places))


def test_token_shards_read_back(spark, docs, tmp_path):
    path = str(tmp_path / "shards")
    write_token_shards(spark.createDataFrame(docs, DOCS).repartition(3), tokenizer_json("byte_bpe_50k.json"), path, shard_tokens=3000)
    want, start = _encoded("byte_bpe_50k.json", docs, 0), 0
    rows = sorted(read_token_shards(spark, path).collect())
    assert [r.doc_id for r in rows] == sorted(want)
    for r in rows:
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want[r.doc_id]), want[r.doc_id])
        start += r.n_tokens


def test_best_fit_takes_the_tightest_room():
    assert best_fit_decreasing([5, 7, 3, 5, 10], 10) == [2, 1, 1, 2, 0]
    with pytest.raises(ValueError):
        best_fit_decreasing([11], 10)


def test_balanced_shards(spark, docs):
    rows = docs * 3  # repeated rows: equal texts stay together
    found = shard_documents(spark.createDataFrame(rows, DOCS).repartition(4), 5)
    assert found.columns == ["doc_id", "text", "size", "shard", "slot"]
    shards, homes = defaultdict(list), defaultdict(set)
    for r in found.collect():
        assert r.size == len((r.text or "").encode()) + 1
        shards[r.shard].append((r.slot, r.size))
        homes[r.text].add(r.shard)
    assert sum(map(len, shards.values())) == len(rows) and all(len(h) == 1 for h in homes.values())
    assert all([s for s, _ in sorted(v)] == list(range(len(v))) for v in shards.values())


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    assert pack_documents(none, tokenizer_json("word_bpe_49k.json")).count() == shard_documents(none).count() == 0
    write_token_shards(none, tokenizer_json("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0
