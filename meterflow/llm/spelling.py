"""Grouping of spelling variants: words that differ by one letter, and the usual form of each.

Words are compared through a bit-sliced index: for each position and letter, one
bit set has a bit for every word with that letter there. Reading a word's letters
one by one, a few operations on whole sets track at once which words agree so far
without an error, and which with one letter replaced, missing or added; the sets
of the latter two are read at shifted positions.

No index holds the whole vocabulary. Words are cut into parts of up to three
letters, and one edit leaves all parts but one intact, so only words that are
equal but for one part share an index. Their number is bounded by the alphabet,
however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import MEMO_ENTRIES, stored

#: Letters that a part of a word has at most.
PART = 3
#: Words in one index at most; larger groups get several.
INDEXED = 4096
_WORD = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all whole texts.

    Words are unbroken runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased. Those with fewer
    letters or occurrences are left out. A null or empty text has none; copies of a text count each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def taken() -> pa.RecordBatch:
            columns = {"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
            counts.clear()
            return pa.record_batch(columns)

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found = _WORD.findall((text.as_py() or b"").translate(_LOWER).decode("utf-8", "replace"))
                counts.update(w for w in found if len(w) >= least_letters)
                if len(counts) >= MEMO_ENTRIES:
                    yield taken()
        yield taken()

    found = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _keys(word: str) -> Iterator[int]:
    """A number for each part that may differ, once for partners of equal length or longer and once for shorter ones."""
    for shorter in (len(word), len(word) - 1):
        parts = -(-shorter // PART)
        for part in range(parts):
            first, end = part * shorter // parts, (part + 1) * shorter // parts + len(word) - shorter
            yield xxhash.xxh3_64_intdigest(f"{shorter} {part} {word[:first]} {word[end:]}".encode()) - (1 << 63)


class SlicedIndex:
    """Finds words within one edit in a list of words."""

    def __init__(self, words: list[str]) -> None:
        self._at: dict[tuple[int, str], int] = defaultdict(int)
        self._length: dict[int, int] = defaultdict(int)
        for number, word in enumerate(words):
            bit = 1 << number
            self._length[len(word)] |= bit
            for place in enumerate(word):
                self._at[place] |= bit
        self._all = (1 << len(words)) - 1

    def near(self, word: str) -> Iterator[int]:
        """Numbers of the words that differ by exactly one replaced, missing or added letter."""
        at = self._at.get
        same, replaced, missing, added = self._all, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            missing = missing & at((i - 1, letter), 0) | same
            added = (added | same) & at((i + 1, letter), 0)
            replaced = replaced & here | same & ~here
            same &= here
        n, length = len(word), self._length.get
        found = replaced & length(n, 0) | missing & length(n - 1, 0) | (added | same) & length(n + 1, 0)
        while found:
            bit = found & -found
            yield bit.bit_length() - 1
            found ^= bit


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` within one edit, in both directions: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` and ``n``. A pair can come up more than once.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, w, n) for w, n in zip(*(c.to_pylist() for c in batch.columns), strict=True) for k in set(_keys(w))]
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)] if rows else [[], [], []], schema=keyed)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(group: list[tuple[str, int]]) -> Iterator[tuple[str, int, str, int]]:
            for start in range(0, len(group), INDEXED):
                part = group[start : start + INDEXED]
                index = SlicedIndex([w for w, _ in part])
                for w, n in group:
                    for number in index.near(w):
                        yield w, n, *part[number]

        def taken() -> pa.RecordBatch:
            columns = [pa.array(c) for c in zip(*found, strict=True)] if found else [[], [], [], []]
            found.clear()
            return pa.record_batch(columns, schema=paired)

        found: list[tuple[str, int, str, int]] = []
        last, group = None, []
        for batch in batches:
            for key, w, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != last:
                    if len(group) > 1:
                        found.extend(pairs(group))
                    last, group = key, []
                group.append((w, n))
            if len(found) >= 10_000:
                yield taken()
        if len(group) > 1:
            found.extend(pairs(group))
        yield taken()

    keyed = pa.schema([("key", pa.int64()), ("word", pa.string()), ("n", pa.int64())])
    paired = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
    rows = words.select("word", "n").mapInArrow(spread, "key long, word string, n long")
    rows = rows.repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(compare, "word string, n long, near string, near_n long")


def usual_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """For each word its usual ``form``: the commonest word within one edit, if at least ``times`` as common.

    ``words`` has distinct ``word`` and ``n``. Among equally common words the first in code-point order is taken.
    Returns ``word``, ``form`` (null: the word itself is usual), ``root`` (from the word, follow forms to the last),
    ``n``, ``n_near`` (how many words are within one edit) and ``form_n``.
    """
    words = stored(words.select("word", "n"))
    around = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("around"))
    best = F.array_min("around")  # a set of at most a few thousand words: one for each edit
    about = around.select("word", F.size("around").cast("long").alias("n_near"), best["near"].alias("form"), (-best["less"]).alias("form_n"))
    judged = words.join(about, "word", "left")
    usual = F.col("form_n") >= times * F.col("n")
    judged = stored(
        judged.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("form")).alias("form"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        )
    )
    links = stored(judged.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each step doubles the distance; forms get ever commoner, so there is no circle
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        links = stepped.select("word", "root")
        if stepped.where("further is not null").isEmpty():
            break
    found = judged.join(links, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
