"""Search for benchmark passages in training documents, with DataFrame operations only.

The windows of all benchmark items make a hash table that every executor holds.
Each window of each document is looked up in it, and the words of a hit are
compared before it counts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything but ASCII digits, ASCII lower-case letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows beyond this number are shuffled instead of being sent to every executor.
MOST_BROADCAST = 2_000_000


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def benchmark_windows(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """``key``, ``words`` and ``item`` for each distinct window of each item."""
    words = items.select(F.col(item_col).alias("item"), normal_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.select("item", "words", F.explode(starts).alias("at"))
        .select("item", F.slice("words", F.col("at"), size).alias("words"))
        .distinct()
    )


def _window_key(width: int) -> Column:
    """Hash of the ``width`` words from position ``at``."""
    return F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(width)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Count the words of every document that lie in a passage shared with a benchmark item.

    A passage is ``window`` consecutive words; an item with fewer words, but not
    none, is one passage. Returns one row per document: the id, ``n_words``,
    ``spans`` (start and end of each run of hit words, counted in words from 0),
    ``n_hit``, ``items`` (ids of the items found, as strings in order) and
    ``contaminated``. Null and empty texts have no words; repeated rows have equal
    results; items with a null id or text are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("of"))
    worded = texts.select("id", "of", normal_words(F.col("text")).alias("words"))
    windows = benchmark_windows(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col, window)
    widths = windows.groupBy(F.size("words").alias("width")).count().collect()  # at most one row for each width
    small = sum(r["count"] for r in widths) <= MOST_BROADCAST
    found = None
    for width in sorted(r["width"] for r in widths):
        known = windows.where(F.size("words") == width).select(
            F.xxhash64(*(F.get("words", F.lit(i)) for i in range(width))).alias("key"),
            F.col("words").alias("known"),
            F.col("item").cast("string").alias("item"),
        )
        known = known.groupBy("key", "known").agg(F.collect_set("item").alias("items"))
        # an outer explode, as the optimizer would split each text a second time to filter it for an inner one;
        # and a comparison it doesn't take for a join key, so that the hash table's key is a number and only
        # the windows found in it are built
        starts = F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width))
        here = F.slice("words", F.col("at") + 1, width)
        hits = (
            worded.select("id", "of", "words", F.explode_outer(starts).alias("at"))
            .withColumn("key", F.when(F.col("at").isNotNull(), _window_key(width)))
            .join(F.broadcast(known) if small else known, "key")
            .where((here <= F.col("known")) & (here >= F.col("known")))
            .select("id", "of", "at", F.lit(width).alias("width"), "items")
        )
        found = hits if found is None else found.union(hits)
    counts = worded.select("id", "of", F.size("words").cast("long").alias("n_words"))
    if found is None:
        hit_docs = counts.limit(0).select("id", "of", F.lit(None).cast("array<struct<at:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    else:
        hit_docs = found.groupBy("id", "of").agg(
            F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("width")).alias("end")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        hit_docs = hit_docs.select("id", "of", _joined(F.col("hits")).alias("spans"), "items")
    no_spans = F.array().cast("array<struct<at:int,end:int>>")
    out = counts.alias("c").join(
        hit_docs.alias("h"), F.col("c.id").eqNullSafe(F.col("h.id")) & (F.col("c.of") == F.col("h.of")), "left"
    )
    spans = F.coalesce("spans", no_spans)
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["at"])
    return out.select(
        F.col("c.id").alias(id_col),
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def _joined(hits: Column) -> Column:
    """Merge sorted, overlapping spans."""
    first = F.slice(hits, 1, 1)

    def add(done: Column, hit: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["at"].alias("at"), F.greatest(last["end"], hit["end"]).alias("end"))
        merged = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(hit["at"] <= last["end"], merged).otherwise(F.concat(done, F.array(hit)))

    return F.aggregate(hits, first, add)
