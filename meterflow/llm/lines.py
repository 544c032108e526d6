"""Removal of lines that repeat, exactly or but for one word, with DataFrame operations only.

Two lines are within one word edit if leaving out one word makes them equal (a
replaced word: one from each; an added word: one from the longer). Every line
therefore emits a key for each text it becomes with a word left out, and for each
gap where a longer line may have a word more. All lines under one key are within
one edit of each other, so it is enough to compare each with the earliest of them.

Such keys are as many as words. They are emitted only for lines that share their
first or second half with another line, which one edit always leaves intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

_SPACES = r"[ \t\r\x0B\f]+"
#: Bits of the bitmap that marks the lines to compare.
BITS = 1 << 26


def _words(line: Column) -> Column:
    return F.filter(F.split(line, _SPACES), lambda w: w != "")


def _halves(words: Column) -> Column:
    """Hashes of both halves, as cut for a partner of equal length and for one that is a word shorter."""
    n = F.size(words)
    out = []
    for shorter in (n, F.greatest(n - 1, F.lit(0))):
        half = F.floor(shorter / 2).cast("int")
        rest = shorter - half
        out += [
            F.xxhash64(F.lit(1), shorter, F.slice(words, F.lit(1), half)),
            F.xxhash64(F.lit(2), shorter, F.slice(words, n - rest + 1, rest)),
        ]
    return F.array(*out)


def _edit_keys(lines: DataFrame) -> DataFrame:
    """``key``, ``line`` and ``at`` for each word left out of a line and each gap in it.

    ``line`` is twice the line's ``place``, plus one where a word is left out.
    """
    words = lines.select("place", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    words = words.select(
        "place",
        "n",
        "at",
        F.xxhash64("word", "at").alias("from_start"),
        F.xxhash64("word", F.col("n") - F.col("at")).alias("from_end"),
    )
    line = Window.partitionBy("place")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = words.select(
        "place",
        "n",
        "at",
        F.bit_xor("from_start").over(so_far).bitwiseXOR(F.col("from_start")).alias("before"),
        F.bit_xor("from_end").over(so_far).bitwiseXOR(F.bit_xor("from_end").over(line)).alias("after"),
        "from_start",
        "from_end",
    )
    at, n, before, after, twice = (F.col(c) for c in ("at", "n", "before", "after", "twice"))
    left_out = F.xxhash64(at, n - 1, before, after)
    gap = F.xxhash64(at, n, before, after.bitwiseXOR(F.col("from_end")))
    last_gap = F.when(at == n - 1, F.xxhash64(at + 1, n, before.bitwiseXOR(F.col("from_start")), F.lit(0).cast("long")))
    edits = F.array(
        F.struct(left_out.alias("key"), (twice + 1).alias("line"), at.alias("at")),
        F.struct(gap.alias("key"), twice.alias("line"), at.alias("at")),
        F.struct(last_gap.alias("key"), twice.alias("line"), (at + 1).alias("at")),
    )
    return sums.withColumn("twice", F.col("place") * 2).select(F.inline(edits)).where("key is not null")


def _without(words: str, at: str, line: str) -> Column:
    """A line's words, without the one at ``at`` if ``line`` is odd."""
    rest = F.col(at) + (F.col(line) % 2).cast("int")
    return F.concat(F.slice(words, F.lit(1), F.col(at)), F.slice(words, rest + 1, F.size(words) - rest))


def near_lines(lines: DataFrame) -> DataFrame:
    """``place`` of the lines that are within one word edit of an earlier one.

    ``lines`` has distinct lines: ``words`` and ``place``, a number that grows in the order of the lines.
    """
    keys = _edit_keys(lines)
    earliest = keys.groupBy("key").agg(F.min("line").alias("other"), F.max("line").alias("latest"))
    near = (
        keys.join(earliest.where("shiftright(other, 1) < shiftright(latest, 1)").drop("latest"), "key")
        .where("shiftright(line, 1) > shiftright(other, 1)")
        .select(F.shiftright("line", 1).alias("place"), F.shiftright("other", 1).alias("other_place"), "line", "other", "at")
    )
    texts = lines.select("place", "words")
    return (
        near.join(texts, "place")
        .join(texts.select(F.col("place").alias("other_place"), F.col("words").alias("other_words")), "other_place")
        .where(_without("words", "at", "line") == _without("other_words", "at", "other"))
        .select("place")
        .distinct()
    )


def _bitmap(bits: DataFrame) -> DataFrame:
    """The bits at ``bit`` (0 to ``BITS`` - 1), as rows of ``block`` and its ``words`` of 64 bits: 8 MB at most."""
    powers = F.array(*(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    power = F.get(powers, (F.col("bit") % 64).cast("int"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(power).alias("bits"))
    entries = F.collect_list(F.struct((F.col("word") % 512).cast("int").alias("at"), "bits"))
    blocks = words.groupBy(F.shiftright("word", 9).alias("block")).agg(F.map_from_entries(entries).alias("found"))
    every = F.sequence(F.lit(0), F.lit(511))
    filled = F.transform(every, lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("long")))
    return blocks.select("block", filled.alias("words"))


def _texts_of(docs: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """``place`` and ``words`` of the ``wanted`` lines, found by the ``_row`` and ``no`` where they first occur.

    A bitmap of the wanted lines goes to every task, so only lines that are wanted, or share a bit with
    one, are shuffled, and not all texts.
    """
    bit = F.pmod(F.xxhash64("_row", "no"), F.lit(BITS))
    bits = stored(_bitmap(wanted.select(bit.alias("bit"))))
    lines = docs.select("_row", F.posexplode(F.split(text_col, "\n")).alias("no", "line")).withColumn("bit", bit)
    lines = lines.withColumn("block", F.shiftright("bit", 15)).join(F.broadcast(bits), "block")
    in_bitmap = F.getbit(F.get("words", (F.shiftright("bit", 6) % 512).cast("int")), (F.col("bit") % 64).cast("int")) == 1
    found = lines.where(in_bitmap).select("_row", "no", "line").join(wanted, ["_row", "no"])
    return found.select("place", _words(F.col("line")).alias("words")).dropDuplicates(["place"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6) -> DataFrame:
    """Remove every line that occurs earlier, in any document, with at most one word edited.

    Documents come in the order of their ids, nulls first. Lines end at \\n; their
    words are separated by ASCII white space and compared as they are. Lines of
    fewer than ``least_words`` words go only if all their words are the same, since
    one edit can change what they say; lines without words stay. A line whose earlier
    neighbour is itself removed goes too, so each chain of neighbours keeps its first line.

    Returns the input's columns with the remaining text, ``n_lines`` (lines before)
    and ``n_dropped``; columns of these names give way. Null stays null, with no
    lines. Rows that are equal in id and text count as one document and stay equal.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("_row", F.xxhash64(id_col, text_col))
    halves = F.when(F.size("words") >= least_words, _halves(F.col("words")))  # null: compared only as a whole
    lines = stored(
        docs.select(F.col(id_col).alias("id"), "_row", F.posexplode(F.split(text_col, "\n")).alias("no", "line"))
        .select("id", "_row", "no", _words(F.col("line")).alias("words"))
        .select("id", "_row", "no", F.size("words").alias("n"), F.xxhash64("words").alias("h"), halves.alias("halves"))
    ).where("n > 0")
    distinct = stored(
        lines.groupBy("h")
        .agg(F.min(F.struct("id", "_row", "no", "halves")).alias("first"), F.count("*").alias("copies"))
        .select("h", F.struct("first.id", "first._row", "first.no").alias("first"), "first.halves", "copies")
    )
    halves = distinct.select("h", F.explode("halves").alias("half"))
    common = halves.groupBy("half").count().where("count > 1").select("half")
    sharing = halves.join(common, "half", "left_semi").select("h").distinct()
    in_order = distinct.join(sharing, "h", "left_semi").select("h", "first").sort("first")
    wanted = stored(in_order.select("h", "first._row", "first.no", F.monotonically_increasing_id().alias("place")))
    near = near_lines(stored(_texts_of(docs, wanted.drop("h"), text_col)))
    near = wanted.join(near, "place").select("h", F.lit(True).alias("near"))
    # stored, so that both sides of the next join are plain shuffles, which Spark splits where a line is very common
    marks = stored(distinct.join(near, "h", "left").where("copies > 1 or near").select("h", "first", "near"))
    dropped = (
        lines.join(marks, "h")
        .where("near or first._row <> _row or first.no <> no")
        .groupBy("_row")
        .agg(F.collect_set("no").alias("_dropped"))
    )
    parts = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_dropped"))
    rest = F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")
    breaks = F.octet_length(text_col) - F.octet_length(F.replace(text_col, F.lit("\n"), F.lit("")))
    return (
        docs.join(dropped.hint("shuffle_hash"), "_row", "left")  # the texts needn't be sorted
        .withColumns(
            {
                text_col: F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(rest),
                "n_lines": F.coalesce(breaks + 1, F.lit(0)).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
            }
        )
        .drop("_row", "_dropped")
    )
