"""Quality rules whose thresholds follow each language and source.

Every text is measured once. Mergeable quantile sketches describe how the
measures are spread among the texts of each language and source; a text is
rejected when a measure lies far outside its own group's usual range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_INNER_BYTES = bytes(range(0x80, 0xC0))  # of a character's UTF-8 form, all but the first
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)

#: Measure: (expression, lower limit applies, least distance of a limit from the median).
MEASURES = {
    "word_length": ("word_chars / n_words", True, 2.0),
    "symbol_rate": ("n_symbols / n_words", False, 0.1),
    "dup_line_rate": ("n_dup_lines / n_lines", False, 0.5),
    "repeat_rate": ("n_repeat_words / n_words", False, 0.2),
    "upper_rate": ("n_upper / word_chars", False, 0.2),
}
#: A limit lies this many times the distance between the median and the nearer of the 10 and 90 percent quantiles away.
REACH = 6
#: In a group of so many texts its own quantiles weigh as much as its language's; five of them lie beyond each outer quantile.
EVEN_GROUP = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words in windows of ``window`` words that occur twice or more in the list, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    each = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    keys = each[:n]
    for j in range(1, window):
        if int(keys.max() + 1) * len(numbers) >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(numbers) + each[j : j + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(n, bool)
    again[order] = np.r_[same, False] | np.r_[False, same]
    inside = np.zeros(len(words), bool)
    for j in range(window):
        inside[j : j + n] |= again
    return int(inside.sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The COUNTS of a text."""
    text = text or b""
    words = text.split()
    seen, lines, repeats = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip(_SPACE):
            lines += 1
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        len(text.translate(None, _SPACE + _INNER_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeats,
        repeated_words(words),
        lines,
        len(text.translate(None, _NOT_UPPER)),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(*(measure(t.as_py()) for t in batch.column("text")), strict=True)
        counts = [pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(COUNTS)
        kept = [batch.column(c) for c in ("id", "lang", "source")]
        yield pa.record_batch([*kept, *counts], names=["id", "lang", "source", *COUNTS])


def _limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limits of every measure for each language and source."""
    usual = measured.where("not base_failed")
    groups = usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(e)).alias(m) for m, (e, _, _) in MEASURES.items())
    )
    groups = stored(groups)
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    both = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    ranks = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))
    own = F.col("n") / (F.col("n") + EVEN_GROUP)
    columns = []
    for m, (_, low, least) in MEASURES.items():
        group, language = (F.kll_sketch_get_quantile_double(c, ranks) for c in (m, f"all_{m}"))
        q = [own * group[i] + (1 - own) * language[i] for i in range(3)]
        reach = F.greatest(REACH * F.least(q[1] - q[0], q[2] - q[1]), F.lit(least))
        columns += [(q[1] + reach).alias(f"most_{m}")] + [(q[1] - reach).alias(f"least_{m}")] * low
    return both.select("g.lang", "g.source", *columns)


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """Measure every text and judge it against its language and source.

    Words are separated by ASCII white space. ``base_failed`` marks texts of fewer
    than ``least_words`` words or with more than ``most_repeated`` percent of them
    in repeated three-word windows; they don't shape the limits. Limits follow from
    the quantiles of a text's language and source, blended with those of its whole
    language; the more texts the source has, the more its own count. ``kept`` is false
    for them and for texts outside a limit. Null texts have no words. Null
    languages and sources are groups of their own. Repeated rows are judged alike.
    Returns the id, the counts, ``base_failed`` and ``kept``.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source"),
        F.col(text_col).cast("binary").alias("text"),
    )
    schema = "id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(rows.mapInArrow(_measured, schema).withColumn("base_failed", failed))
    limits = stored(_limits(measured))
    usual = F.lit(True)
    for m, (e, low, _) in MEASURES.items():
        usual &= F.expr(e) <= F.col(f"most_{m}")
        if low:
            usual &= F.expr(e) >= F.col(f"least_{m}")
    same = measured["lang"].eqNullSafe(limits["lang"]) & measured["source"].eqNullSafe(limits["source"])
    return measured.join(limits, same, "left").select(
        F.col("id").alias(id_col),
        *COUNTS[:5],
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual, F.lit(True))).alias("kept"),
        *COUNTS[5:],
    )
