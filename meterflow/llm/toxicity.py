"""Toxicity scores from two class-conditional language models.

One model is counted on toxic texts, one on ordinary texts. Both are smoothed in
the manner of Kneser and Ney: a word counts once for each text it occurs in, a
discount is taken from every count, and what it frees is spread by back-off counts
that both classes share, gathered over the whole corpus. The discount takes what
the shared counts explain by themselves, so rare words and ordinary words weigh
alike in both models and only expressions typical of a class tell them apart. A
text's score comes from the difference of its log-likelihoods for each word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import MEMO_ENTRIES, stored

#: Texts taken from every count of a word in a class.
DISCOUNT = 3
#: Times the expected count that the shared counts explain.
EXPLAINED = 2
CLASSES = ("ordinary", "toxic")
#: ASCII letters in lower case; digits, signs and white space end a word.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


@dataclass
class ToxicityModel:
    """``ratios`` has the log of toxic over ordinary probability of each telling word; ``other`` that of any other."""

    ratios: dict[bytes, float]
    other: float
    slope: float = 1.0
    middle: float = 0.0

    def ratio(self, text: bytes | None) -> float | None:
        """Mean log-likelihood ratio of a text's words; None without words."""
        words = words_of(text)
        if not words:
            return None
        told = [self.ratios[w] for w in words if w in self.ratios]
        return (sum(told) + self.other * (len(words) - len(told))) / len(words)

    def score(self, ratio: float | None) -> float:
        if ratio is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * (ratio - self.middle), -30, 30))))


def _class_counts(labelled: DataFrame) -> DataFrame:
    """In how many ordinary and toxic texts each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
                counts[toxic].update(set(words_of(text.as_py())))
        words = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(words), 100_000):
            part = words[at : at + 100_000]
            each = [pa.array([c[w] for w in part], pa.int64()) for c in counts]
            yield pa.record_batch([pa.array(part, pa.binary()), *each], names=["word", *CLASSES])

    found = labelled.select("toxic", "text").mapInArrow(count, "word binary, ordinary long, toxic long")
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in CLASSES))


def _shared_counts(docs: DataFrame) -> DataFrame:
    """In how many texts each word there is occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def taken() -> pa.RecordBatch:
            words, texts = pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())
            counts.clear()
            return pa.record_batch({"word": words, "texts": texts})

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(set(words_of(text.as_py())))
                if len(counts) >= MEMO_ENTRIES:
                    yield taken()
        yield taken()

    return docs.select("text").mapInArrow(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))


def learn_toxicity(
    docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", per_class: int = 20_000
) -> ToxicityModel | None:
    """Count both models on ``labelled`` and the shared counts on all ``docs``.

    At most about ``per_class`` texts of each class are used, chosen by a hash of
    the text, copies as one; this bounds the model. A fifth of them isn't counted but sets the
    scale on which 0.5 parts the classes. Rows without a text or with a label
    other than 0 and 1 teach nothing. None if a class has no text.
    """
    docs = docs.select(F.col(text_col).cast("binary").alias("text"))
    rows = labelled.select(F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    texts = rows.select("toxic", F.xxhash64("text")).distinct()
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    part = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    rows = stored(rows.where(draw < part * 1_000_000).distinct().withColumn("scale", F.pmod(F.crc32("text"), F.lit(5)) == 0))
    counts = stored(_class_counts(rows.where("not scale")))
    totals = counts.agg(*(F.sum(c).alias(c) for c in CLASSES)).first()
    everywhere = stored(_shared_counts(docs))
    everything = everywhere.agg(F.sum("texts")).first()[0] or 0
    telling = counts.where(F.greatest(*CLASSES) > DISCOUNT).join(everywhere, "word", "left")
    telling = telling.collect()  # bounded by the labelled texts used
    words = [bytes(r["word"]) for r in telling]
    shared = np.array([max(r["texts"] or 0, 1) for r in telling], float) / max(everything, 1)
    kept, free = [], []
    for c in CLASSES:
        total = max(totals[c] or 0, 1)
        own = np.array([r[c] for r in telling], float) - DISCOUNT - EXPLAINED * total * shared
        kept.append(np.maximum(own, 0) / total)
        free.append(1 - kept[-1].sum())
    ratio = np.log(kept[1] + free[1] * shared) - np.log(kept[0] + free[0] * shared)
    apart = kept[0] + kept[1] > 0
    told = {w: float(r) for w, r, a in zip(words, ratio, apart, strict=True) if a}
    model = ToxicityModel(told, float(np.log(free[1] / free[0])))
    _set_scale(model, rows.where("scale"))
    return model


def _set_scale(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit the logistic curve that turns a ratio into a score, on texts the model hasn't counted."""
    found = _rated(rows.select(F.col("toxic").cast("long").alias("id"), "text"), model).where("ratio is not null").collect()
    x, y = np.array([r["ratio"] for r in found]), np.array([r["id"] for r in found], float)
    if len(x) == 0 or y.min() == y.max():
        return
    spread = x.std() or 1.0
    z = (x - x.mean()) / spread
    a, b = 1.0, 0.0
    for _ in range(100):  # Newton's method with a small penalty on the slope
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        gradient = np.array([((p - y) * z).sum() + 0.01 * a, (p - y).sum()])
        v = p * (1 - p) + 1e-9
        hessian = np.array([[(v * z * z).sum() + 0.01, (v * z).sum()], [(v * z).sum(), v.sum()]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    if a > 0:
        model.slope, model.middle = float(a / spread), float(x.mean() - b / a * spread)


def _rated(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = [model.ratio(t.as_py()) for t in batch.column("text")]
            scores = [model.score(r) for r in ratios]
            columns = [batch.column("id"), pa.array(ratios, pa.float64()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, names=["id", "ratio", "score"])

    return rows.select("id", "text").mapInArrow(rate, "id long, ratio double, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id, ``ratio`` and ``score`` (0 to 1, higher: likelier toxic).

    A null text or one without words has no ratio and the score 0; so has every
    text without a model. Repeated rows are scored alike.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    if model is None:
        rated = rows.select("id", F.lit(None).cast("double").alias("ratio"), F.lit(0.0).alias("score"))
    else:
        rated = _rated(rows, model)
    return rated.withColumnRenamed("id", id_col)
