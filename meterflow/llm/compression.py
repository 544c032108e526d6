"""Text quality from how well a text compresses with good and with bad examples at hand.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text like the good ones gets smaller with the first than with the second.
The difference of the two sizes, divided by their sum, and the share of the text
that remains (next to nothing of one that repeats itself) are turned into a
chance by a logistic curve, fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at once: few enough that most matches come from the dictionary and not from the text itself.
PIECE = 2048
DICTIONARY_BYTES = 110_000
LEVEL = 3
#: Bytes added to both sizes, so that the few bytes of a short text don't decide alone.
_NEUTRAL = 32


@dataclass
class QualityModel:
    """The dictionaries of bad and of good texts and the weights of the logistic curve."""

    dictionaries: tuple[bytes, bytes]
    curve: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False
                )
            )
        return out


def traits(text: bytes, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The normalised difference of the compressed sizes and the log of the share that remains (at most 0.4)."""
    pieces = [text[at : at + PIECE] for at in range(0, len(text), PIECE)]
    with_bad, with_good = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
    difference = (with_bad - with_good) / (with_bad + with_good + 2 * _NEUTRAL)
    return difference, float(np.log(min(0.4, (with_good + _NEUTRAL) / (len(text) + 2 * _NEUTRAL))))


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:DICTIONARY_BYTES]


def learn_quality(labelled: DataFrame, pieces_per_class: int = 5000) -> QualityModel | None:
    """Build both dictionaries and fit the curve.

    ``labelled`` has ``text`` (binary), ``label`` (1: good) and ``weight`` (see ``labelled_texts``). A quarter
    of it, by a hash of the text, serves for the curve. The rest is cut into pieces, of which at most
    ``pieces_per_class`` of each class, chosen by a hash, come to the driver: about 20 MB. None if a class has no text.
    """
    rows = labelled.select("label", "text", "weight", (F.crc32("text") % 4 == 0).alias("for_curve"))
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("text"), F.lit(1)), F.lit(PIECE))
    pieces = rows.where("not for_curve and octet_length(text) > 0").select("label", "text", F.explode(starts).alias("at"))
    pieces = pieces.select("label", F.substring("text", F.col("at"), F.lit(PIECE)).alias("piece"))
    content = []
    for label in (0, 1):
        drawn = pieces.where(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(pieces_per_class)
        content.append([bytes(r["piece"]) for r in drawn.select("piece").collect()])
    if not all(content):
        return None
    model = QualityModel((_dictionary(content[0]), _dictionary(content[1])))
    examples = _rated(rows.where("for_curve").select(F.col("label").cast("long").alias("id"), "weight", "text"), model)
    found = examples.collect()  # three numbers for each labelled text
    if len({r["id"] for r in found}) == 2:
        model.curve = _fit(*(np.array([r[c] for r in found], float) for c in ("difference", "remains", "id", "weight")))
    else:
        model.curve = (50.0, 0.0, 0.0)
    return model


def _fit(difference: np.ndarray, remains: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Weighted logistic regression by Newton's method, with a small penalty on the weights."""
    x = np.column_stack([difference, remains, np.ones(len(good))])
    w, penalty = np.zeros(3), 1e-3 * np.eye(3)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (weight * (p - good)) + penalty @ w)
        w -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def _rated(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``id``, ``weight``, both traits and the score of each row's whole text."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            found = np.array([traits(t.as_py() or b"", *compressors) for t in batch.column("text")]).reshape(-1, 2)
            a, b, c = model.curve
            scores = 1 / (1 + np.exp(-np.clip(a * found[:, 0] + b * found[:, 1] + c, -30, 30)))
            columns = [batch.column("id"), batch.column("weight"), pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(scores)]
            yield pa.record_batch(columns, names=["id", "weight", "difference", "remains", "score"])

    return rows.select("id", "weight", "text").mapInArrow(
        rate, "id long, weight double, difference double, remains double, score double"
    )


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: likelier good) of every whole text.

    A null text counts as an empty one. Both get the score of a text that says nothing for either
    side. Without a model every score is 0.5. Repeated rows are scored alike.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.lit(1.0).alias("weight"), F.col(text_col).cast("binary").alias("text")
    )
    rated = rows.withColumn("score", F.lit(0.5)) if model is None else _rated(rows, model)
    return rated.select(F.col("id").alias(id_col), "score")
