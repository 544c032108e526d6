"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of ones and minus ones. A three-letter
sequence is the elementwise product of its letters' vectors, rotated by their
position; a text is the sum over its sequences, and a language the sum over its
labelled texts. A text has the language whose profile lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of all vectors.
DIMENSIONS = 1024
#: Code points with a letter vector of their own; later ones share another so many.
OWN = 2048
UNKNOWN = "und"
_AT_ONCE = 2048


class LetterVectors:
    """Turns texts into vectors."""

    def __init__(self) -> None:
        first = np.random.default_rng(20240229).integers(0, 2, (2 * OWN, DIMENSIONS), np.int8) * np.int8(2) - np.int8(1)
        self._rotated = [np.roll(first, shift, axis=1) for shift in (2, 1, 0)]
        self._row = np.zeros(0x110000, np.int64)  # 0: not a letter
        letters = np.array([i for i in range(1, 0x110000) if chr(i).isalpha()])
        self._row[letters] = np.where(letters < OWN, letters, OWN + letters % OWN)

    def of(self, text: bytes | None) -> np.ndarray | None:
        """The sum of a text's sequences, or None if it has no letter."""
        points = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
        rows = np.concatenate([[0], self._row[points], [0]])
        rows = rows[np.r_[True, (rows[1:] != 0) | (rows[:-1] != 0)]]  # one gap between words
        if len(rows) < 3:
            return None
        grams, counts = np.unique(rows[:-2] << 24 | rows[1:-1] << 12 | rows[2:], return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(grams), _AT_ONCE):
            g = grams[at : at + _AT_ONCE]
            bound = self._rotated[0][g >> 24] * self._rotated[1][g >> 12 & 0xFFF] * self._rotated[2][g & 0xFFF]
            total += counts[at : at + _AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn_profiles(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 4000
) -> dict[str, np.ndarray]:
    """A profile for each language in ``labelled``; rows without a language or letters teach nothing.

    At most about ``per_language`` different texts of each language are used, chosen by a
    hash of the text; copies teach once. The result has one vector for each language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h")
    )
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "h").distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}
    parts = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("h"), F.lit(1_000_000)) < parts[F.col("lang")] * 1_000_000
    chosen = rows.where(drawn).groupBy("lang", "h").agg(F.first("text").alias("text"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = LetterVectors(), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if (v := vectors.of(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v / np.linalg.norm(v)
        yield pa.record_batch(
            {
                "lang": pa.array(list(sums), pa.string()),
                "profile": pa.array([v.astype(float).tolist() for v in sums.values()], pa.list_(pa.float64())),
            }
        )

    found = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        bundle, "lang string, profile array<double>"
    )
    profiles: dict[str, np.ndarray] = {}
    for r in found.collect():  # a row for each language and task that read the chosen texts
        profiles[r["lang"]] = profiles.get(r["lang"], 0) + np.array(r["profile"])
    return {k: profiles[k] / np.linalg.norm(profiles[k]) for k in sorted(profiles)}


def identify_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The most similar profile of every whole text.

    Returns the id, ``lang_pred`` and ``score``: the cosine between text and
    profile, no less than 0. A null text, one without letters, or any text when
    there are no profiles is ``und`` with score 0. Each row is judged on its own.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = LetterVectors()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                v = vectors.of(text.as_py()) if names else None
                length = 0.0 if v is None else float(np.linalg.norm(v))
                cosines = matrix @ v / length if length else np.zeros(1)
                langs.append(names[int(cosines.argmax())] if length else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines.max()))))
            yield pa.record_batch(
                {"id": batch.column("id"), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())}
            )

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(judge, "id long, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )
