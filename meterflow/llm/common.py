"""Helpers shared by the corpus operators: stored intermediates, words and word hashes."""

from __future__ import annotations

import os
import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import shared_root

#: Entries a worker's word memo may hold before it starts afresh; bounds its memory.
MEMO_ENTRIES = 400_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and every later use sees the same rows.
    """
    path = f"{shared_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read once here and sent to the executors with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """At most ``per_class`` different texts of each class, stored: ``label`` (0 or 1), ``text`` and ``weight``.

    ``weight`` is how many labelled texts one row stands for. Copies of a text with the same label count
    once, and a hash of the text decides which are taken. Labels find their documents by id and a hash of the
    text, so whole texts are read only of those taken. Rows without an id, a text or a label of 0 or 1 don't count.
    """
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), F.col(text_col).cast("binary").alias("text"))
    hashed = hashed.where("text is not null")
    classes = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    found = stored(hashed.select("id", "h").join(classes, "id").select("label", "h").distinct())
    sizes = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    taken = found.limit(0).withColumn("weight", F.lit(1.0))
    for label, n in sizes.items():
        drawn = found.where(F.col("label") == label).orderBy(F.xxhash64("h"), "h").limit(per_class)
        taken = taken.union(drawn.withColumn("weight", F.lit(max(1.0, n / per_class))))
    taken = stored(taken)  # at most twice per_class rows of a few bytes
    return stored(hashed.join(F.broadcast(taken), "h").groupBy("label", "h", "weight").agg(F.first("text").alias("text")).drop("h"))


class WordHashes(dict):
    """Maps a word (bytes) to a 64-bit hash and remembers it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, in place."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x
