"""Preparation of a text corpus for training, stage by stage.

Each stage reads what its predecessor kept. All but the last return the columns
of ``documents``; the last returns the pieces of the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import stored, table, tokenizer_json
from meterflow.llm.decontamination import find_contamination
from meterflow.llm.jobs import held_out
from meterflow.llm.language import UNKNOWN, identify_language, learn_profiles
from meterflow.llm.lines import drop_repeated_lines
from meterflow.llm.minhash import near_duplicates
from meterflow.llm.packing import pack_documents


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells documents apart that have no id or share one."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``_row`` is in ``kept``."""
    return keyed.join(kept.select("_row"), "_row", "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: those without letters.

    Without labels to learn from no language is known, so every document with a letter stays.
    """
    profiles = learn_profiles(docs.where(~held_out()))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = _keyed(docs)
    found = identify_language(keyed, profiles, id_col="_row")
    return _only(keyed, found.where(F.col("lang_pred") != UNKNOWN)).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which no word remains."""
    kept = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^ \t\r\n\x0B\f]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, without an id only if none has one.

    Of rows that are equal in id and text one is kept.
    """
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, id_col="_row").select("_row", "component_id")
    members = keyed.select("_row", "doc_id").distinct().join(groups.distinct(), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return _only(keyed, first.select("first._row")).dropDuplicates(["_row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    keyed = _keyed(docs)
    found = find_contamination(keyed, table(spark, folder, "benchmark"), id_col="_row")
    return _only(keyed, found.where("not contaminated")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
