"""Ready-made jobs: one corpus operator over the tables of a folder.

Each takes a session and the folder that holds the tables, works on every row and
whole text, and returns the operator's findings in a compact form. Where a job
learns from labels, it leaves out every fifth document by a hash of its id, so
that its results there measure how well it does on unseen texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import shared_root

from .common import labelled_texts, table, tokenizer_json
from .compression import learn_quality, score_quality
from .decontamination import find_contamination
from .language import identify_language, learn_profiles
from .lines import drop_repeated_lines
from .minhash import near_duplicates
from .packing import pack_documents
from .quality import judge_quality
from .search import rank_documents
from .sharding import shard_documents
from .toxicity import learn_toxicity, score_toxicity
from .wavelet import read_token_shards, write_token_shards
from .webpages import extract_text


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's labels are kept from learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules of its language and source."""
    return judge_quality(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of up to 2048 tokens."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that lie in passages of ten words shared with benchmark items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(table(spark, folder, "pages"), keep=["url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the languages given for four fifths of them."""
    docs = table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify_language(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, with near-equal bytes in 16 shards and equal texts together."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return shard_documents(docs, 16).select(
        "doc_id",
        "size",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, read them back and locate every document's ids."""
    path = f"{shared_root(spark)}/token_shards/{uuid.uuid4().hex}"
    write_token_shards(table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out())
    labelled = labelled_texts(docs, labels, "toxic", 20_000).select("text", F.col("label").alias("toxic"))
    scored = score_toxicity(docs, learn_toxicity(docs, labelled))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document repeat earlier ones, and a checksum of what remains."""
    kept = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    remaining = F.coalesce("text", F.lit(""))
    return kept.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.octet_length(remaining).cast("long").alias("n_bytes_left"),
        F.crc32(remaining.cast("binary")).alias("left_crc32"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, linked by four-word shingles at 80 percent or more."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three quarters of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = score_quality(docs, learn_quality(labelled_texts(docs, labels.where(~unseen), "quality", 8000)))
    good = F.when(F.col("score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", unseen.alias("held_out"), "score", good.alias("predicted"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents whose words match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
