"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Two fixed permutations of the 32-bit integers give all signature coordinates:
shingles pass the first once; coordinate ``k`` shifts the result by ``k`` around
the circle, applies the second and takes the minimum. Documents that agree in
all coordinates of a band form a bucket. Buckets only say who might be linked:
documents joined through buckets make a family, and links inside a family are
confirmed on the full shingle sets, so the result has no false links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WordHashes, mix64, stored
from .components import components

#: Documents compared at once; what is left to compare in larger families is compared block against block.
BLOCK = 1024


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct ``size``-word shingles of a text as sorted 64-bit hashes."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(size, len(words))
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for j in range(width):
        out = mix64(out + each[j : j + n])
    return np.unique(out)


def _second(x: np.ndarray) -> np.ndarray:
    """The permutation applied after the shift."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Signatures of non-empty shingle sets, one row each."""
    out = np.empty((len(sets), coordinates), np.uint32)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (total < 16_384 or last == first):
            total += len(sets[last])
            last += 1
        starts = np.cumsum([0] + [len(s) for s in sets[first : last - 1]])
        # 64-bit shingle hashes are already scrambled: their upper half is the first permutation's image
        placed = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        for k in range(coordinates):
            out[first:last, k] = np.minimum.reduceat(_second(placed + np.uint32(k)), starts)
        first = last
    return out


def _sketcher(size: int, bands: int, rows: int):
    schema = pa.schema(
        [("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingles(t, size, hashes) for t in batch.column("text").to_pylist()]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    sig = signatures([sets[i] for i in full], bands * rows).astype(np.uint64)
                    banded = np.zeros((len(full), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                    for r in range(rows):
                        banded = mix64(banded + sig[:, r::rows])
                    for i, row in zip(full, banded.astype(np.int64).tolist(), strict=True):
                        keys[i] = row
                yield pa.record_batch(
                    [
                        batch.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    schema=schema,
                )

    return sketch


def linked_pairs(sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Pairs (i, j) that connect all sets whose Jaccard similarity reaches ``similarity`` percent.

    Every pair that shares a shingle is compared by its exact intersection; of
    the links found, only those that join two parts so far apart are returned.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    everything = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], owner[order]
    opens = np.flatnonzero(np.r_[True, everything[1:] != everything[:-1]]) if len(everything) else order
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    found = []
    # where each set's shingles lie in the sorted list, and how many earlier sets hold each
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    run_start = np.repeat(opens, np.diff(np.r_[opens, len(everything)]))
    ends = np.cumsum(sizes)
    for i in range(1, len(sets)):
        at = place[ends[i] - sizes[i] : ends[i]]
        begin = run_start[at]
        length = at - begin
        total = int(length.sum())
        if not total:
            continue
        steps = np.arange(total) - np.repeat(np.cumsum(length) - length, length)
        shared = np.bincount(owner[np.repeat(begin, length) + steps], minlength=i)
        for j in np.flatnonzero(100 * shared >= similarity * (sizes[i] + sizes[:i] - shared)).tolist():
            if shared[j] and (a := root(i)) != (b := root(j)):
                parent[max(a, b)] = min(a, b)
                found.append((i, j))
    return found


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: int = 80,
    bands: int = 25,
    rows: int = 4,
) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``similarity`` percent or more.

    Words are separated by ASCII white space, with A-Z in lower case. A text of
    fewer than ``shingle_words`` words counts as one shingle. Null texts and texts
    without words are linked with nothing; a null id can't name a group.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether it is the document's
    own id). Repeated rows give repeated results. With the default bands, a pair
    at exactly 80 percent escapes all buckets with a chance of 2 in a million.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketcher(shingle_words, bands, rows), "id long, n_shingles long, digest binary, bands array<long>"
        )
    )
    # equal sets are one node, named by the smallest id
    nodes = stored(
        sketches.where("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("node"))
    )
    buckets = (
        sketches.join(nodes.select("digest", F.col("node").alias("id")), ["id", "digest"], "left_semi")
        .select(F.explode("bands").alias("bucket"), "id")
        .distinct()
    )
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    near = stored(buckets.join(leaders.where("leader < last"), "bucket").select("id", "leader").distinct())
    families = components(near)
    links = _links_within(stored(families.join(nodes, "node")), near, texts, shingle_words, similarity)
    roots = components(links)
    named = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    return sketches.join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.coalesce(F.col("component") == F.col("id"), F.lit(True)))
        .otherwise(True)
        .alias("kept"),
    )


def _star_links(members: DataFrame, near: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Verified links (``a``, ``b``) between documents and the earliest leader of their buckets.

    A leader's followers are dealt into runs of about a block, each with a copy of the leader.
    """
    followers = near.where("leader < id").groupBy(F.col("id").alias("node")).agg(F.min("leader").alias("leader"))
    followers = stored(members.select("node", "digest").join(followers, "node"))
    runs = followers.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("runs"))
    leaders = members.join(runs, members["node"] == runs["leader"]).select(
        "node", "digest", "leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)).alias("run")
    )
    dealt = followers.join(runs, "leader").select(
        "node", "digest", "leader", F.pmod(F.xxhash64("node"), F.col("runs")).alias("run")
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets, ids = _own_sets(rows, size)
        leader = int(rows["leader"].iloc[0])
        first = sets[ids.index(leader)]
        found = []
        for i, each in zip(ids, sets, strict=True):
            shared = len(np.intersect1d(first, each, assume_unique=True))
            if i != leader and 100 * shared >= similarity * (len(first) + len(each) - shared):
                found.append(i)
        return pd.DataFrame({"a": found, "b": [leader] * len(found)}, dtype="int64")

    return (
        texts.join(leaders.union(dealt), texts["id"] == F.col("node"))
        .select("node", "digest", "text", "leader", "run")
        .groupBy("leader", "run")
        .applyInPandas(link, "a long, b long")
    )


def _own_sets(rows: pd.DataFrame, size: int) -> tuple[list[np.ndarray], list[int]]:
    """Shingle sets and nodes of ``rows``, without texts of other rows that share a node's id."""
    hashes = WordHashes()
    sets, ids = [], []
    for node, digest, text in zip(rows["node"], rows["digest"], rows["text"], strict=True):
        found = shingles(text, size, hashes)
        if xxhash.xxh3_128_digest(found.tobytes()) == bytes(digest):
            sets.append(found)
            ids.append(node)
    return sets, ids


def _links_within(families: DataFrame, near: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Verified links that connect each family's documents.

    Small families share a task. In a family of more than a block, documents are first
    compared with their leaders only. Those that this joins to the family's largest part, its
    core, needn't be compared with each other. The others are compared with all, block
    against block, so a task holds about two blocks however large the family is,
    and a large group of copies costs no more than its size.
    """
    sizes = stored(families.groupBy("root").count())
    small = sizes.where(F.col("count") <= BLOCK).agg(F.sum("count")).first()[0] or 0
    large = stored(families.join(sizes.where(F.col("count") > BLOCK), "root", "left_semi"))
    stars = stored(_star_links(large, near, texts, size, similarity))
    parts = stored(
        large.join(components(stars).toDF("node", "part"), "node", "left").select(
            "node", "root", F.coalesce("part", "node").alias("part")
        )
    )
    cores = (
        parts.groupBy("root", "part")
        .count()
        .groupBy("root")
        .agg(F.max(F.struct("count", "part")).alias("core"))
        .select("root", "core.part", F.col("core.count").alias("settled"))
    )
    blocks = stored(
        sizes.join(cores, "root", "left").select(
            "root",
            "part",
            (F.col("count") <= BLOCK).alias("small"),
            F.coalesce(F.ceil(F.col("settled") / BLOCK), F.lit(0).cast("long")).alias("core_blocks"),
            F.ceil((F.col("count") - F.coalesce("settled", F.lit(0))) / BLOCK).alias("other_blocks"),
        )
    ).where("other_blocks > 0")
    in_core = parts.join(blocks.select("root", "part"), ["root", "part"], "left_semi")
    in_core = in_core.select("node", F.lit(True).alias("core")).distinct()  # repeated ids are one node
    n_core, n_other = F.col("core_blocks"), F.col("other_blocks")
    draw = F.xxhash64("node")
    lots = small // BLOCK + 1
    dealt = (
        families.join(blocks, "root")
        .join(in_core, "node", "left")
        .select(
            "node",
            "digest",
            "small",
            F.when(F.col("small"), F.pmod(F.xxhash64("root"), F.lit(lots))).otherwise(F.col("root")).alias("family"),
            F.when(F.col("core"), F.pmod(draw, n_core)).otherwise(n_core + F.pmod(draw, n_other)).alias("mine"),
            F.explode(
                F.sequence(F.when(F.col("core"), n_core).otherwise(F.lit(0).cast("long")), n_core + n_other - 1)
            ).alias("other"),
        )
        .select("node", "digest", "small", "family", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets, ids = _own_sets(rows, size)
        pairs = linked_pairs(sets, similarity)
        return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")

    compared = (
        texts.join(dealt, texts["id"] == dealt["node"])
        .select("node", "digest", "text", "small", "family", "one", "two")
        .groupBy("small", "family", "one", "two")
        .applyInPandas(link, "a long, b long")
    )
    return compared.union(stars)
