"""Sharding of documents into a fixed number of shards of near-equal bytes.

Documents with equal texts form an indivisible group. Best-fit-decreasing puts
the largest group first, each into the open shard with the least room that still
takes it, found in a balanced tree; the smallest capacity with which the groups
fit the wanted number of shards makes the sizes near equal.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Small groups travel in lots; a lot holds about this part of a shard.
LOTS_PER_SHARD = 512
#: Rows that one task numbers.
ROWS_PER_RUN = 200_000


class RoomTree:
    """A balanced search tree (a treap) of shards by the room they have left."""

    def __init__(self) -> None:
        self._root: list | None = None  # [key, priority, left, right]

    def insert(self, room: int, shard: int) -> None:
        key = (room, shard)
        priority = hashlib.blake2b(repr(key).encode(), digest_size=8).digest()
        low, high = self._split(self._root, key)
        self._root = self._merge(self._merge(low, [key, priority, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node, above = high, None
        while node[2] is not None:
            above, node = node, node[2]
        if above is None:
            high = node[3]
        else:
            above[2] = node[3]
        self._root = self._merge(low, high)
        return node[0]

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item, with as few shards of ``capacity`` as best fit opens."""
    tree, shards, out = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"an item of {sizes[i]} exceeds the capacity {capacity}")
        room, shard = tree.take_tightest(sizes[i]) or (capacity, shards)
        shards = max(shards, shard + 1)
        out[i] = shard
        tree.insert(room - sizes[i], shard)
    return out


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """Shards 0 to ``shards - 1`` for the items, at the least capacity found that suffices."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // shards)), max(max(sizes), 2 * -(-sum(sizes) // shards))
    best = best_fit_decreasing(sizes, high)  # two half-full shards would have been one, so this always suffices
    while low < high:
        middle = (low + high) // 2
        found = best_fit_decreasing(sizes, middle)
        if max(found) < shards:
            best, high = found, middle
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard so that the shards' bytes are near equal and equal texts stay together.

    A document's size is the UTF-8 length of its text plus one; all null texts
    are one group of size one each. A group larger than an even share has a shard
    of its own. The groups that weigh a lot are packed one by one (there can be
    only ``shards * LOTS_PER_SHARD`` of them); the others travel in lots of
    hashed groups, so the list to pack has the same bound at any input size.

    Returns the input's columns (a clashing name gives way) with ``size``,
    ``shard`` and ``slot``, a gapless number from 0 in each shard.
    """
    docs = docs.drop("size", "shard", "slot")
    text = F.col(text_col)
    group = F.coalesce(F.unhex(F.md5(text.cast("binary"))), F.lit(b""))
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    lots = shards * LOTS_PER_SHARD
    weights = stored(
        docs.select(group.alias("group"), size.alias("size"))
        .groupBy("group")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    total, rows = weights.agg(F.sum("size"), F.sum("rows")).first()
    heavy = F.col("size") > (total or 0) // lots
    lot = F.pmod(F.xxhash64("group"), F.lit(lots))
    items = (
        weights.select(F.when(heavy, F.col("group")).alias("group"), F.when(~heavy, lot).alias("lot"), "size")
        .groupBy("group", "lot")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "lot", "group")
        .collect()  # at most 2 * lots rows
    )
    found = fit_into([r["size"] for r in items], shards)
    spark = docs.sparkSession
    placed = spark.createDataFrame(
        [(r["group"], r["lot"], s) for r, s in zip(items, found, strict=True)], "item_group binary, lot long, shard int"
    )
    marked = docs.withColumns({"size": size, "_group": group})
    by_group = placed.where("lot is null").select(F.col("item_group").alias("_group"), F.col("shard").alias("_own"))
    by_lot = placed.where("lot is not null").select(F.col("lot").alias("_lot"), F.col("shard").alias("_shared"))
    # both sides have at most 2 * lots rows
    sharded = (
        marked.withColumn("_lot", F.pmod(F.xxhash64("_group"), F.lit(lots)))
        .join(F.broadcast(by_group), "_group", "left")
        .join(F.broadcast(by_lot), "_lot", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
        .drop("_own", "_shared", "_lot", "_group")
    )
    numbered = _numbered(sharded, (rows or 0) // ROWS_PER_RUN + 1, id_col)
    return numbered.select(*docs.columns, "size", "shard", "slot")


def _numbered(sharded: DataFrame, runs: int, id_col: str) -> DataFrame:
    """Number each shard's rows without gaps; a shard is dealt into runs, so no task holds a whole one."""
    run = F.pmod(F.xxhash64(id_col), F.lit(runs))
    ahead = Window.partitionBy("shard").orderBy("_run")
    counts = stored(sharded.groupBy("shard", run.alias("_run")).count())
    bases = counts.select("shard", "_run", (F.sum("count").over(ahead) - F.col("count")).alias("_base"))
    within = Window.partitionBy("shard", "_run").orderBy(id_col, "size")
    return (
        sharded.withColumn("_run", run)
        .withColumn("_rank", F.row_number().over(within))
        .join(bases, ["shard", "_run"])
        .withColumn("slot", (F.col("_base") + F.col("_rank") - 1).cast("long"))
        .drop("_run", "_rank", "_base")
    )
