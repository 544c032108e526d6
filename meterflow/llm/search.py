"""Ranked lexical search: the best documents for each of many queries, found with two trees.

The score of a document for a query is the sum, over the query's terms, of the
term's weight (rare terms weigh more) times its share in the document (saturating,
and less in long documents). One tree is built over the queries and one over each
block of documents. A node holds, for every term, the largest value of anything
below it, so the product of two nodes bounds the score of every pair below them.
Where that bound is less than the weakest of the best scores that the node's
queries have already, the whole pair of nodes is left out. Nothing that could
still rank is ever skipped, so the result is exact.

All scores are whole numbers below 2**53, so sums of doubles are exact too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Different terms of the queries that are searched at once; further queries follow in a block of their own.
TERMS_AT_ONCE = 8192
#: Documents in a block, its branches and its leaves.
BLOCK, BRANCH, LEAF = 2048, 256, 32
#: Queries below a leaf, and nodes below a branch.
TOGETHER = 8
#: One in so many documents is searched first, which gives every query a score to beat.
FIRST_LOOK = 16
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes | None) -> list[bytes]:
    """ASCII letters and digits and everything beyond ASCII make terms; only A to Z are lower-cased."""
    return (text or b"").translate(_TERMS).split()


@dataclass
class Node:
    """Some queries with, for each of their terms (``columns``), the largest weight among them."""

    queries: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    children: list[Node] = field(default_factory=list)


def query_tree(weights: np.ndarray) -> Node:
    """A tree over the rows of ``weights`` (queries by terms). Queries that share their heaviest terms lie together."""

    def node(queries: np.ndarray, children: list[Node]) -> Node:
        most = weights[queries].max(axis=0)
        columns = np.flatnonzero(most)
        return Node(queries, columns, most[columns], children)

    order = np.lexsort(np.argsort(-weights, axis=1, kind="stable")[:, :3].T[::-1])
    level = [node(order[i : i + TOGETHER], []) for i in range(0, len(order), TOGETHER)]
    while len(level) > 1:
        groups = [level[i : i + TOGETHER] for i in range(0, len(level), TOGETHER)]
        level = [node(np.concatenate([n.queries for n in g]), g) for g in groups]
    return level[0]


class BestDocuments:
    """The ``k`` best documents of each query so far; ``floors`` are the scores that a further one must reach."""

    def __init__(self, weights: np.ndarray, k: int, floors: np.ndarray) -> None:
        self._weights, self._k, self._floors = weights, k, np.maximum(floors, 1.0)
        self._tree = query_tree(weights)
        none = (np.empty(0), np.empty(0, np.int64))
        self.best = [none] * len(weights)

    def add(self, ids: np.ndarray, shares: np.ndarray) -> None:
        """Search a block: up to ``BLOCK`` documents with their ``shares`` (documents by terms, rows of zeros at the end)."""
        leaves = shares.reshape(BLOCK // LEAF, LEAF, -1).max(axis=1)
        branches = leaves.reshape(BLOCK // BRANCH, BRANCH // LEAF, -1).max(axis=1)
        self._visit(self._tree, (branches, leaves), 0, np.arange(len(branches)), ids, shares)

    def _visit(self, node: Node, levels: tuple, level: int, places: np.ndarray, ids: np.ndarray, shares: np.ndarray) -> None:
        bounds = levels[level][np.ix_(places, node.columns)].astype(float) @ node.weights
        places = places[bounds >= self._floors[node.queries].min()]
        if not len(places):
            return
        if level + 1 < len(levels):
            wider = BRANCH // LEAF
            places, level = (places[:, None] * wider + np.arange(wider)).ravel(), level + 1
        elif not node.children:
            self._score(node, (places[:, None] * LEAF + np.arange(LEAF)).ravel(), ids, shares)
            return
        for child in node.children or [node]:
            self._visit(child, levels, level, places, ids, shares)

    def _score(self, node: Node, rows: np.ndarray, ids: np.ndarray, shares: np.ndarray) -> None:
        scores = shares[np.ix_(rows, node.columns)].astype(float) @ self._weights[np.ix_(node.queries, node.columns)].T
        for query, found in zip(node.queries, scores.T, strict=True):
            good = found >= self._floors[query]
            if good.any():
                best, of = self.best[query]
                best, of = np.r_[best, found[good]], np.r_[of, ids[rows[good]]]
                order = np.lexsort((of, -best))[: self._k]
                self.best[query] = best[order], of[order]
                if len(order) == self._k:
                    self._floors[query] = max(self._floors[query], best[order[-1]])


def term_table(docs: DataFrame, terms: Sequence[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, ``length`` in terms, and ``term`` (places in ``terms``) with ``times`` each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                places = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                lengths.append(len(words))
                found.append(np.unique(places[places >= 0], return_counts=True))
            offsets = pa.array(np.cumsum([0] + [len(f[0]) for f in found]), pa.int32())
            lists = [np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1)]
            columns = [batch.column("id"), pa.array(lengths, pa.int64())]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in lists]
            yield pa.record_batch(columns, names=["id", "length", "term", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, "id long, length long, term array<int>, times array<int>")


def _search(table: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int, k: int, floors: np.ndarray) -> DataFrame:
    """The ``k`` best documents of each query among those that one task reads: ``query``, ``id`` and ``score``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(weights, k, floors)
        heaviest = weights.max(axis=0)
        for batch in batches:
            ids = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            lists = batch.column("term")
            sizes = np.diff(lists.offsets.to_numpy())
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "times"))
            m = 50 + 50 * length * n_docs // max(n_terms, 1)
            row = np.repeat(np.arange(len(ids)), sizes)
            share = 1_000_000_000 * times // (1000 * times + 20 * m[row])
            # documents with the same telling term lie together, so that their node's bound stays close to their scores
            worth = np.zeros(len(ids))
            np.maximum.at(worth, row, heaviest[term] * share)
            first = np.zeros(len(ids), np.int64)
            top = heaviest[term] * share == worth[row]
            first[row[top]] = term[top]
            order = np.lexsort((-worth, first))
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.arange(len(ids))
            place = rank[row]
            by_place = np.argsort(place, kind="stable")
            place, term, share = place[by_place], term[by_place], share[by_place]
            for start in range(0, len(ids), BLOCK):
                a, b = np.searchsorted(place, (start, start + BLOCK))
                shares = np.zeros((BLOCK, weights.shape[1]), np.float32)  # shares stay below 2**24, so they are exact
                shares[place[a:b] - start, term[a:b]] = share[a:b]
                best.add(ids[order[start : start + BLOCK]], shares)
        sizes = [len(s) for s, _ in best.best]
        scores, ids = (np.concatenate([b[i] for b in best.best]) for i in (0, 1))
        yield pa.record_batch(
            {
                "query": pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()),
                "id": pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                "score": pa.array(scores.astype(np.int64)),
            }
        )

    return table.where(F.size("term") > 0).mapInArrow(find, "query int, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: the query's id, ``rank`` (from 1), the document's id and ``score``.

    With N documents that have a term, L terms in all of them, n terms in this one, and a term that occurs tf times
    here and in df documents, the term's weight is floor(1000 ln((2N + 2) / (2df + 1))), its share
    10**9 tf div (1000 tf + 20 (50 + 50 n N div L)), and the score the sum of their products. Only documents with a
    score above 0 rank; equal scores rank by id, nulls last.

    Rows of ``queries`` with one id make one query of all their terms. Null and empty texts have no term and are
    never found; as queries they find nothing. Repeated documents rank each.
    """
    texts = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).cast("binary").alias("text"))
    texts = texts.where("text is not null").distinct()
    # queries go to the tasks in blocks of bounded size; usually there is one
    n_words = texts.agg(F.sum(F.size(F.split(F.col("text").cast("string"), "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    blocks = -(-n_words // TERMS_AT_ONCE)
    texts = stored(texts.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1)))))
    out = None
    for block in range(blocks):
        found = _best_for(docs, texts.where(F.col("block") == block).collect(), k, id_col, text_col)
        if found is not None:
            names, ranked = found
            items = docs.sparkSession.createDataFrame(names, texts.select(F.lit(0).alias("query"), "item").schema)
            part = ranked.join(F.broadcast(items), "query").select("item", "rank", "id", "score")
            out = part if out is None else out.union(part)
    if out is None:
        out = texts.select("item", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score")).limit(0)
    return out.select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def _best_for(docs: DataFrame, rows: list, k: int, id_col: str, text_col: str) -> tuple[list, DataFrame] | None:
    """Names of the queries in ``rows`` and their best documents."""
    wanted: dict = {}
    for r in rows:
        wanted.setdefault(r["item"], set()).update(terms_of(bytes(r["text"])))
    wanted = {item: terms for item, terms in wanted.items() if terms}
    if not wanted:
        return None
    terms = sorted(set().union(*wanted.values()))
    table = stored(term_table(docs, terms, id_col, text_col))
    n_docs, n_terms = table.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    if not n_docs:
        return None
    holding = np.zeros(len(terms))
    for term, n in table.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))
    place = {t: i for i, t in enumerate(terms)}
    weights = np.zeros((len(wanted), len(terms)))
    for i, own in enumerate(wanted.values()):
        columns = [place[t] for t in own]
        weights[i, columns] = weight[columns]
    # the scores that a part of the documents reaches: no query's weakest one can end up lower
    floors = np.zeros(len(wanted))
    part = table.where(F.pmod(F.xxhash64("id", "term", "times"), F.lit(FIRST_LOOK)) == 0)
    for query, score in _ranked(_search(part, weights, n_docs, n_terms, k, floors), k).where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    return list(enumerate(wanted)), _ranked(_search(table, weights, n_docs, n_terms, k, floors), k)
