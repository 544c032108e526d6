"""Packing of tokenized documents into training sequences of fixed capacity.

Harmonic packing: a piece belongs to the class ``k`` whose bins take exactly
``k`` such pieces (``k = capacity // length``). Filling a bin therefore needs no
search and no knowledge of other bins, and every worker fills its own. As
documents may be cut, a remainder that would leave much of its share of a bin
empty is cut to the largest length that fills a bin of the next class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import bare_words, worker_encoder

_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def piece_lengths(tokens: int, capacity: int, slack: int) -> list[int]:
    """Cut a document of ``tokens`` ids so that each piece wastes at most ``slack`` ids of a full bin."""
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        take = rest if k * rest >= capacity - slack else capacity // (k + 1)
        out.append(take)
        rest -= take
    return out


class _Bins:
    """The bins of one worker. A piece is (document id, start, ids, ids of the document)."""

    def __init__(self, capacity: int, slack: int, first_id: int) -> None:
        self.capacity, self.slack, self.next_id = capacity, slack, first_id
        self.open: dict[int, list] = defaultdict(list)
        self.rows: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            self.rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity, self.slack):
            k = self.capacity // length
            self.open[k].append((doc, start, ids[start : start + length], len(ids)))
            start += length
            if len(self.open[k]) == k:
                self._close(self.open.pop(k))

    def finish(self) -> None:
        """String the pieces of unfilled bins together, less than one bin for each class.

        They are cut at capacity; what then remains is cut into powers of two,
        which need no padding.
        """
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        self.open.clear()
        left = sum(len(p[2]) for p in rest)
        bin_, room = [], 0
        for doc, start, ids, tokens in rest:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                bin_.append((doc, start, part, tokens))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self._close(bin_)
                    bin_ = []

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows, strict=True)) or [[] for _ in _SCHEMA]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    slack: int = 16,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the definition (JSON) of a tokenizer that drops white space.
    A null or empty text is just its end id. Returns one row per piece: the
    document's id, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. One pass, no shuffle: each task packs the rows it reads, so
    repeated rows and repeated ids need no special care.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, bare_words)
        bins = _Bins(capacity, slack, TaskContext.get().partitionId() << 33)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                encoded = encoder.encode(batch.column("text").to_pylist(), end_id)
                for doc, ids in zip(batch.column("id").to_pylist(), encoded, strict=True):
                    bins.add(doc, ids)
                yield bins.taken()
        bins.finish()
        yield bins.taken()

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(
            pack,
            "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
        .withColumnRenamed("id", id_col)
    )
