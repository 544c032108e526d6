"""Token shards stored as wavelet matrices.

A wavelet matrix keeps a token sequence as one bit-plane per bit of an id. Before
each next plane the tokens are parted, zeros first, by the current bit. Counts of
ones at regular steps turn every plane into a rank structure, so single tokens,
counts of a token and its occurrences are found without unpacking the shard.

File format: one Parquet file per shard with one row: the shard's number, its
first document, its documents' ids and lengths, and ``image``: the matrix as
built by ``WaveletMatrix.to_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import by_size, spaced_words, worker_encoder

#: Bits between two entries of a plane's rank directory.
STEP = 512
#: Shards whose start positions (16 bytes each) are sent to all executors; beyond it, Spark shuffles them.
MOST_BROADCAST = 10_000_000
_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, image binary"


class WaveletMatrix:
    """Rank, select and access over a sequence of token ids."""

    def __init__(self, length: int, planes: list[np.ndarray]) -> None:
        self.length = length
        self.planes = planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for level in range(bits - 1, -1, -1):
            if level == 7:
                tokens = tokens.astype(np.uint8)  # higher bits are stored by now
            ones = (tokens & tokens.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones))
            if level:
                tokens = np.concatenate([tokens.take(np.flatnonzero(~ones)), tokens.take(np.flatnonzero(ones))])
        return cls(length=len(tokens), planes=planes)

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.planes)], "<u8").tobytes()
        return head + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, image: bytes) -> WaveletMatrix:
        length, bits = (int(x) for x in np.frombuffer(image, "<u8", 2))
        width = -(-length // 8)
        body = np.frombuffer(image, np.uint8, offset=16)
        return cls(length, [body[i * width : (i + 1) * width] for i in range(bits)])

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        values = np.zeros(self.length, np.uint8)
        for level, plane in enumerate(reversed(self.planes)):
            if level in (8, 16):
                values = values.astype(np.uint16 if level == 8 else np.uint32)
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            n_zero = self.length - int(np.count_nonzero(ones))
            above = np.empty_like(values)
            above[~ones] = values[:n_zero]
            above[ones] = values[n_zero:] | values.dtype.type(1 << level)
            values = above
        return values

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if self._ranks is None:
            self._ranks = []
            for plane in self.planes:
                ones = np.bitwise_count(np.pad(plane, (0, -len(plane) % (STEP // 8)))).reshape(-1, STEP // 8)
                self._ranks.append(np.r_[0, np.cumsum(ones.sum(1, dtype=np.int64))])
        block, plane = end // STEP, self.planes[level]
        rest = np.unpackbits(plane[block * STEP // 8 : -(-end // 8)], count=end - block * STEP)
        return int(self._ranks[level][block]) + int(rest.sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            value = value << 1 | bit
            at = self.length - self._ones(level, self.length) + ones if bit else at - ones
        return value

    def _narrow(self, token: int, end: int) -> tuple[int, int]:
        """Where ``token``'s occurrences before ``end`` lie below the last plane."""
        low, high = 0, end
        for level in range(len(self.planes)):
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.length - self._ones(level, self.length)
                low, high = zeros + self._ones(level, low), zeros + self._ones(level, high)
            else:
                low, high = low - self._ones(level, low), high - self._ones(level, high)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end`` (in all by default)."""
        if token >> len(self.planes):
            return 0
        low, high = self._narrow(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The position of a token's ``nth`` occurrence, counted from 0."""
        if not 0 <= nth < self.rank(token):
            raise IndexError(nth)
        at = self._narrow(token, self.length)[0] + nth
        for level in range(len(self.planes) - 1, -1, -1):
            ones_before = self.length - self._ones(level, self.length)
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - ones_before if bit else at
            low, high = 0, self.length  # the smallest end whose prefix holds wanted + 1 such bits
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at


def write_token_shards(
    docs: DataFrame,
    tokenizer: str,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    bits: int = 16,
    shard_tokens: int = 1 << 22,
) -> None:
    """Encode all documents and write them to ``path`` as shards in ascending order of their ids.

    ``tokenizer`` is the definition (JSON) of a byte-level tokenizer whose ids fit
    in ``bits``. A null or empty text is just its end id. Null ids come first, and
    rows with equal ids lie in the order of their texts. A shard ends with the
    document that reaches ``shard_tokens``.
    """
    schema = pa.schema(
        [
            ("shard", pa.int64()),
            ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())),
            ("image", pa.binary()),
        ]
    )

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, spaced_words)
        number = TaskContext.get().partitionId() << 33
        ids: list = []
        texts: list[np.ndarray] = []
        held = 0

        def closed() -> pa.RecordBatch:
            image = WaveletMatrix.build(np.concatenate(texts), bits).to_bytes()
            return pa.record_batch(
                [pa.array([v], f.type) for v, f in zip((number, held, ids, [len(t) for t in texts], image), schema, strict=True)],
                schema=schema,
            )

        for whole in batches:
            for batch in by_size(whole):
                encoded = encoder.encode(batch.column("text").to_pylist(), end_id)
                for doc, tokens in zip(batch.column("id").to_pylist(), encoded, strict=True):
                    ids.append(doc)
                    texts.append(tokens.astype(np.uint16 if bits <= 16 else np.uint32))
                    held += len(tokens)
                    if held >= shard_tokens:
                        yield closed()
                        number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield closed()

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(shard, _SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of shards: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (32-bit little-endian)."""
    shards = spark.read.schema(_SCHEMA).parquet(path)
    # one number for each shard: a hundred terabytes of text make some ten million shards
    bases = shards.select(
        "shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("base")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs, counts, image in zip(*(batch.column(c) for c in batch.schema.names), strict=True):
                tokens = WaveletMatrix.from_bytes(image.as_py()).tokens()
                counts = np.array(counts.as_py(), np.int64)
                ends = np.cumsum(counts)
                for at in range(0, len(counts), 1000):
                    part = slice(at, at + 1000)
                    rows = zip(ends[part] - counts[part], ends[part], strict=True)
                    yield pa.record_batch(
                        {
                            "shard": pa.array([number.as_py()] * len(counts[part]), pa.int64()),
                            "doc_id": docs.values[at : at + 1000],
                            "start": pa.array(ends[part] - counts[part]),
                            "n_tokens": pa.array(counts[part]),
                            "ids": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in rows], pa.binary()),
                        }
                    )

    documents = shards.select("shard", "doc_ids", "doc_tokens", "image").mapInArrow(
        unpack, "shard long, doc_id long, start long, n_tokens long, ids binary"
    )
    few = shards.count() <= MOST_BROADCAST
    return documents.join(F.broadcast(bases) if few else bases, "shard").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"
    )
