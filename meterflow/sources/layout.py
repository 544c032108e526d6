"""Physical layout of stored tables: clustering within date partitions and file sizing.

Stock Spark has no clustering service, so layout is decided when a table is
written: rows are range-partitioned on ``(reading_date, cluster key)`` and
sorted within each task, so every file covers a narrow range of the key and
Parquet min/max statistics let filters skip files.

For several columns at once the cluster key is a Z-order (Morton) value: each
column is mapped to a 6-bit rank that preserves its order, and the bits are
interleaved, so a filter on any one column still skips most files. Four such
ranks part a date into 16 million cells, far more than it has files.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import MICROS_PER_DAY, utc_hour

RANK_BITS = 6
RANK_MAX = (1 << RANK_BITS) - 1
TARGET_FILE_BYTES = 128 * 1024 * 1024


def clustered(df: DataFrame, partition_col: str | None, cluster_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition on (partition column, cluster key) and sort within tasks.

    The number of tasks follows ``spark.sql.shuffle.partitions`` and adaptive
    execution coalesces small ones, so each file nears the advisory size. Computed
    keys are worked out once for each row, not at every comparison.
    """
    computed = {f"_key_{i}": c for i, c in enumerate(cluster_by) if not isinstance(c, str)}
    keys = ([partition_col] if partition_col else []) + [
        c if isinstance(c, str) else f"_key_{i}" for i, c in enumerate(cluster_by)
    ]
    return df.withColumns(computed).repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*computed)


def clustered_files(
    df: DataFrame,
    partition_col: str,
    cluster_by: Sequence[Column | str],
    files_per_partition: Mapping[date, int],
) -> DataFrame:
    """Like ``clustered`` but with the given number of files for each partition value.

    Every file has a number of its own. A partition value with several files is
    cut at quantiles of the first cluster key, which must be a number or a timestamp.
    """
    spark = df.sparkSession
    keys = [F.col(c) if isinstance(c, str) else c for c in cluster_by]
    rank = keys[0].cast("double")
    cuts: dict[date, list[float]] = {}
    for n in sorted({n for n in files_per_partition.values() if n > 1}):
        days = [F.lit(d) for d, k in files_per_partition.items() if k == n]
        steps = F.array(*(F.lit(i / n) for i in range(1, n)))
        found = df.where(F.col(partition_col).isin(days)).groupBy(partition_col)
        cuts |= {r[0]: r[1] or [] for r in found.agg(F.percentile_approx(rank, steps)).collect()}
    plan, first = [], 0
    for d, n in sorted(files_per_partition.items()):
        plan.append((d, first, cuts.get(d, [])))
        first += n
    # one row for each partition value
    numbers = spark.createDataFrame(plan, f"`{partition_col}` date, _first int, _cuts array<double>")
    file = F.col("_first") + F.size(F.filter("_cuts", lambda cut: cut < rank))
    return (
        df.join(F.broadcast(numbers), partition_col)
        .withColumn("_file", file.cast("int"))
        .repartitionById(max(1, first), "_file")
        .sortWithinPartitions(partition_col, *keys)
        .select(df.columns)
    )


def files_for_bytes(byte_counts: Mapping[date, int], target_bytes: int = TARGET_FILE_BYTES) -> dict[date, int]:
    """``ceil(bytes / target)`` files per partition, at least one."""
    return {d: max(1, math.ceil(b / target_bytes)) for d, b in byte_counts.items()}


def stored_bytes(df: DataFrame, partition_col: str = "reading_date") -> dict[date, int]:
    """Bytes on storage per partition value of a table read from files.

    Every file that holds rows counts once, with its whole size, however many
    tasks read it. One row per partition value returns to the driver.
    """
    files = df.select(
        partition_col, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).distinct()
    return {r[0]: int(r[1]) for r in files.groupBy(partition_col).agg(F.sum("bytes")).collect()}


def _scaled(value: Column, lo: Column, hi: Column) -> Column:
    """Map ``value`` in ``[lo, hi]`` linearly onto ``0..RANK_MAX``."""
    span = F.greatest(hi - lo, F.lit(1))
    rank = F.floor((value - lo) * F.lit(RANK_MAX) / span)
    return F.least(F.greatest(rank, F.lit(0)), F.lit(RANK_MAX)).cast("long")


def place_among(value: Column, bounds: Sequence[float] | Sequence[str]) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``, by a balanced tree of comparisons."""

    def place(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(bounds[mid]), place(lo, mid)).otherwise(place(mid + 1, hi))

    return place(0, len(bounds))


def rank_by_bounds(value: Column, bounds: Sequence[float] | Sequence[str]) -> Column:
    """Order-preserving rank of ``value`` among quantile ``bounds``, spread over the rank range. NULL ranks 0."""
    cuts = sorted(set(bounds))
    if not cuts:
        return F.lit(0).cast("long")
    rank = F.floor(place_among(value, cuts) * F.lit(RANK_MAX) / F.lit(len(cuts))).cast("long")
    return F.when(value.isNull(), F.lit(0).cast("long")).otherwise(rank)


def time_of_day_rank(ts: Column | str) -> Column:
    """Rank of an instant within its UTC day."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(col), F.lit(MICROS_PER_DAY))
    return F.coalesce(_scaled(micros, F.lit(0), F.lit(MICROS_PER_DAY - 1)), F.lit(0).cast("long"))


def hour_rank(hour: Column | str) -> Column:
    col = F.col(hour) if isinstance(hour, str) else hour
    return F.coalesce(_scaled(col.cast("long"), F.lit(0), F.lit(23)), F.lit(0).cast("long"))


def interleave(ranks: Sequence[Column]) -> Column:
    """Z-order value: the bits of the ranks interleaved, most significant first.

    The bits of a rank are spread by one look-up in a table of all ranks, which keeps the compiled expression small.
    """
    k = len(ranks)

    def spread(rank: int, place: int) -> int:
        return sum((rank >> bit & 1) << (bit * k + k - 1 - place) for bit in range(RANK_BITS))

    out = F.lit(0).cast("long")
    for i, rank in enumerate(ranks):
        table = F.array(*(F.lit(spread(r, i)).cast("long") for r in range(RANK_MAX + 1)))
        out = out.bitwiseOR(F.get(table, rank.cast("int")))
    return out


def quantile_bounds(df: DataFrame, column: str, buckets: int = 16, error: float = 0.005) -> list[float]:
    """Approximate quantile bounds of a numeric column (``buckets - 1`` values)."""
    probs = [i / buckets for i in range(1, buckets)]
    return [b for b in df.approxQuantile(column, probs, error) if b is not None]


def enriched_order(meters: DataFrame, regions: DataFrame) -> Column:
    """Z-order of enriched readings on hour, instant, meter and region.

    Meters are ranked by quantiles of ``meters.meter_id`` and regions by the names in ``regions``.
    """
    return interleave(
        [
            hour_rank(utc_hour("reading_timestamp")),
            time_of_day_rank("reading_timestamp"),
            rank_by_bounds(F.col("meter_id"), quantile_bounds(meters, "meter_id")),
            rank_by_bounds(F.col("region"), text_bounds(regions, "region")),
        ]
    )


def text_bounds(df: DataFrame, column: str, buckets: int = 16, sample: int = 10_000) -> list[str]:
    """Bounds that part the distinct texts of a column into ``buckets``, from at most ``sample`` of them."""
    names = df.select(column).where(F.col(column).isNotNull()).distinct()
    found = sorted(r[0] for r in names.orderBy(F.xxhash64(column)).limit(sample).collect())
    return [found[i * len(found) // buckets] for i in range(buckets)] if len(found) > buckets else found
