"""Repeatable previews and seeded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULL first, text by code point)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def sample_rows(df: DataFrame, key: Sequence[str], n: int, seed: int) -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer), the same for the same input and seed.

    Rows are ranked by a 64-bit hash of the seed and the key, ties broken by
    the key itself; every row has the same chance and the choice does not
    depend on partitioning or order. The top-n runs per task, then merges.
    """
    score = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return df.orderBy(score, *[F.col(c).asc_nulls_first() for c in key]).limit(n)
