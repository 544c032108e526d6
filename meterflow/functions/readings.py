"""Per-row reading expressions: channel split, time keys, scaling, stamping."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import instant, utc_date, utc_hour
from meterflow.schemas import KNOWN_CHANNELS

# Summing as fixed-point makes every total independent of summation order, so
# incremental refreshes, full recomputes and the three rollups reproduce
# bit-identical figures. Nine decimals keep values that a meter can tell apart.
SUM_DECIMAL = "decimal(28,9)"


def split_channels(
    df: DataFrame,
    channels: tuple[str, ...] = KNOWN_CHANNELS,
    type_col: str = "reading_type",
    value_col: str = "reading_value",
) -> DataFrame:
    """Copy the value into ``reading_type_<X>`` for the row's exact type X.

    The other channel columns are NULL; an unknown or NULL type leaves all of
    them NULL. Row count is unchanged (this is a projection, not a pivot).
    """
    t, v = F.col(type_col), F.col(value_col)
    return df.withColumns({f"reading_type_{c}": F.when(t == F.lit(c), v) for c in channels})


def time_keys(ts_col: str = "reading_timestamp") -> dict[str, Column]:
    """``reading_date`` and ``reading_hour`` (0-23) of an instant, both in UTC."""
    return {"reading_date": utc_date(ts_col), "reading_hour": utc_hour(ts_col)}


def add_time_keys(df: DataFrame, ts_col: str = "reading_timestamp") -> DataFrame:
    """Add ``reading_date`` and ``reading_hour`` (0-23), both in UTC."""
    return df.withColumns(time_keys(ts_col))


def channel_view(df: DataFrame) -> DataFrame:
    """The per-row view a feed hands to the upsert: channel columns plus time keys."""
    return add_time_keys(split_channels(df))


def scale_by_multiplier(df: DataFrame) -> DataFrame:
    """``reading_value_multiplier`` = value x multiplier; NULL if either is NULL."""
    return df.withColumn(
        "reading_value_multiplier", F.col("reading_value") * F.col("voltage_multiplier")
    )


def scale_by_constant(df: DataFrame, factor: int = 3, name: str = "reading_value_3") -> DataFrame:
    """``reading_value_3`` = value x 3."""
    return df.withColumn(name, F.col("reading_value") * F.lit(factor))


def stamp_batch(df: DataFrame, column: str, at: datetime | str | None = None) -> DataFrame:
    """Stamp every row with one instant; the current time when none is given."""
    value = instant(at) if at is not None else F.current_timestamp()
    return df.withColumn(column, value)


def exact_sum(c: Column | str) -> Column:
    """Sum of values of up to nine decimals, accumulated exactly and returned as double.

    NULLs are skipped and a group with no non-NULL input sums to NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(SUM_DECIMAL)).cast("double")
