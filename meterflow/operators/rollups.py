"""Grouped sums of raw and multiplied reading values.

Only ``reading_value`` (the latest value per key) and its multiplied value are
summed; channel columns and ``reading_value_3`` are not. NULLs are skipped and
a group with no non-NULL input sums to NULL. Partial aggregation runs before
the shuffle, so a hot meter or region is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.readings import exact_sum
from meterflow.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, REGION_COLUMNS


def _sums(enriched: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    return enriched.groupBy(*keys).agg(
        exact_sum("reading_value").alias(f"reading_value_sum_{suffix}"),
        exact_sum("reading_value_multiplier").alias(f"reading_value_multiplier_sum_{suffix}"),
    )


def rollup_hourly(enriched: DataFrame) -> DataFrame:
    """Per date, meter and hour of day."""
    return _sums(enriched, ["reading_date", "meter_id", "reading_hour"], "hour").select(
        *HOURLY_COLUMNS
    )


def rollup_daily(enriched: DataFrame) -> DataFrame:
    """Per date and meter, from the enriched rows (not from the hourly rollup)."""
    return _sums(enriched, ["reading_date", "meter_id"], "day").select(*DAILY_COLUMNS)


def rollup_region(enriched: DataFrame) -> DataFrame:
    """Per date, reading instant and exact region text (NULL a group of its own)."""
    return _sums(enriched, ["reading_date", "reading_timestamp", "region"], "region").select(
        *REGION_COLUMNS
    )


def region_daily_totals(enriched: DataFrame) -> DataFrame:
    """Per date and region: enriched row count and the two sums."""
    return enriched.groupBy("reading_date", "region").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_sum("reading_value").alias("value_sum"),
        exact_sum("reading_value_multiplier").alias("value_multiplier_sum"),
    )


def totals_by_date(enriched: DataFrame) -> DataFrame:
    """Per date: enriched row count and the two sums."""
    return enriched.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_sum("reading_value").alias("value_sum"),
        exact_sum("reading_value_multiplier").alias("value_multiplier_sum"),
    )


def channel_daily_totals(state: DataFrame) -> DataFrame:
    """Per date and meter: the sum of each known channel and the number of slots."""
    return state.groupBy("reading_date", "meter_id").agg(
        exact_sum("reading_type_A").alias("channel_a_sum"),
        exact_sum("reading_type_B").alias("channel_b_sum"),
        exact_sum("reading_type_C").alias("channel_c_sum"),
        exact_sum("reading_type_D").alias("channel_d_sum"),
        F.count(F.lit(1)).alias("slots"),
    )
