"""Enrichment: the day's multiplier and the region valid at the reading instant.

Both dimensions are first brought together as one row for each meter and UTC day,
holding the day's multipliers and the intervals that touch it. The readings are
then joined once, on meter and day, and the matches unfolded. As nothing after the
join relies on its partitioning, adaptive execution can split the day of a meter
that reports far more often than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.readings import scale_by_constant, scale_by_multiplier
from meterflow.functions.time import utc_date, utc_hour
from meterflow.schemas import ENRICHED_COLUMNS, STATE_COLUMNS


#: Columns that follow from others of the same row, so that rows can be moved without them.
DERIVED_COLUMNS = ["reading_hour", "reading_value_multiplier", "reading_value_3"]


def with_derived(enriched: DataFrame) -> DataFrame:
    """Enriched readings with their ``DERIVED_COLUMNS``."""
    hours = enriched.withColumn("reading_hour", utc_hour("reading_timestamp"))
    return scale_by_constant(scale_by_multiplier(hours))


def usable_intervals(topology: DataFrame) -> DataFrame:
    """Intervals that can hold an instant: a non-NULL end after the start."""
    return topology.where(
        F.col("ending_timestamp").isNotNull()
        & (F.col("starting_timestamp") < F.col("ending_timestamp"))
    )


def intervals_by_day(topology: DataFrame, days: Sequence[date]) -> DataFrame:
    """One row per usable interval and day of ``days`` (UTC) that it touches, as ``bin_date``."""
    all_days = F.array(*(F.lit(d) for d in sorted(set(days)))).cast("array<date>")
    start, end = utc_date("starting_timestamp"), utc_date("ending_timestamp")
    touched = F.filter(all_days, lambda d: (d >= start) & (d <= end))
    return usable_intervals(topology).withColumn("bin_date", F.explode(touched))


def dimension_days(multipliers: DataFrame, topology: DataFrame, days: Sequence[date]) -> DataFrame:
    """One row per meter and day with its ``multipliers`` and its ``intervals``, repeated rows included."""
    factor = F.struct("voltage_multiplier")
    period = F.struct("starting_timestamp", "ending_timestamp", "region", "update_timestamp")
    by_factor = multipliers.where(F.col("reading_date").isin([F.lit(d) for d in days])).select(
        "meter_id", "reading_date", factor.alias("_factor")
    )
    by_period = intervals_by_day(topology, days).select(
        "meter_id", F.col("bin_date").alias("reading_date"), period.alias("_period")
    )
    both = by_factor.unionByName(by_period, allowMissingColumns=True)
    grouped = both.groupBy("meter_id", "reading_date").agg(
        F.collect_list("_factor").alias("_factors"), F.collect_list("_period").alias("_periods")
    )
    # a day's number instead of its date: Spark then shuffles the groups for the join, which lets it split crowded days
    return grouped.select("meter_id", F.unix_date("reading_date").alias("_day"), "_factors", "_periods")


def enrich(
    state: DataFrame, multipliers: DataFrame, topology: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """The wide reading table: state + multiplier + scaled values + region.

    Every multiplier row of the day and every interval with ``start <= instant <
    end`` repeats the reading; without a match the columns are NULL. A reading on
    a boundary belongs to the later interval. ``days`` lists the dates of
    ``state``; it is read from ``state`` when not given.
    """
    if days is None:
        days = [r[0] for r in state.select("reading_date").distinct().collect()]
    readings = state.select(*STATE_COLUMNS).drop(*DERIVED_COLUMNS).withColumn("_day", F.unix_date("reading_date"))
    joined = readings.join(dimension_days(multipliers, topology, days), ["meter_id", "_day"], "left")
    instant = F.col("reading_timestamp")
    valid = F.filter("_periods", lambda p: (p["starting_timestamp"] <= instant) & (instant < p["ending_timestamp"]))
    df = (
        joined.withColumn("_factor", F.explode_outer("_factors"))
        .withColumn("_period", F.explode_outer(valid))
        .withColumns(
            {
                "voltage_multiplier": F.col("_factor.voltage_multiplier"),
                "region": F.col("_period.region"),
                "update_timestamp": F.col("_period.update_timestamp"),
            }
        )
    )
    return with_derived(df).select(*ENRICHED_COLUMNS)
