"""Expected-slot grids and completeness checks.

Grids are generated per meter row with ``explode(sequence(...))``: a narrow
transformation, so no cross join and no broadcast is needed, and the grid
grows with the number of meters only.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import (
    MICROS_PER_SECOND,
    day_interval,
    instant,
    minute_interval,
)


def time_grid(meters: DataFrame, start: datetime | str, end: datetime | str, step_minutes: int = 15) -> DataFrame:
    """Every meter at ``start, start + step, ...`` up to and including ``end``."""
    slots = F.sequence(instant(start), instant(end), minute_interval(step_minutes))
    return meters.select("meter_id", F.explode(slots).alias("reading_timestamp"))


def date_grid(meters: DataFrame, first: date, last: date) -> DataFrame:
    """Every meter on every date from ``first`` to ``last`` inclusive."""
    days = F.sequence(F.lit(first), F.lit(last))
    return meters.select("meter_id", F.explode(days).alias("reading_date"))


def interval_grid(meters: DataFrame, start: datetime | str, end: datetime | str, length_days: int) -> DataFrame:
    """Back-to-back periods of fixed length starting before ``end``; the last is not clipped."""
    starts = F.sequence(instant(start), instant(end), day_interval(length_days))
    return (
        meters.select("meter_id", F.explode(starts).alias("starting_timestamp"))
        .where(F.col("starting_timestamp") < instant(end))
        .withColumn("ending_timestamp", F.col("starting_timestamp") + day_interval(length_days))
    )


def on_grid(ts: str = "reading_timestamp", step_minutes: int = 15):
    """The instant lies exactly on the step grid (no extra seconds or minutes)."""
    step = step_minutes * 60 * MICROS_PER_SECOND
    return F.pmod(F.unix_micros(F.col(ts)), F.lit(step)) == 0


def meters_in_range(state: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Meters with at least one state row in ``[start, end]``."""
    ts = F.col("reading_timestamp")
    return state.where((ts >= instant(start)) & (ts <= instant(end))).select("meter_id").distinct()


def slot_completeness(
    state: DataFrame,
    first: date,
    last: date,
    meter_start: datetime | str,
    meter_end: datetime | str,
    step_minutes: int = 15,
) -> DataFrame:
    """Per meter and day, grid slots holding a value and slots missing.

    Meters are those with a state row in ``[meter_start, meter_end]``. The
    state has one row per key, so counting valued on-grid rows counts slots.
    """
    per_day = (24 * 60) // step_minutes
    days = date_grid(meters_in_range(state, meter_start, meter_end), first, last)
    present = (
        state.where(
            F.col("reading_value").isNotNull()
            & on_grid("reading_timestamp", step_minutes)
            & F.col("reading_date").between(F.lit(first), F.lit(last))
        )
        .groupBy("meter_id", "reading_date")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    joined = days.join(present, ["meter_id", "reading_date"], "left")
    present_slots = F.coalesce(F.col("present"), F.lit(0)).cast("int")
    return joined.select(
        "meter_id",
        "reading_date",
        present_slots.alias("present_slots"),
        (F.lit(per_day) - present_slots).cast("int").alias("missing_slots"),
    )
