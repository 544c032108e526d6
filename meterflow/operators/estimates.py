"""Values that meters didn't send: estimates for missing slots, a forecast of the next day, and unusual values.

All three take the current state, with one row per meter and instant.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import instant, utc_date, utc_datetime
from meterflow.schemas import KNOWN_CHANNELS, READING_KEY


def estimate_missing(missing: DataFrame, state: DataFrame) -> DataFrame:
    """Estimate the value at each row of ``missing`` on the line between the meter's closest values around it.

    With a value on one side only, the estimate is that value; with none, it is NULL. Neighbours are first looked
    for within the UTC day. Only the first and last value of each day are compared across days, so a
    meter with far more readings than others is spread over tasks by day.
    """
    value = F.struct("reading_timestamp", "reading_value")
    known = state.where(F.col("reading_value").isNotNull()).select(*READING_KEY, value.alias("value"))
    slots = missing.select(*READING_KEY, F.lit(None).cast(known.schema["value"].dataType).alias("value"))
    rows = known.unionByName(slots).withColumn("day", utc_date("reading_timestamp"))

    def nearest(df: DataFrame, own: list[str], order: str, before: str, after: str) -> DataFrame:
        """Add the closest value on either side, in rows before or after this one."""
        each = Window.partitionBy(*own).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                f"{order}_before": F.last(before, ignorenulls=True).over(each.orderBy(F.asc(order))),
                f"{order}_after": F.last(after, ignorenulls=True).over(each.orderBy(F.desc(order))),
            }
        )

    days = rows.groupBy("meter_id", "day").agg(F.min("value").alias("first"), F.max("value").alias("last"))
    other_days = nearest(days, ["meter_id"], "day", "last", "first").drop("first", "last")
    same_day = nearest(rows, ["meter_id", "day"], "reading_timestamp", "value", "value").where(F.col("value").isNull())
    found = same_day.join(other_days, ["meter_id", "day"]).select(
        *READING_KEY,
        F.coalesce("reading_timestamp_before", "day_before").alias("a"),
        F.coalesce("reading_timestamp_after", "day_after").alias("b"),
    )
    at, start, end = (F.unix_micros(c) for c in ("reading_timestamp", "a.reading_timestamp", "b.reading_timestamp"))
    line = F.col("a.reading_value") + (F.col("b.reading_value") - F.col("a.reading_value")) * ((at - start) / (end - start))
    return found.select(
        *READING_KEY,
        F.coalesce(line, "a.reading_value", "b.reading_value").alias("estimated_value"),
        F.col("a.reading_timestamp").alias("before_timestamp"),
        F.col("b.reading_timestamp").alias("after_timestamp"),
    )


def forecast_hours(state: DataFrame, day: date | datetime | str, recent_days: int = 28) -> DataFrame:
    """Forecast the load of every meter for each hour of ``day`` from its readings before that day.

    The forecast is the meter's usual value times the hour's share of it. A meter has few readings of any one hour, so
    the shares come from all meters: each is the median over the meters of their own share. Readings of the
    recent days count; only a meter without any is judged by its older ones.
    """
    start = utc_datetime(day)
    past = state.where((F.col("reading_timestamp") < instant(start)) & F.col("reading_value").isNotNull())
    recent = F.when(F.col("reading_date") >= F.lit((start - timedelta(days=recent_days)).date()), F.col("reading_value"))
    meters = past.groupBy("meter_id").agg(
        F.coalesce(F.median(recent), F.median("reading_value")).alias("usual"),
        F.array(*(F.median(F.when(F.col("reading_hour") == h, recent)) for h in range(24))).alias("hours"),
    )
    each = meters.select("meter_id", "usual", F.posexplode("hours").alias("reading_hour", "value"))
    # bounded and rounded, so that the exact median keeps few distinct numbers however many meters there are
    share = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("value") / F.col("usual"))), 3)
    comparable = each.where(F.col("value").isNotNull() & (F.col("usual") != 0))
    shares = comparable.groupBy("reading_hour").agg(F.median(share).alias("share"))
    return each.join(F.broadcast(shares), "reading_hour", "left").select(  # 24 rows
        "meter_id", "reading_hour", (F.col("usual") * F.coalesce("share", F.lit(1.0))).alias("forecast_value")
    )


def unusual_values(state: DataFrame, factor: float = 20.0) -> DataFrame:
    """Channel values further than ``factor`` times the usual distance from the median of their meter and channel.

    The usual distance (``spread``) is the median distance from the median, which the unusual values
    themselves hardly move. A series has one value per instant at most, however often its readings were sent.
    """
    channels = F.array(
        *(F.struct(F.lit(c).alias("channel"), F.col(f"reading_type_{c}").alias("channel_value")) for c in KNOWN_CHANNELS)
    )
    values = state.select(*READING_KEY, F.inline(channels)).where(F.col("channel_value").isNotNull())
    series = Window.partitionBy("meter_id", "channel")
    distance = F.abs(F.col("channel_value") - F.col("median_value"))
    measured = values.withColumn("median_value", F.median("channel_value").over(series)).withColumn(
        "spread", F.median(distance).over(series)
    )
    limit = F.lit(factor) * F.col("spread")
    # distances that differ by rounding alone count as equal
    beyond = distance - limit > F.lit(1e-9) * F.greatest(distance, limit)
    return measured.where(beyond).select(*READING_KEY, "channel", "channel_value", "median_value", "spread")
