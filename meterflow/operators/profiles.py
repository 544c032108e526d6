"""Load and quality profiles of the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import instant, seconds_between, utc_date
from meterflow.schemas import KNOWN_CHANNELS

HOUR = 3600.0


def reading_type_profile(readings: DataFrame) -> DataFrame:
    """Per feed and exact raw channel code: rows, rows without value, and whether it is known."""
    known = F.coalesce(F.col("reading_type").isin(*KNOWN_CHANNELS), F.lit(False))
    counts = readings.groupBy("feed", "reading_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reading_value").isNull()).alias("null_values"),
    )
    return counts.withColumn("known", known)


def latency_seconds(readings: DataFrame) -> DataFrame:
    """Rows with an instant, plus ``latency`` = arrival - instant in seconds."""
    return readings.where(F.col("reading_timestamp").isNotNull()).withColumn(
        "latency", seconds_between("arrival_timestamp", "reading_timestamp")
    )


def late_arrival_profile(readings: DataFrame) -> DataFrame:
    """Per feed and UTC reading date: rows, rows later than 12/24/72 hours, early rows."""
    lat = F.col("latency")
    return latency_seconds(readings).groupBy("feed", utc_date("reading_timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lat > 12 * HOUR).alias("late_12h"),
        F.count_if(lat > 24 * HOUR).alias("late_24h"),
        F.count_if(lat > 72 * HOUR).alias("late_72h"),
        F.count_if(lat < 0).alias("early"),
    )


def latency_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed: rows, approximate 50/90/99th percentile latency and exact maximum.

    ``percentile_approx`` keeps a mergeable sketch per task, so nothing is
    gathered per group; ``accuracy`` 10,000 bounds the rank error to 0.01%.
    """
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (
        latency_seconds(readings)
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("latency").alias("mx"))
        .select(
            "feed",
            "rows",
            F.col("q")[0].cast("double").alias("p50_seconds"),
            F.col("q")[1].cast("double").alias("p90_seconds"),
            F.col("q")[2].cast("double").alias("p99_seconds"),
            F.floor("mx").cast("long").alias("max_seconds"),
        )
    )


def high_water_marks(
    readings: DataFrame, feeds: Sequence[int], default: datetime | str, window_hours: int = 12
) -> DataFrame:
    """Per feed: latest reading instant (or ``default``) and the next load window's end."""
    spark = readings.sparkSession
    marks = readings.groupBy("feed").agg(F.max("reading_timestamp").alias("hwm"))
    all_feeds = spark.createDataFrame([(int(f),) for f in feeds], "feed int")
    hwm = F.coalesce(F.col("hwm"), instant(default))
    return all_feeds.join(marks, "feed", "left").select(
        "feed",
        hwm.alias("high_water_mark"),
        (hwm + F.make_dt_interval(hours=F.lit(window_hours))).alias("window_end"),
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and whether it is empty (one job for all)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("is_empty", F.col("rows") == 0)


def load_slots(readings: DataFrame) -> DataFrame:
    """Distinct reading instants carried by each load (feed and arrival time)."""
    return (
        readings.where(F.col("reading_timestamp").isNotNull())
        .select("feed", "arrival_timestamp", "reading_timestamp")
        .distinct()
    )
