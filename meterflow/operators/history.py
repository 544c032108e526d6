"""What was known when: the versions that a reading's value went through as corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.upsert import keyable
from meterflow.schemas import READING_KEY


def value_history(readings: DataFrame) -> DataFrame:
    """One row per meter, instant and span of time in which the known value stayed the same.

    The value known at a time is the one that the upsert gives for the rows that had arrived by then. A span
    starts with an arrival (``known_from``) and ends before the next one that changes the value (``known_to``,
    NULL for the current value). Rows that repeat the value or have none start no span.
    """
    valued = readings.where(
        keyable(readings) & F.col("reading_value").isNotNull() & F.col("arrival_timestamp").isNotNull()
    )
    # of several values that arrived at once, the upsert keeps the one with the greatest type and value
    arrivals = valued.groupBy(*READING_KEY, F.col("arrival_timestamp").alias("known_from")).agg(
        F.max(F.struct("reading_type", "reading_value")).getField("reading_value").alias("reading_value")
    )
    in_order = Window.partitionBy(*READING_KEY).orderBy("known_from")
    versions = arrivals.withColumn("_previous", F.lag("reading_value").over(in_order)).where(
        ~F.col("reading_value").eqNullSafe(F.col("_previous"))
    )
    return versions.select(
        *READING_KEY, "known_from", F.lead("known_from").over(in_order).alias("known_to"), "reading_value"
    )
