"""Schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Channel codes a meter register reports; matched exactly (case and spaces matter).
KNOWN_CHANNELS = ("A", "B", "C", "D")

READING_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("reading_timestamp", T.TimestampType()),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("arrival_timestamp", T.TimestampType()),
    ]
)
READING_COLUMNS = READING_SCHEMA.fieldNames()
READING_KEY = ["meter_id", "reading_timestamp"]

CHANNEL_COLUMNS = [f"reading_type_{c}" for c in KNOWN_CHANNELS]
STATE_COLUMNS = READING_COLUMNS + CHANNEL_COLUMNS + ["reading_date", "reading_hour"]

MULTIPLIER_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("voltage_multiplier", T.IntegerType()),
        T.StructField("reading_date", T.DateType()),
    ]
)
MULTIPLIER_COLUMNS = MULTIPLIER_SCHEMA.fieldNames()
MULTIPLIER_KEY = ["meter_id", "reading_date"]

TOPOLOGY_COLUMNS = [
    "meter_id",
    "starting_timestamp",
    "ending_timestamp",
    "region",
    "update_timestamp",
]
MESSAGE_SCHEMA = T.StructType([T.StructField("message_id", T.LongType()), *READING_SCHEMA.fields])
TOPOLOGY_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("starting_timestamp", T.TimestampType()),
        T.StructField("ending_timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("update_timestamp", T.TimestampType()),
        T.StructField("snapshot_id", T.IntegerType()),
    ]
)
INTERVAL_KEY = ["meter_id", "starting_timestamp", "ending_timestamp"]
TOPOLOGY_DATED_COLUMNS = TOPOLOGY_COLUMNS + ["starting_date", "ending_date"]

INTERVAL_CUT_SCHEMA = T.StructType(
    [
        T.StructField("cut_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("cut_timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ENRICHED_COLUMNS = STATE_COLUMNS + [
    "voltage_multiplier",
    "reading_value_multiplier",
    "reading_value_3",
    "region",
    "update_timestamp",
]

HOURLY_COLUMNS = [
    "reading_date",
    "meter_id",
    "reading_hour",
    "reading_value_sum_hour",
    "reading_value_multiplier_sum_hour",
]
DAILY_COLUMNS = [
    "reading_date",
    "meter_id",
    "reading_value_sum_day",
    "reading_value_multiplier_sum_day",
]
REGION_COLUMNS = [
    "reading_date",
    "reading_timestamp",
    "region",
    "reading_value_sum_region",
    "reading_value_multiplier_sum_region",
]
