"""Load, lateness and completeness profiles of the reading feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.grids import slot_completeness, time_grid
from meterflow.operators.profiles import (
    high_water_marks,
    late_arrival_profile as lateness,
    latency_quantiles,
    load_slots,
    reading_type_profile as type_profile,
    row_counts,
)
from meterflow.operators.slots import day_timeline, missing_slots
from meterflow.plans.common import state_of
from meterflow.plans.state_jobs import READINGS_SQL, UPSERT_LATEST_READINGS_SQL
from meterflow.sources.inputs import InputFolder

# The reading window of the feeds: 15-minute slots from the first to the last instant.
WINDOW_START = "2024-03-04 00:00"
WINDOW_END = "2024-03-08 00:00"
SLOT_MINUTES = 15
COMPLETENESS_DAYS = (date(2024, 3, 4), date(2024, 3, 7))
LOAD_HOURS = 12

READING_TYPE_PROFILE_SQL = f"""
SELECT feed, reading_type, count(*) AS rows, count(*) FILTER (WHERE reading_value IS NULL) AS null_values,
       coalesce(reading_type IN ('A', 'B', 'C', 'D'), false) AS known
FROM ({READINGS_SQL}) GROUP BY feed, reading_type
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH r AS (SELECT feed, CAST(timezone('UTC', reading_timestamp) AS DATE) AS reading_date,
                  (epoch_us(arrival_timestamp) - epoch_us(reading_timestamp)) / 1e6 AS lat
           FROM ({READINGS_SQL}) WHERE reading_timestamp IS NOT NULL)
SELECT feed, reading_date, count(*) AS rows, count(*) FILTER (WHERE lat > 43200) AS late_12h,
       count(*) FILTER (WHERE lat > 86400) AS late_24h, count(*) FILTER (WHERE lat > 259200) AS late_72h,
       count(*) FILTER (WHERE lat < 0) AS early
FROM r GROUP BY feed, reading_date
"""

READING_HIGH_WATER_MARK_SQL = f"""
WITH feeds AS (SELECT unnest([1, 2, 3]) AS feed),
m AS (SELECT feed, max(reading_timestamp) AS hwm FROM ({READINGS_SQL}) GROUP BY feed)
SELECT feeds.feed, coalesce(hwm, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS high_water_mark,
       coalesce(hwm, TIMESTAMPTZ '2024-03-04 00:00:00+00') + INTERVAL 12 HOUR AS window_end
FROM feeds LEFT JOIN m USING (feed)
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) = 0 AS is_empty FROM {t}"
    for t in [
        "meter_readings_1", "meter_readings_2", "meter_readings_3", "meter_multipliers",
        "multiplier_updates", "meter_topology_snapshots", "interval_cuts",
    ]
)

DISTINCT_LOAD_SLOTS_SQL = f"""
SELECT DISTINCT feed, arrival_timestamp, reading_timestamp FROM ({READINGS_SQL})
WHERE reading_timestamp IS NOT NULL
"""

METER_TIME_GRID_SQL = f"""
SELECT meter_id, ts AS reading_timestamp
FROM (SELECT DISTINCT meter_id FROM ({READINGS_SQL}) WHERE meter_id IS NOT NULL),
     unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-08 00:00:00+00',
                            INTERVAL 15 MINUTE)) AS t(ts)
"""

MISSING_READING_SLOTS_SQL = f"""
WITH state AS ({UPSERT_LATEST_READINGS_SQL}),
inrange AS (SELECT * FROM state WHERE reading_timestamp BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00'
                                                            AND TIMESTAMPTZ '2024-03-08 00:00:00+00'),
grid AS (SELECT meter_id, ts AS reading_timestamp
         FROM (SELECT DISTINCT meter_id FROM inrange),
              unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00',
                     TIMESTAMPTZ '2024-03-08 00:00:00+00', INTERVAL 15 MINUTE)) AS t(ts))
SELECT g.meter_id, g.reading_timestamp FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM inrange s WHERE s.meter_id = g.meter_id
                  AND s.reading_timestamp = g.reading_timestamp AND s.reading_value IS NOT NULL)
"""

DAILY_SLOT_COMPLETENESS_SQL = f"""
WITH state AS ({UPSERT_LATEST_READINGS_SQL}),
meters AS (SELECT DISTINCT meter_id FROM state WHERE reading_timestamp BETWEEN
           TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-08 00:00:00+00'),
days AS (SELECT meter_id, CAST(d AS DATE) AS reading_date FROM meters,
         unnest(generate_series(DATE '2024-03-04', DATE '2024-03-07', INTERVAL 1 DAY)) AS t(d)),
present AS (SELECT meter_id, reading_date, count(*) AS n FROM state
            WHERE reading_value IS NOT NULL AND epoch_us(reading_timestamp) % 900000000 = 0
            GROUP BY meter_id, reading_date)
SELECT d.meter_id, d.reading_date, CAST(coalesce(p.n, 0) AS INTEGER) AS present_slots,
       CAST(96 - coalesce(p.n, 0) AS INTEGER) AS missing_slots
FROM days d LEFT JOIN present p USING (meter_id, reading_date)
"""

METER_DAY_TIMELINE_SQL = f"""
WITH state AS ({UPSERT_LATEST_READINGS_SQL}),
days AS (SELECT meter_id, reading_date, min(reading_timestamp) FILTER (WHERE reading_value IS NOT NULL) AS first_reading,
                max(reading_timestamp) FILTER (WHERE reading_value IS NOT NULL) AS last_reading
         FROM state GROUP BY meter_id, reading_date),
filled AS (SELECT meter_id, reading_date, epoch_us(reading_timestamp) // 900000000 % 96 AS slot FROM state
           WHERE reading_value IS NOT NULL AND epoch_us(reading_timestamp) % 900000000 = 0
           UNION ALL SELECT meter_id, reading_date, unnest([-1, 96]) FROM days),
runs AS (SELECT meter_id, reading_date,
                lead(slot) OVER (PARTITION BY meter_id, reading_date ORDER BY slot) - slot - 1 AS missing FROM filled)
SELECT meter_id, reading_date, first_reading, last_reading, CAST(max(missing) AS INTEGER) AS longest_missing_run
FROM days JOIN runs USING (meter_id, reading_date)
GROUP BY ALL
"""


def reading_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and exact raw channel code: rows, rows without a value, known or not."""
    out = type_profile(InputFolder(folder).readings(spark))
    return out.select("feed", "reading_type", "rows", "null_values", "known")


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and reading date: rows later than 12, 24 and 72 hours, and early rows."""
    out = lateness(InputFolder(folder).readings(spark))
    return out.select("feed", "reading_date", "rows", "late_12h", "late_24h", "late_72h", "early")


def arrival_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: approximate median, 90th and 99th percentile latency and exact maximum."""
    return latency_quantiles(InputFolder(folder).readings(spark))


def reading_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: the latest reading instant and the end of the next 12-hour load window."""
    inputs = InputFolder(folder)
    return high_water_marks(inputs.readings(spark), inputs.feeds, WINDOW_START, LOAD_HOURS)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and emptiness of each input table."""
    inputs = InputFolder(folder)
    tables = {name: spark.read.parquet(inputs.path(name)) for name in inputs.table_names()}
    return row_counts(spark, tables)


def distinct_load_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct reading instants each load of each feed carried."""
    return load_slots(InputFolder(folder).readings(spark))


def meter_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every meter of the feeds at every 15-minute slot of the reading window."""
    readings = InputFolder(folder).readings(spark)
    meters = readings.where(readings.meter_id.isNotNull()).select("meter_id").distinct()
    return time_grid(meters, WINDOW_START, WINDOW_END, SLOT_MINUTES)


def missing_reading_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Expected slots of the window for which a meter's state holds no value.

    The state has a value wherever any feed row had one, so the feeds are read directly.
    """
    return missing_slots(InputFolder(folder).readings(spark), WINDOW_START, WINDOW_END, SLOT_MINUTES)


def meter_day_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and day: the first and last reading with a value and the longest run of missing slots."""
    return day_timeline(InputFolder(folder).readings(spark), SLOT_MINUTES)


def daily_slot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and day, the 15-minute slots holding a value and those missing."""
    state = state_of(spark, InputFolder(folder))
    return slot_completeness(state, *COMPLETENESS_DAYS, WINDOW_START, WINDOW_END, SLOT_MINUTES)
