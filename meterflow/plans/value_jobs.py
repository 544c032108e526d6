"""Jobs over the values of readings: their versions, estimates, forecasts and unusual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.estimates import estimate_missing, forecast_hours, unusual_values
from meterflow.operators.history import value_history
from meterflow.plans.common import state_of
from meterflow.plans.profile_jobs import MISSING_READING_SLOTS_SQL, missing_reading_slots
from meterflow.plans.state_jobs import READINGS_SQL, UPSERT_LATEST_READINGS_SQL
from meterflow.sources.inputs import InputFolder

FORECAST_DAY = "2024-03-07"

READING_VALUE_HISTORY_SQL = f"""
WITH valued AS (SELECT * FROM ({READINGS_SQL})
                WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL AND reading_value IS NOT NULL),
arrivals AS (SELECT meter_id, reading_timestamp, arrival_timestamp AS known_from, reading_value FROM valued
             QUALIFY row_number() OVER (PARTITION BY meter_id, reading_timestamp, arrival_timestamp
                                        ORDER BY reading_type DESC NULLS LAST, reading_value DESC) = 1),
versions AS (SELECT * FROM arrivals
             QUALIFY reading_value IS DISTINCT FROM lag(reading_value) OVER
                     (PARTITION BY meter_id, reading_timestamp ORDER BY known_from))
SELECT meter_id, reading_timestamp, known_from,
       lead(known_from) OVER (PARTITION BY meter_id, reading_timestamp ORDER BY known_from) AS known_to, reading_value
FROM versions
"""

ESTIMATE_MISSING_READINGS_SQL = f"""
WITH missing AS ({MISSING_READING_SLOTS_SQL}),
known AS (SELECT meter_id, reading_timestamp AS at, reading_value AS v FROM ({UPSERT_LATEST_READINGS_SQL})
          WHERE reading_value IS NOT NULL)
SELECT m.meter_id, m.reading_timestamp,
       CASE WHEN a.at IS NULL THEN b.v WHEN b.at IS NULL THEN a.v
            ELSE a.v + (b.v - a.v) * (epoch_us(m.reading_timestamp) - epoch_us(a.at)) / (epoch_us(b.at) - epoch_us(a.at))
       END AS estimated_value, a.at AS before_timestamp, b.at AS after_timestamp
FROM missing m
ASOF LEFT JOIN known a ON m.meter_id = a.meter_id AND m.reading_timestamp > a.at
ASOF LEFT JOIN known b ON m.meter_id = b.meter_id AND m.reading_timestamp < b.at
"""

FLAG_UNUSUAL_READINGS_SQL = f"""
WITH series AS (UNPIVOT (SELECT meter_id, reading_timestamp, reading_type_A AS A, reading_type_B AS B,
                                reading_type_C AS C, reading_type_D AS D FROM ({UPSERT_LATEST_READINGS_SQL}))
                ON A, B, C, D INTO NAME channel VALUE channel_value),
medians AS (SELECT *, median(channel_value) OVER (PARTITION BY meter_id, channel) AS median_value FROM series),
spreads AS (SELECT *, median(abs(channel_value - median_value)) OVER (PARTITION BY meter_id, channel) AS spread FROM medians)
SELECT meter_id, reading_timestamp, channel, channel_value, median_value, spread FROM spreads
WHERE abs(channel_value - median_value) > 20 * spread * (1 + 1e-9)
"""


def reading_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every reading's value, with the time span in which it was the known one."""
    return value_history(InputFolder(folder).readings(spark))


def estimate_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """An estimated value for each missing slot of the reading window, from the readings around it."""
    return estimate_missing(missing_reading_slots(spark, folder), state_of(spark, InputFolder(folder)))


def forecast_next_day_load(spark: SparkSession, folder: str) -> DataFrame:
    """The expected load of every meter for each hour of the forecast day."""
    return forecast_hours(state_of(spark, InputFolder(folder)), FORECAST_DAY)


def flag_unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Values far outside the usual range of their meter and channel, such as register overflows."""
    return unusual_values(state_of(spark, InputFolder(folder)))
