"""Jobs over the raw feeds and the current-state table."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.readings import channel_view as channel_columns
from meterflow.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from meterflow.operators.upsert import (
    CELL_COLUMNS,
    ORDER_FIELDS,
    public_state,
    split_keyable,
    state_from,
    upsert_latest,
)
from meterflow.plans.common import (
    STATE_CLUSTER,
    merge_into_state,
    read_state,
    store_state,
    with_range,
    write_state,
)
from meterflow.schemas import READING_COLUMNS, READING_KEY, STATE_COLUMNS
from meterflow.sources.inputs import InputFolder
from meterflow.sources.layout import (
    TARGET_FILE_BYTES,
    clustered_files,
    files_for_bytes,
    stored_bytes,
)
from meterflow.sources.tables import (
    PART_COLUMNS,
    append_rows,
    create_table,
    date_filter,
    new_workspace,
    quote,
    remove_replaced_files as free_replaced_files,
    replace_partitions,
)

# The three feeds as one relation, for the SQL below.
READINGS_SQL = """
SELECT 1 AS feed, * FROM meter_readings_1
UNION ALL SELECT 2 AS feed, * FROM meter_readings_2
UNION ALL SELECT 3 AS feed, * FROM meter_readings_3
"""

# Latest non-NULL value per column and key; the order key puts NULL lowest.
UPSERT_LATEST_READINGS_SQL = f"""
WITH readings AS ({READINGS_SQL}),
keyed AS (
  SELECT *, {{'a': arrival_timestamp,
             'tn': reading_type IS NOT NULL, 't': coalesce(reading_type, ''),
             'vn': reading_value IS NOT NULL, 'v': coalesce(reading_value, 0)}} AS ord
  FROM readings
  WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
),
state AS (
  SELECT meter_id, reading_timestamp,
    arg_max(reading_value, ord) FILTER (WHERE reading_value IS NOT NULL) AS reading_value,
    arg_max(reading_type, ord) FILTER (WHERE reading_type IS NOT NULL) AS reading_type,
    max(arrival_timestamp) AS arrival_timestamp,
    arg_max(reading_value, ord) FILTER (WHERE reading_value IS NOT NULL AND reading_type = 'A') AS reading_type_A,
    arg_max(reading_value, ord) FILTER (WHERE reading_value IS NOT NULL AND reading_type = 'B') AS reading_type_B,
    arg_max(reading_value, ord) FILTER (WHERE reading_value IS NOT NULL AND reading_type = 'C') AS reading_type_C,
    arg_max(reading_value, ord) FILTER (WHERE reading_value IS NOT NULL AND reading_type = 'D') AS reading_type_D
  FROM keyed
  GROUP BY meter_id, reading_timestamp
)
SELECT *, CAST(timezone('UTC', reading_timestamp) AS DATE) AS reading_date,
       CAST(hour(timezone('UTC', reading_timestamp)) AS INTEGER) AS reading_hour
FROM state
"""

CHANNEL_VIEW_SQL = f"""
SELECT feed, meter_id, reading_timestamp, reading_value, reading_type, arrival_timestamp,
  CASE WHEN reading_type = 'A' THEN reading_value END AS reading_type_A,
  CASE WHEN reading_type = 'B' THEN reading_value END AS reading_type_B,
  CASE WHEN reading_type = 'C' THEN reading_value END AS reading_type_C,
  CASE WHEN reading_type = 'D' THEN reading_value END AS reading_type_D,
  CAST(timezone('UTC', reading_timestamp) AS DATE) AS reading_date,
  CAST(hour(timezone('UTC', reading_timestamp)) AS INTEGER) AS reading_hour
FROM ({READINGS_SQL})
"""

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT feed, meter_id, reading_timestamp, reading_value, reading_type, arrival_timestamp,
  CASE WHEN meter_id IS NULL THEN 'missing_meter_id' ELSE 'missing_reading_timestamp' END AS reason
FROM ({READINGS_SQL})
WHERE meter_id IS NULL OR reading_timestamp IS NULL
"""

# Every message as it first arrived.
LAND_READING_MESSAGES_SQL = """
SELECT message_id, meter_id, reading_timestamp, reading_value, reading_type, arrival_timestamp
FROM reading_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrival_timestamp) = 1
"""

DEDUPE_RAW_READINGS_SQL = f"""
SELECT meter_id, reading_timestamp, reading_value, reading_type, arrival_timestamp, count(*) AS copies
FROM ({READINGS_SQL})
GROUP BY ALL
"""

CORRECTED_READING_KEYS_SQL = f"""
WITH valued AS (
  SELECT *, {{'a': arrival_timestamp, 'tn': reading_type IS NOT NULL,
             't': coalesce(reading_type, ''), 'v': reading_value}} AS ord
  FROM ({READINGS_SQL})
  WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL AND reading_value IS NOT NULL
)
SELECT meter_id, reading_timestamp, count(DISTINCT arrival_timestamp) AS arrivals,
       arg_min(reading_value, ord) AS first_value, arg_max(reading_value, ord) AS final_value
FROM valued
GROUP BY meter_id, reading_timestamp
HAVING count(DISTINCT arrival_timestamp) >= 2
"""

CHANNEL_DAILY_TOTALS_SQL = f"""
SELECT reading_date, meter_id,
  CAST(sum(CAST(reading_type_A AS DECIMAL(28,9))) AS DOUBLE) AS channel_a_sum,
  CAST(sum(CAST(reading_type_B AS DECIMAL(28,9))) AS DOUBLE) AS channel_b_sum,
  CAST(sum(CAST(reading_type_C AS DECIMAL(28,9))) AS DOUBLE) AS channel_c_sum,
  CAST(sum(CAST(reading_type_D AS DECIMAL(28,9))) AS DOUBLE) AS channel_d_sum,
  count(*) AS slots
FROM ({UPSERT_LATEST_READINGS_SQL})
GROUP BY reading_date, meter_id
"""

# Dates a rebuild recovers by default.
DEFAULT_REBUILD_DATES = (date(2024, 3, 5), date(2024, 3, 6))

REBUILD_STATE_FOR_DATES_SQL = f"""
SELECT * FROM ({UPSERT_LATEST_READINGS_SQL})
WHERE reading_date IN (DATE '2024-03-05', DATE '2024-03-06')
"""


def upsert_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Batch upsert of all feeds: one row per meter and instant, latest non-NULL values.

    Rows with a NULL meter or instant are set aside (see
    ``quarantine_bad_readings``), not an error.
    """
    return public_state(upsert_latest(InputFolder(folder).readings(spark)))


def channel_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row with its value spread into its channel column and UTC date/hour.

    Registered as the temporary view ``channel_view`` (and one
    ``channel_view_<feed>`` per feed); nothing is stored.
    """
    inputs = InputFolder(folder)
    for feed in inputs.feeds:
        channel_columns(inputs.feed(spark, feed)).createOrReplaceTempView(f"channel_view_{feed}")
    view = channel_columns(inputs.readings(spark))
    view.createOrReplaceTempView("channel_view")
    return spark.table("channel_view")


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot be keyed, with a reason, written to a quarantine table.

    The passing rows are handed on unchanged as the temporary view
    ``keyable_readings``; the quarantine table is returned, read back.
    """
    ws = new_workspace(spark, "quarantine")
    good, bad = split_keyable(InputFolder(folder).readings(spark))
    good.createOrReplaceTempView("keyable_readings")
    table = ws.table("quarantined_readings")
    create_table(spark, table, bad.schema)
    append_rows(bad, table)
    return spark.table(table).select("feed", *READING_COLUMNS, "reason")


def land_reading_windows(spark: SparkSession, folder: str, hours: int = 12) -> DataFrame:
    """Append the feeds' rows to a landing table, one arrival window after the other.

    The first append creates the table. The number of writes follows the time
    that the arrivals span, not the amount of data. Every row lands as often as it occurs.
    """
    readings = InputFolder(folder).readings(spark).select("feed", *READING_COLUMNS)
    table = new_workspace(spark, "landing").table("landed_readings")
    length = hours * MICROS_PER_HOUR
    window = F.floor(F.unix_micros("arrival_timestamp") / F.lit(length))
    for (start,) in readings.select(window.alias("w")).distinct().orderBy("w").collect():
        arrival = F.col("arrival_timestamp")
        rows = readings.where(
            (arrival >= F.timestamp_micros(F.lit(start * length)))
            & (arrival < F.timestamp_micros(F.lit((start + 1) * length)))
        )
        create_table(spark, table, rows.schema)
        append_rows(rows, table)
    return spark.table(table)


def land_reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the gateway's loads one by one, each message once however often it was sent."""
    table = new_workspace(spark, "messages").table("landed_messages")
    land_messages(spark, InputFolder(folder).messages(spark), table)
    return spark.table(table)


def land_messages(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Append each load, in order of arrival, to ``table``, which the first one creates.

    Messages whose number has landed before are left out, so after a stop the
    same loads can simply be landed again. What is new is found once for all loads and kept
    by load, so each append reads its own messages only.
    """
    create_table(spark, table, messages.schema)
    rest = [c for c in messages.columns if c not in ("message_id", "arrival_timestamp")]
    first = messages.groupBy("message_id").agg(F.min(F.struct("arrival_timestamp", *rest)).alias("first"))
    new = first.select("message_id", "first.*").join(spark.table(table), "message_id", "left_anti")
    loads = f"{table}_loads_{uuid.uuid4().hex[:12]}"
    by_load = new.withColumn("load", F.unix_micros("arrival_timestamp"))
    create_table(spark, loads, by_load.schema, ["load"])
    append_rows(by_load.hint("rebalance", "load"), loads)
    for (load,) in spark.table(loads).select("load").distinct().orderBy("load").collect():
        append_rows(spark.table(loads).where(F.col("load") == load).drop("load"), table)
    spark.sql(f"DROP TABLE {quote(loads)}")


def dedupe_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated raw rows across all feeds collapsed to one, with their copy count."""
    readings = InputFolder(folder).readings(spark).select(*READING_COLUMNS)
    return readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def corrected_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose valued rows span two or more arrivals, with first and final value."""
    readings = InputFolder(folder).readings(spark)
    valued = readings.where(
        F.col("meter_id").isNotNull()
        & F.col("reading_timestamp").isNotNull()
        & F.col("reading_value").isNotNull()
    )
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    out = valued.groupBy(*READING_KEY).agg(
        F.count_distinct("arrival_timestamp").alias("arrivals"),
        F.min(order).alias("first"),
        F.max(order).alias("final"),
    )
    return out.where(F.col("arrivals") >= 2).select(
        *READING_KEY,
        "arrivals",
        F.col("first.reading_value").alias("first_value"),
        F.col("final.reading_value").alias("final_value"),
    )


def channel_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and meter, the sum of each known channel and the number of state rows."""
    from meterflow.operators.rollups import channel_daily_totals as totals

    state = public_state(upsert_latest(InputFolder(folder).readings(spark)))
    return totals(state).select(
        "reading_date", "meter_id", "channel_a_sum", "channel_b_sum", "channel_c_sum",
        "channel_d_sum", "slots",
    )


def apply_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the state of the main feed, then merge the other feeds as one late batch.

    Only the parts that the late batch touches are rewritten; the result
    equals the upsert of all feeds, and merging the batch again changes nothing.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "late_changes")
    table = store_state(spark, ws, inputs.feed(spark, 1))
    late = inputs.readings(spark, feeds=[f for f in inputs.feeds if f != 1]).select(*READING_COLUMNS)
    merge_into_state(spark, table, late)
    return read_state(spark, table)


def remove_replaced_files(spark: SparkSession, folder: str, keep_seconds: float = 0) -> DataFrame:
    """Merge the feeds into a stored state one after the other, then delete the files that this replaced.

    Returns the state read back, which the clean-up leaves as it was.
    """
    inputs = InputFolder(folder)
    first, *later = inputs.feeds
    table = store_state(spark, new_workspace(spark, "clean_up"), inputs.feed(spark, first))
    for feed in later:
        merge_into_state(spark, table, inputs.feed(spark, feed))
    free_replaced_files(spark, table, keep_seconds)
    return read_state(spark, table)


def rebuild_state_for_dates(
    spark: SparkSession, folder: str, dates: tuple[date, ...] = DEFAULT_REBUILD_DATES
) -> DataFrame:
    """Recover chosen date partitions of a stored state from the append-only feeds.

    The stored state starts as an incomplete run left it (the main feed
    only). The key fixes the date, so only feed rows of the chosen dates are
    read (a range filter the scan pushes down) and upserted; those partitions
    are replaced, other dates stay as they are, and a chosen date with no
    readings leaves no partition behind.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "rebuild_state")
    table = store_state(spark, ws, inputs.feed(spark, 1))
    rebuild_dates(spark, table, inputs.readings(spark).select(*READING_COLUMNS), list(dates))
    return read_state(spark, table).where(date_filter("reading_date", list(dates)))


def rebuild_dates(spark: SparkSession, table: str, readings: DataFrame, dates: list[date]) -> None:
    """Replace the state partitions of ``dates`` with the upsert of ``readings`` on those dates."""
    chosen = readings.where(date_filter_on_instant(dates))
    write_state(spark, table, chosen, dates=dates)


def date_filter_on_instant(dates) -> F.Column:
    """Rows whose instant falls on one of the UTC dates, as a range test the scan can push down."""
    from datetime import datetime, timedelta, timezone

    cond = None
    for d in sorted(set(dates)):
        lo = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        hi = lo + timedelta(days=1)
        term = (F.col("reading_timestamp") >= F.lit(lo)) & (F.col("reading_timestamp") < F.lit(hi))
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def compact_state_files(
    spark: SparkSession, folder: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a stored state table into files near the target size, rows unchanged.

    The state is first stored the way many small micro-batch writes leave it
    (many files per date). Compaction measures each date's bytes on the
    executors, asks for ``ceil(bytes / target)`` files per date and rewrites
    every date clustered by hour, instant and meter.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "compact_state")
    table = ws.table("reading_state")
    fragmented = with_range(upsert_latest(inputs.readings(spark).repartition(64, *READING_KEY)), [])
    create_table(spark, table, fragmented.schema, PART_COLUMNS)
    replace_partitions(fragmented, table, compression="zstd")
    compact_table(spark, table, STATE_CLUSTER, target_file_bytes)
    return read_state(spark, table)


def compact_table(
    spark: SparkSession,
    table: str,
    cluster_by: list,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[date, int]:
    """Rewrite every date of a stored state into about ``ceil(bytes/target)`` files.

    The first column of ``cluster_by`` is an instant; files are cut on it within each range of meters.
    """
    files = files_for_bytes(stored_bytes(spark.table(table)), target_file_bytes)
    if not files:
        return {}
    current = spark.table(table)
    in_day = F.pmod(F.unix_micros(cluster_by[0]), F.lit(MICROS_PER_DAY))
    place = F.col("meter_range") * F.lit(MICROS_PER_DAY) + in_day
    keys = [*PART_COLUMNS, *READING_KEY]
    narrow = current.select(*keys, *CELL_COLUMNS, "arrival_timestamp")  # all other columns follow from these
    rewritten = clustered_files(narrow, "reading_date", [place, *cluster_by], files)
    replace_partitions(state_from(rewritten, keys), table, compression="zstd")
    return files


def sample_audit_readings(spark: SparkSession, folder: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``n`` state rows (all if fewer), chosen by a seeded hash of the key.

    Every row has the same chance, and the choice depends on neither
    partitioning nor row order. The keys are chosen first, so that only
    the readings of ``n`` keys are merged into state rows.
    """
    from meterflow.operators.sampling import sample_rows

    readings, _ = split_keyable(InputFolder(folder).readings(spark))
    chosen = sample_rows(readings.select(*READING_KEY).distinct(), READING_KEY, n, seed)
    return public_state(upsert_latest(readings.join(chosen, READING_KEY, "left_semi")))


def preview_readings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows of the main feed in key order, NULL first."""
    from meterflow.operators.sampling import preview_rows

    feed = InputFolder(folder).feed(spark, 1)
    order = ["meter_id", "reading_timestamp", "arrival_timestamp", "reading_type", "reading_value"]
    return preview_rows(feed, order, n).select(*READING_COLUMNS)


PREVIEW_READINGS_SQL = """
SELECT * FROM meter_readings_1
ORDER BY meter_id NULLS FIRST, reading_timestamp NULLS FIRST, arrival_timestamp NULLS FIRST,
         reading_type NULLS FIRST, reading_value NULLS FIRST
LIMIT 20
"""

