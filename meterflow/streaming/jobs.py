"""Streaming jobs over an input folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.common import read_state
from meterflow.plans.dimensions import sync_snapshots
from meterflow.plans.pipeline import PipelineTables, refresh_parts
from meterflow.plans.state_jobs import LAND_READING_MESSAGES_SQL, READINGS_SQL, UPSERT_LATEST_READINGS_SQL
from meterflow.schemas import DAILY_COLUMNS, READING_COLUMNS, TOPOLOGY_COLUMNS
from meterflow.sources.inputs import InputFolder
from meterflow.sources.tables import Part, Workspace, append_rows, create_table, new_workspace
from meterflow.streaming.feeds import FeedSource, folder_sources, scan_feeds
from meterflow.streaming.ingest import ingest_feeds
from meterflow.streaming.messages import ingest_messages

INGEST_LANDED_MESSAGES_SQL = UPSERT_LATEST_READINGS_SQL.replace(READINGS_SQL, LAND_READING_MESSAGES_SQL)


def stream_scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row exactly once, tagged with its feed, read incrementally."""
    ws = new_workspace(spark, "feed_scan")
    sink = ws.path("feed_rows")
    scan_feeds(spark, folder_sources(InputFolder(folder)), sink, ws.path("feed_rows_checkpoint"))
    return spark.read.parquet(sink).select("feed", *READING_COLUMNS)


def ingest_reading_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feeds into the stored state until caught up; returns the state."""
    ws = new_workspace(spark, "ingest")
    state = ws.table("iot_scd")
    ingest_feeds(
        spark,
        folder_sources(InputFolder(folder)),
        state,
        ws.table("quarantined_readings"),
        ws.path("iot_scd_checkpoint"),
    )
    return read_state(spark, state)


def ingest_landed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Append the gateway's loads to a landing table and let a stream on that table keep the state; returns the state.

    The stream runs when half of the loads have landed and again at the end, when it takes only the new ones.
    """
    ws = new_workspace(spark, "landed_messages")
    landing, state = ws.table("landed_messages"), ws.table("message_state")
    messages = InputFolder(folder).messages(spark)
    create_table(spark, landing, messages.schema)
    arrival = F.col("arrival_timestamp")
    loads = [r[0] for r in messages.select(F.unix_micros(arrival).alias("at")).distinct().orderBy("at").collect()]
    half = len(loads) // 2
    for part in (loads[:half], loads[half:]):
        for micros in part:
            append_rows(messages.where(arrival == F.timestamp_micros(F.lit(micros))), landing)
        ingest_messages(spark, landing, state, ws.path("message_state_checkpoint"))
    return read_state(spark, state)


def continuous_meter_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feeds; after each micro-batch refresh enriched rows and rollups of its parts.

    The topology is synced first; multipliers are used as given. Returns the
    stored daily rollup once every available row is processed.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "continuous")
    return refresh_continuously(spark, ws, inputs, folder_sources(inputs))


def refresh_continuously(
    spark: SparkSession,
    ws: Workspace,
    inputs: InputFolder,
    sources: Sequence[FeedSource],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Work off what ``sources`` hold since the last call on ``ws``; returns the stored daily rollup."""
    topology_table = sync_snapshots(spark, ws, inputs.topology_snapshots(spark))
    tables = PipelineTables(
        ws.table("iot_scd"), topology_table, ws.table("iot_scd_joined"),
        ws.table("iot_hour"), ws.table("iot_day"), ws.table("iot_region"),
    )
    def refresh(session: SparkSession, touched: list[Part]) -> None:
        topology = session.table(topology_table).select(*TOPOLOGY_COLUMNS)
        mult = inputs.multipliers(session)
        refresh_parts(session, ws, tables, mult, topology, touched)

    ingest_feeds(
        spark,
        sources,
        tables.state,
        ws.table("quarantined_readings"),
        ws.path("iot_scd_checkpoint"),
        after_batch=refresh,
        max_files_per_trigger=max_files_per_trigger,
    )
    for table in (tables.enriched, tables.hourly, tables.daily, tables.region):
        spark.catalog.refreshTable(table)
    return spark.table(tables.daily).select(*DAILY_COLUMNS)
