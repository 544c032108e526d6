"""The end-to-end batch flow and its date-scoped refresh.

Order of one full run: upsert the feeds into the stored state, sync the
topology snapshots, enrich the state with the day's multiplier and the region
in force, then recompute the hourly, daily and region rollups. The enriched
table is stored once and read by all three rollups.

A refresh after late readings or dimension changes recomputes only the parts (a
date and a range of meters) that the changes touch, which equals a full recompute.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import utc_date
from meterflow.operators.enrich import DERIVED_COLUMNS, usable_intervals, with_derived
from meterflow.plans.common import (
    bounds_property,
    enriched_for,
    meter_bounds,
    split_by_days,
    store_rollups,
    store_state,
    with_range,
)
from meterflow.plans.dimensions import sync_snapshots
from meterflow.schemas import TOPOLOGY_COLUMNS
from meterflow.sources.inputs import InputFolder
from meterflow.sources.layout import clustered, enriched_order
from meterflow.sources.tables import PART_COLUMNS, Part, Workspace, create_table, part_filter, replace_partitions


@dataclass(frozen=True)
class PipelineTables:
    state: str
    topology: str
    enriched: str
    hourly: str
    daily: str
    region: str


def store_enriched(
    spark: SparkSession,
    table: str,
    state_table: str,
    multipliers: DataFrame,
    topology: DataFrame,
    parts: list[Part] | None = None,
    changed: DataFrame | None = None,
) -> list[date]:
    """(Re)write the enriched table for the given parts, or all of them.

    Rows are clustered on hour, instant, meter and region together, so a filter on any of them skips files.
    If only the dimensions of some days have ``changed`` (``meter_id``, ``reading_date``) since the parts were
    stored, their other rows are carried over as they lie, without being joined or shuffled again.
    """
    bounds = meter_bounds(spark, state_table)
    enriched = with_range(enriched_for(spark, state_table, multipliers, topology, parts, changed), bounds)
    create_table(spark, table, enriched.schema, PART_COLUMNS, properties=bounds_property(bounds))
    narrow = enriched.drop(*DERIVED_COLUMNS)
    order = enriched_order(topology, topology)
    rows = clustered(narrow, "reading_date", ["meter_range", order])
    if parts is not None and changed is not None:
        _, kept = split_by_days(spark.table(table).where(part_filter(parts)).select(*narrow.columns), changed)
        rows = rows.unionByName(kept).withColumn("_order", order).sortWithinPartitions(*PART_COLUMNS, "_order").drop("_order")
    return replace_partitions(with_derived(rows), table, parts=parts)


def refresh_all(
    spark: SparkSession,
    ws: Workspace,
    inputs: InputFolder,
    multipliers: DataFrame | None = None,
) -> PipelineTables:
    """One full run from raw feeds and dimensions to state, topology, enriched and rollups.

    Targets are created when missing; rerunning over unchanged inputs leaves
    every stored table with the same rows.
    """
    state = store_state(spark, ws, inputs.readings(spark), name="iot_scd")
    topology = sync_snapshots(spark, ws, inputs.topology_snapshots(spark))
    mult = multipliers if multipliers is not None else inputs.multipliers(spark)
    enriched = ws.table("iot_scd_joined")
    store_enriched(spark, enriched, state, mult, spark.table(topology).select(*TOPOLOGY_COLUMNS))
    rollups = store_rollups(spark, ws, enriched)
    return PipelineTables(state, topology, enriched, rollups["hourly"], rollups["daily"], rollups["region"])


def interval_days(diff: DataFrame, within: list[date]) -> DataFrame:
    """``meter_id`` and ``reading_date`` of all days in ``within`` that changed intervals touch.

    Open, empty and inverted intervals match no reading, so changing them restates nothing.
    """
    days = F.array(*(F.lit(d) for d in within)).cast("array<date>")
    first, last = utc_date("starting_timestamp"), utc_date("ending_timestamp")
    touched = F.filter(days, lambda d: (d >= first) & (d <= last))
    return usable_intervals(diff).select("meter_id", F.explode(touched).alias("reading_date"))


def refresh_parts(
    spark: SparkSession,
    ws: Workspace,
    tables: PipelineTables,
    multipliers: DataFrame,
    topology: DataFrame,
    parts: list[Part] | None,
    changed: DataFrame | None = None,
) -> list[date]:
    """Bring the enriched table and the three rollups up to date with ``parts`` of the state (None: all).

    Parts without state rows are dropped from every table. ``changed`` may name the days of meters whose
    dimensions changed, if the state itself did not; see ``store_enriched``.
    """
    written = store_enriched(spark, tables.enriched, tables.state, multipliers, topology, parts, changed)
    store_rollups(spark, ws, tables.enriched, parts)
    return written
