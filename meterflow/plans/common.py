"""Steps shared by the batch jobs: stored state, dimensions, enrichment and rollups.

The state, the enriched readings and the rollups by meter have two partition
levels: the UTC date and, under it, a range of meters. A change rewrites only the
parts it touches. Ranges are chosen once, when the state is created, so that each
holds about ``ROWS_PER_PART`` rows a day, and are kept with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.readings import SUM_DECIMAL
from meterflow.functions.time import utc_date
from meterflow.operators.enrich import enrich
from meterflow.operators.rollups import rollup_daily, rollup_hourly
from meterflow.operators.upsert import all_changes, keyable, public_state, upsert_latest
from meterflow.schemas import READING_COLUMNS, REGION_COLUMNS
from meterflow.sources.inputs import InputFolder, latest_snapshot
from meterflow.sources.layout import place_among
from meterflow.sources.tables import (
    PART_COLUMNS,
    Part,
    Workspace,
    create_table,
    part_filter,
    partition_dates,
    replace_partitions,
    table_exists,
    table_property,
)

STATE_CLUSTER = ["reading_timestamp", "meter_id"]
HOURLY_CLUSTER = ["reading_hour", "meter_id"]
DAILY_CLUSTER = ["meter_id"]
REGION_CLUSTER = ["reading_timestamp", "region"]
#: Rows a day that one range of meters should hold: a few files' worth.
ROWS_PER_PART = 8_000_000
_BOUNDS = "meterflow.meter_bounds"
#: Days of meters are told apart by this many hashes at most, so what is broadcast stays small however many change.
DAY_HASHES = 1 << 22


def choose_bounds(readings: DataFrame, rows_per_part: int = ROWS_PER_PART) -> list[int]:
    """Bounds between ranges of meters with about ``rows_per_part`` of a day's ``readings`` each."""
    rows = readings.count()
    if rows <= rows_per_part:
        return []
    days = readings.agg(F.approx_count_distinct(utc_date("reading_timestamp"))).first()[0]
    ranges = math.ceil(rows / max(days, 1) / rows_per_part)
    steps = [i / ranges for i in range(1, ranges)]
    return sorted({int(b) for b in readings.approxQuantile("meter_id", steps, 0.1 / ranges)}) if steps else []


def meter_bounds(spark: SparkSession, table: str) -> list[int]:
    """The bounds that a stored table's ranges of meters were created with."""
    known = table_property(spark, table, _BOUNDS)
    return [int(b) for b in known.split(",")] if known else []


def bounds_property(bounds: Sequence[int]) -> dict[str, str]:
    """The property that keeps ``bounds`` with a new table."""
    return {_BOUNDS: ",".join(map(str, bounds))} if bounds else {}


def with_range(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add ``meter_range``, the number of the range that a row's meter lies in."""
    return df.withColumn("meter_range", place_among(F.col("meter_id"), bounds).cast("int"))


def parts_of(rows: DataFrame, bounds: Sequence[int]) -> list[Part]:
    """The parts that hold the given ``meter_id`` and ``reading_date`` values: at most one for each date and range."""
    found = with_range(rows.select("meter_id", "reading_date").where("reading_date is not null"), bounds)
    return sorted((r[0], r[1]) for r in found.select(*PART_COLUMNS).distinct().collect())


def _day_hash() -> Column:
    return F.pmod(F.xxhash64("meter_id", "reading_date"), F.lit(DAY_HASHES)).cast("int").alias("_day_hash")


def split_by_days(rows: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` on the given ``meter_id`` and ``reading_date`` values, and all others, without shuffling rows.

    Days are compared by hash: the first part holds all rows of ``days`` and, whole, a few days more.
    """
    hashes = F.broadcast(days.select(_day_hash()).distinct())
    hashed = rows.select("*", _day_hash())
    on, off = (hashed.join(hashes, "_day_hash", how).drop("_day_hash") for how in ("left_semi", "left_anti"))
    return on, off


def write_parts(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    cluster_by: list[str],
    bounds: Sequence[int],
    parts: list[Part] | None = None,
    dates: list[date] | None = None,
) -> list[date]:
    """Create ``table`` if absent and replace the given parts, dates, or all of it. ``df`` has ``meter_range``.

    Adaptive execution gathers small parts and splits large ones; rows are sorted within their file.
    """
    create_table(spark, table, df.schema, PART_COLUMNS, properties=bounds_property(bounds))
    gathered = df.hint("rebalance", *PART_COLUMNS).sortWithinPartitions(*PART_COLUMNS, *cluster_by)
    return replace_partitions(gathered, table, dates, parts=parts)


def write_state(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    dates: list[date] | None = None,
    parts: list[Part] | None = None,
    bounds: Sequence[int] = (),
) -> list[date]:
    """Replace the given dates or parts of the state table (all if neither) by the upsert of ``changes``.

    ``bounds`` count if the table is created. The changes are dealt out once, by ranges of part and key: that
    brings the changes of a key together and also gives every file its place in the table.
    """
    if table_exists(spark, table):
        bounds = meter_bounds(spark, table)
    # a single range is a constant, which Spark leaves out of groups but not out of a repartitioning
    keys = [c for c in (*PART_COLUMNS, *STATE_CLUSTER) if bounds or c != "meter_range"]
    keyed = changes.where(keyable(changes)).withColumn("reading_date", utc_date("reading_timestamp"))
    state = upsert_latest(with_range(keyed, bounds).repartitionByRange(*keys), keys)
    if not bounds:
        state = with_range(state, bounds)
    create_table(spark, table, state.schema, PART_COLUMNS, properties=bounds_property(bounds))
    return replace_partitions(state.sortWithinPartitions(*keys), table, dates, parts=parts, compression="zstd")


def store_state(
    spark: SparkSession,
    ws: Workspace,
    readings: DataFrame,
    name: str = "reading_state",
    rows_per_part: int = ROWS_PER_PART,
) -> str:
    """Upsert raw readings into a stored, partitioned state table (full refresh)."""
    table = ws.table(name)
    bounds = [] if table_exists(spark, table) else choose_bounds(readings, rows_per_part)
    write_state(spark, table, readings.select(*READING_COLUMNS), bounds=bounds)
    return table


def merge_into_state(
    spark: SparkSession, table: str, changes: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> list[Part]:
    """Merge a change batch into a stored state, rewriting only the parts it touches; returns these.

    The touched parts (a short list) come to the driver; the state is read
    for them only (partition pruning), merged per cell, and written
    to a new folder that then takes the old one's place. Merging the same batch twice
    changes nothing. The first batch creates the table.
    """
    keyed = changes.where(keyable(changes))
    exists = table_exists(spark, table)
    bounds = meter_bounds(spark, table) if exists else choose_bounds(keyed, rows_per_part)
    touched = parts_of(keyed.select("meter_id", utc_date("reading_timestamp").alias("reading_date")), bounds)
    if not exists:
        write_state(spark, table, keyed.select(*READING_COLUMNS), bounds=bounds)
    elif touched:
        stored = spark.table(table).where(part_filter(touched))
        write_state(spark, table, all_changes(stored, keyed), parts=touched)
    return touched


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The public state columns of a stored state table."""
    return public_state(spark.table(table))


def enriched_for(
    spark: SparkSession,
    state_table: str,
    multipliers: DataFrame,
    topology: DataFrame,
    parts: list[Part] | None = None,
    changed: DataFrame | None = None,
) -> DataFrame:
    """Enriched rows of a stored state, for the given parts or all of them; see ``split_by_days`` for ``changed``."""
    state = spark.table(state_table)
    days = partition_dates(spark, state_table)
    if parts is not None:
        state = state.where(part_filter(parts))
        days = sorted(set(days) & {d for d, _ in parts})
        place = place_among(F.col("meter_id"), meter_bounds(spark, state_table))
        own = place.isin(sorted({n for _, n in parts}))
        multipliers, topology = multipliers.where(own), topology.where(own)
    if changed is not None:
        state, _ = split_by_days(state, changed)
    return enrich(public_state(state), multipliers, topology, days)


def write_partitioned(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    cluster_by: list[str],
    dates: list[date] | None = None,
) -> list[date]:
    """Replace the given dates (all if None) of a table partitioned by date alone."""
    create_table(spark, table, df.schema, ["reading_date"])
    gathered = df.hint("rebalance", "reading_date").sortWithinPartitions("reading_date", *cluster_by)
    return replace_partitions(gathered, table, dates)


def store_rollups(
    spark: SparkSession,
    ws: Workspace,
    enriched_table: str,
    parts: list[Part] | None = None,
) -> dict[str, str]:
    """Bring the hourly, daily and region rollups up to date with the given parts of the enriched table (None: all).

    A meter's hours and days lie within one part, so only that part of those rollups is
    rewritten. A region has meters in every range: its exact sums are kept for each part, and
    those of the date are added up. So no reading outside the changed parts is read, and doing
    it again changes nothing.
    """
    bounds = meter_bounds(spark, enriched_table)
    enriched = spark.table(enriched_table)
    if parts is not None:
        enriched = enriched.where(part_filter(parts))
    hourly, daily, region = (ws.table(name) for name in ("iot_hour", "iot_day", "iot_region"))
    write_parts(spark, hourly, with_range(rollup_hourly(enriched), bounds), HOURLY_CLUSTER, bounds, parts)
    write_parts(spark, daily, with_range(rollup_daily(enriched), bounds), DAILY_CLUSTER, bounds, parts)
    keys = ["reading_date", "reading_timestamp", "region"]
    sums = {c: f"{c}_sum_region" for c in ("reading_value", "reading_value_multiplier")}
    own = enriched.groupBy(*keys, "meter_range").agg(*(F.sum(F.col(c).cast(SUM_DECIMAL)).alias(out) for c, out in sums.items()))
    region_parts = f"{region}_parts"
    write_parts(spark, region_parts, own, REGION_CLUSTER, bounds, parts)
    dates = None if parts is None else sorted({d for d, _ in parts})
    every = spark.table(region_parts) if dates is None else spark.table(region_parts).where(F.col("reading_date").isin(dates))
    total = every.groupBy(*keys).agg(*(F.sum(c).cast("double").alias(c) for c in sums.values())).select(*REGION_COLUMNS)
    write_partitioned(spark, region, total, REGION_CLUSTER, dates)
    return {"hourly": hourly, "daily": daily, "region": region}


def latest_topology(spark: SparkSession, inputs: InputFolder) -> DataFrame:
    return latest_snapshot(inputs.topology_snapshots(spark))


def state_of(spark: SparkSession, inputs: InputFolder) -> DataFrame:
    """The public state of all feeds, computed on the fly."""
    return public_state(upsert_latest(inputs.readings(spark)))


