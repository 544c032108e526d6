"""Stored dimensions: the date-partitioned multiplier table and the synced topology."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.multipliers import apply_updates, changed_dates, check_updates, matched_dates
from meterflow.operators.topology import apply_diff, snapshot_diff, with_dates
from meterflow.schemas import MULTIPLIER_COLUMNS, MULTIPLIER_SCHEMA, TOPOLOGY_COLUMNS
from meterflow.sources.inputs import snapshot_ids, snapshot_rows
from meterflow.sources.layout import clustered
from meterflow.sources.tables import (
    Workspace,
    append_rows,
    create_table,
    date_filter,
    replace_partitions,
    replace_table,
    table_exists,
)

TOPOLOGY_CLUSTER = ["meter_id", "starting_date", "ending_date"]
_LOG_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.IntegerType()), T.StructField("changes", T.LongType())]
)


def reset_multiplier_table(spark: SparkSession, table: str, multipliers: DataFrame) -> None:
    """Drop and re-create a typed table partitioned by date, then load every row."""
    create_table(spark, table, MULTIPLIER_SCHEMA, ["reading_date"], replace=True)
    rows = multipliers.select(*MULTIPLIER_COLUMNS)
    replace_partitions(clustered(rows, "reading_date", ["meter_id"]), table)


def merge_multiplier_updates_into(spark: SparkSession, table: str, updates: DataFrame) -> list[date]:
    """Apply corrections in place; only dates holding a matched row are rewritten.

    Conflicting corrections are rejected before anything is written. Returns
    the dates whose rows actually changed value.
    """
    check_updates(updates)
    target = spark.table(table)
    touched = matched_dates(target, updates)
    if not touched:
        return []
    changed = changed_dates(target.where(date_filter("reading_date", touched)), updates)
    current = spark.table(table).where(date_filter("reading_date", touched))
    corrected = apply_updates(current, updates)
    replace_partitions(
        clustered(corrected, "reading_date", ["meter_id"]), table, touched
    )
    return changed


def _stored_topology(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*TOPOLOGY_COLUMNS)


def apply_snapshot(spark: SparkSession, table: str, snapshot: DataFrame) -> DataFrame | None:
    """Make the keyed topology table equal to a full snapshot.

    Compares the snapshot with the stored table by key and applies inserts,
    updates and deletes. Returns the diff (checkpointed to the shared folder,
    so it outlives the replaced files), or None when nothing changed; then
    nothing is written. The new content replaces the table through a staging
    table, since it is computed from the table itself.
    """
    new = snapshot.select(*TOPOLOGY_COLUMNS).distinct()
    if not table_exists(spark, table):
        replace_table(clustered(with_dates(new), None, TOPOLOGY_CLUSTER), table)
        return spark.table(table).select(F.lit("insert").alias("change"), *TOPOLOGY_COLUMNS)
    diff = snapshot_diff(_stored_topology(spark, table), new).checkpoint()
    if diff.isEmpty():
        return None
    updated = apply_diff(_stored_topology(spark, table), diff)
    replace_table(clustered(with_dates(updated), None, TOPOLOGY_CLUSTER), table)
    return diff


def sync_snapshots(spark: SparkSession, ws: Workspace, snapshots: DataFrame, name: str = "topology_scd") -> str:
    """Apply every snapshot not yet applied, in id order, to the keyed topology table.

    Applied ids are logged in ``<name>_applied``; a restart skips them, and a
    snapshot equal to the stored state writes nothing.
    """
    table, log = ws.table(name), ws.table(f"{name}_applied")
    create_table(spark, log, _LOG_SCHEMA)
    done = {r[0] for r in spark.table(log).select("snapshot_id").collect()}
    for sid in snapshot_ids(snapshots):
        if sid in done:
            continue
        diff = apply_snapshot(spark, table, snapshot_rows(snapshots, sid))
        changes = 0 if diff is None else diff.count()
        append_rows(
            spark.createDataFrame([(sid, changes)], "snapshot_id int, changes bigint"), log
        )
    return table


def replace_topology(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace a stored topology table as a whole with ``rows`` (five columns)."""
    replace_table(clustered(rows.select(*TOPOLOGY_COLUMNS), None, ["meter_id"]), table)

