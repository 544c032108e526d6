"""Jobs over the enriched reading table and its rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.readings import exact_sum
from meterflow.functions.time import utc_date
from meterflow.operators.enrich import DERIVED_COLUMNS, enrich, with_derived
from meterflow.operators.multipliers import check_updates, missing_days
from meterflow.operators.rollups import (
    region_daily_totals as region_totals,
    rollup_daily as daily,
    rollup_hourly as hourly,
    rollup_region as region,
    totals_by_date,
)
from meterflow.operators.topology import unplaced_readings
from meterflow.operators.upsert import public_state, upsert_latest
from meterflow.plans.common import (
    enriched_for,
    latest_topology,
    meter_bounds,
    parts_of,
    read_state,
    store_state,
    write_partitioned,
)
from meterflow.plans.dimensions import merge_multiplier_updates_into, reset_multiplier_table
from meterflow.plans.pipeline import (
    PipelineTables,
    interval_days,
    refresh_all,
    refresh_parts,
    store_enriched,
)
from meterflow.plans.state_jobs import READINGS_SQL, UPSERT_LATEST_READINGS_SQL
from meterflow.schemas import (
    DAILY_COLUMNS,
    ENRICHED_COLUMNS,
    HOURLY_COLUMNS,
    READING_COLUMNS,
    REGION_COLUMNS,
    TOPOLOGY_COLUMNS,
)
from meterflow.sources.inputs import InputFolder, snapshot_ids, snapshot_rows
from meterflow.sources.layout import (
    RANK_BITS,
    TARGET_FILE_BYTES,
    clustered_files,
    enriched_order,
    files_for_bytes,
    stored_bytes,
)
from meterflow.sources.tables import Workspace, drop_workspace, new_workspace, partition_dates, replace_partitions

LATEST_TOPOLOGY_SQL = """
SELECT DISTINCT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
FROM meter_topology_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM meter_topology_snapshots)
"""

def enrich_sql(multipliers: str, topology: str) -> str:
    """Enriched rows over given multiplier and topology relations, in DuckDB SQL."""
    return f"""
WITH state AS ({UPSERT_LATEST_READINGS_SQL}),
mult AS ({multipliers}),
topo AS ({topology})
SELECT s.meter_id, s.reading_timestamp, s.reading_value, s.reading_type, s.arrival_timestamp,
  s.reading_type_A, s.reading_type_B, s.reading_type_C, s.reading_type_D,
  s.reading_date, s.reading_hour, m.voltage_multiplier,
  s.reading_value * m.voltage_multiplier AS reading_value_multiplier,
  s.reading_value * 3 AS reading_value_3, t.region, t.update_timestamp
FROM state s
LEFT JOIN mult m ON m.meter_id = s.meter_id AND m.reading_date = s.reading_date
LEFT JOIN topo t ON t.meter_id = s.meter_id
  AND t.starting_timestamp <= s.reading_timestamp AND s.reading_timestamp < t.ending_timestamp
"""


def snapshot_sql(which: str) -> str:
    """Rows of the latest (``max``) or second-latest (``previous``) snapshot, repeats once."""
    pick = (
        "(SELECT max(snapshot_id) FROM meter_topology_snapshots)"
        if which == "max"
        else "(SELECT max(snapshot_id) FROM meter_topology_snapshots WHERE snapshot_id < "
        "(SELECT max(snapshot_id) FROM meter_topology_snapshots))"
    )
    return f"""
SELECT DISTINCT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
FROM meter_topology_snapshots WHERE snapshot_id = {pick}
"""


CORRECTED_MULTIPLIERS_SQL = """
WITH u AS (SELECT DISTINCT * FROM multiplier_updates)
SELECT m.meter_id, CASE WHEN u.meter_id IS NOT NULL THEN u.voltage_multiplier ELSE m.voltage_multiplier END
         AS voltage_multiplier, m.reading_date
FROM meter_multipliers m LEFT JOIN u ON u.meter_id = m.meter_id AND u.reading_date = m.reading_date
"""

ENRICH_READINGS_SQL = enrich_sql("SELECT * FROM meter_multipliers", LATEST_TOPOLOGY_SQL)


def _sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(28,9))) AS DOUBLE)"


ROLLUP_HOURLY_SQL = f"""
SELECT reading_date, meter_id, reading_hour,
  {_sum('reading_value')} AS reading_value_sum_hour,
  {_sum('reading_value_multiplier')} AS reading_value_multiplier_sum_hour
FROM ({ENRICH_READINGS_SQL}) GROUP BY reading_date, meter_id, reading_hour
"""

ROLLUP_DAILY_SQL = f"""
SELECT reading_date, meter_id,
  {_sum('reading_value')} AS reading_value_sum_day,
  {_sum('reading_value_multiplier')} AS reading_value_multiplier_sum_day
FROM ({ENRICH_READINGS_SQL}) GROUP BY reading_date, meter_id
"""

def region_rollup_sql(enriched: str) -> str:
    return f"""
SELECT reading_date, reading_timestamp, region,
  {_sum('reading_value')} AS reading_value_sum_region,
  {_sum('reading_value_multiplier')} AS reading_value_multiplier_sum_region
FROM ({enriched}) GROUP BY reading_date, reading_timestamp, region
"""


ROLLUP_REGION_SQL = region_rollup_sql(ENRICH_READINGS_SQL)

REFRESH_ROLLUPS_FOR_DATES_SQL = region_rollup_sql(
    enrich_sql(CORRECTED_MULTIPLIERS_SQL, snapshot_sql("max"))
)

REGION_ROLLUP_RESTATEMENT_SQL = f"""
WITH o AS ({region_rollup_sql(enrich_sql("SELECT * FROM meter_multipliers", snapshot_sql("previous")))}),
n AS ({region_rollup_sql(enrich_sql("SELECT * FROM meter_multipliers", snapshot_sql("max")))})
SELECT coalesce(o.reading_date, n.reading_date) AS reading_date,
       coalesce(o.reading_timestamp, n.reading_timestamp) AS reading_timestamp,
       CASE WHEN o.reading_date IS NOT NULL THEN o.region ELSE n.region END AS region,
       o.reading_value_sum_region AS old_value_sum,
       o.reading_value_multiplier_sum_region AS old_value_multiplier_sum,
       n.reading_value_sum_region AS new_value_sum,
       n.reading_value_multiplier_sum_region AS new_value_multiplier_sum
FROM o FULL JOIN n ON o.reading_date = n.reading_date AND o.reading_timestamp = n.reading_timestamp
  AND o.region IS NOT DISTINCT FROM n.region
WHERE o.reading_date IS NULL OR n.reading_date IS NULL
   OR o.reading_value_sum_region IS DISTINCT FROM n.reading_value_sum_region
   OR o.reading_value_multiplier_sum_region IS DISTINCT FROM n.reading_value_multiplier_sum_region
"""

REGION_DAILY_TOTALS_SQL = f"""
SELECT reading_date, region, count(*) AS readings,
  {_sum('reading_value')} AS value_sum, {_sum('reading_value_multiplier')} AS value_multiplier_sum
FROM ({ENRICH_READINGS_SQL}) GROUP BY reading_date, region
"""

ROLLUP_TOTALS_BY_DATE_SQL = f"""
SELECT reading_date, count(*) AS readings,
  {_sum('reading_value')} AS value_sum, {_sum('reading_value_multiplier')} AS value_multiplier_sum
FROM ({ENRICH_READINGS_SQL}) GROUP BY reading_date
"""

LATE_CORRECTION_IMPACT_SQL = f"""
WITH o AS ({ROLLUP_DAILY_SQL.replace(READINGS_SQL, "SELECT 1 AS feed, * FROM meter_readings_1")}),
n AS ({ROLLUP_DAILY_SQL}),
changes AS (
  SELECT n.reading_date, o.meter_id IS NULL AS added,
         o.reading_value_sum_day AS ov, n.reading_value_sum_day AS nv,
         o.reading_value_multiplier_sum_day AS om, n.reading_value_multiplier_sum_day AS nm
  FROM n LEFT JOIN o ON o.reading_date = n.reading_date AND o.meter_id = n.meter_id
)
SELECT reading_date, count(*) AS restated_rows, count(*) FILTER (WHERE added) AS new_rows,
       sum(coalesce(nv, 0) - coalesce(ov, 0)) AS value_change, sum(abs(coalesce(nv, 0) - coalesce(ov, 0))) AS value_abs_change,
       sum(coalesce(nm, 0) - coalesce(om, 0)) AS multiplied_change,
       sum(abs(coalesce(nm, 0) - coalesce(om, 0))) AS multiplied_abs_change
FROM changes
WHERE added OR ov IS DISTINCT FROM nv OR om IS DISTINCT FROM nm
GROUP BY reading_date
"""

READINGS_WITHOUT_REGION_SQL = f"""
WITH state AS ({UPSERT_LATEST_READINGS_SQL}), topo AS ({LATEST_TOPOLOGY_SQL})
SELECT meter_id, reading_date, count(*) AS unplaced_rows
FROM state s
WHERE NOT EXISTS (
  SELECT 1 FROM topo t WHERE t.meter_id = s.meter_id
    AND t.starting_timestamp <= s.reading_timestamp AND s.reading_timestamp < t.ending_timestamp)
GROUP BY meter_id, reading_date
"""

MISSING_MULTIPLIER_DAYS_SQL = f"""
WITH state AS ({UPSERT_LATEST_READINGS_SQL})
SELECT meter_id, reading_date, count(*) AS readings
FROM state s
WHERE NOT EXISTS (SELECT 1 FROM meter_multipliers m
                  WHERE m.meter_id = s.meter_id AND m.reading_date = s.reading_date)
GROUP BY meter_id, reading_date
"""


def _enriched(spark: SparkSession, folder: str, ws: Workspace) -> DataFrame:
    """Enriched rows over a state freshly stored in ``ws``."""
    inputs = InputFolder(folder)
    state = store_state(spark, ws, inputs.readings(spark))
    return enriched_for(spark, state, inputs.multipliers(spark), latest_topology(spark, inputs))


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The wide reading table, stored partitioned by date and read back.

    Current state + the day's multiplier (every matching row repeats the
    reading) + scaled values + the region of every interval of the latest
    snapshot holding the reading instant.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "enrich")
    state = store_state(spark, ws, inputs.readings(spark))
    table = ws.table("iot_scd_joined")
    store_enriched(spark, table, state, inputs.multipliers(spark), latest_topology(spark, inputs))
    return spark.table(table).select(*ENRICHED_COLUMNS)


def _stored_rollup(spark: SparkSession, folder: str, purpose: str, build, cluster, columns) -> DataFrame:
    scratch = new_workspace(spark, f"{purpose}_state")
    table = new_workspace(spark, purpose).table(purpose)
    write_partitioned(spark, table, build(_enriched(spark, folder, scratch)), cluster)
    drop_workspace(scratch)
    return spark.table(table).select(*columns)


def rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and multiplied sums per date, meter and hour; stored partitioned by date."""
    return _stored_rollup(spark, folder, "iot_hour", hourly, ["reading_hour", "meter_id"], HOURLY_COLUMNS)


def rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and multiplied sums per date and meter; stored partitioned by date."""
    return _stored_rollup(spark, folder, "iot_day", daily, ["meter_id"], DAILY_COLUMNS)


def rollup_region(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and multiplied sums per date, instant and exact region text; stored partitioned by date."""
    return _stored_rollup(
        spark, folder, "iot_region", region, ["reading_timestamp", "region"], REGION_COLUMNS
    )


def region_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily readings and sums per exact region text, for regional load reporting."""
    totals = region_totals(_enriched(spark, folder, new_workspace(spark, "region_daily")))
    return totals.select("reading_date", "region", "readings", "value_sum", "value_multiplier_sum")


class RollupMismatch(AssertionError):
    """The stored rollups disagree with the enriched rows on some dates."""


def _close(a, b, rel: float = 1e-9):
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
    return both_null | (a.isNotNull() & b.isNotNull() & near)


def rollup_totals_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per date totals of the enriched rows, checked against all three stored rollups.

    Runs the full flow, then sums each rollup per date; if any disagrees with
    the enriched totals beyond 1e-9 relative, the job fails naming the dates.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "reconcile")
    tables = refresh_all(spark, ws, inputs)
    totals = totals_by_date(spark.table(tables.enriched))
    checks = {
        "hourly": (tables.hourly, "reading_value_sum_hour", "reading_value_multiplier_sum_hour"),
        "daily": (tables.daily, "reading_value_sum_day", "reading_value_multiplier_sum_day"),
        "region": (tables.region, "reading_value_sum_region", "reading_value_multiplier_sum_region"),
    }
    joined = totals.alias("e")
    bad = F.lit(False)
    for name, (table, v, m) in checks.items():
        sums = spark.table(table).groupBy("reading_date").agg(
            F.sum(v).alias(f"{name}_v"), F.sum(m).alias(f"{name}_m")
        )
        joined = joined.join(sums, "reading_date", "full")
        bad = bad | ~_close(F.col("value_sum"), F.col(f"{name}_v")) | ~_close(
            F.col("value_multiplier_sum"), F.col(f"{name}_m")
        )
    wrong = sorted(r[0] for r in joined.where(bad).select("reading_date").collect())
    if wrong:
        raise RollupMismatch(f"rollups disagree with enriched rows on {', '.join(map(str, wrong))}")
    return totals.select("reading_date", "readings", "value_sum", "value_multiplier_sum")


def meter_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch flow; returns the stored daily rollup, read back."""
    tables = refresh_all(spark, new_workspace(spark, "refresh_all"), InputFolder(folder))
    return spark.table(tables.daily).select(*DAILY_COLUMNS)


def refresh_rollups_for_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Restate stored rollups after multiplier corrections and a new snapshot, by date.

    The flow is first stored with the multipliers as given and the
    second-latest snapshot. Then the corrections are merged into the stored
    multipliers and the latest snapshot replaces the previous one; only the
    parts touched by changed multipliers or by inserted, updated or deleted
    intervals are recomputed. Returns the stored region rollup.
    """
    inputs = InputFolder(folder)
    corrections = inputs.multiplier_updates(spark)
    check_updates(corrections)  # before anything is stored
    ws = new_workspace(spark, "refresh_dates")
    snapshots = inputs.topology_snapshots(spark)
    ids = snapshot_ids(snapshots)
    old_topo = snapshot_rows(snapshots, ids[-2] if len(ids) > 1 else ids[-1])
    new_topo = snapshot_rows(snapshots, ids[-1])

    mult_table = ws.table("meter_voltage")
    reset_multiplier_table(spark, mult_table, inputs.multipliers(spark))
    state = store_state(spark, ws, inputs.readings(spark), name="iot_scd")
    topo_table = ws.table("topology_scd")
    from meterflow.plans.dimensions import apply_snapshot

    apply_snapshot(spark, topo_table, old_topo)
    tables = PipelineTables(
        state, topo_table, ws.table("iot_scd_joined"),
        ws.table("iot_hour"), ws.table("iot_day"), ws.table("iot_region"),
    )
    topo = spark.table(topo_table).select(*TOPOLOGY_COLUMNS)
    refresh_parts(spark, ws, tables, spark.table(mult_table), topo, None)

    state_dates = partition_dates(spark, state)
    corrected = merge_multiplier_updates_into(spark, mult_table, corrections)
    changed = corrections.where(F.col("reading_date").isin([d for d in corrected if d in state_dates]))
    changed = changed.select("meter_id", "reading_date")
    diff = apply_snapshot(spark, topo_table, new_topo)
    if diff is not None:
        changed = changed.union(interval_days(diff, state_dates))
    parts = parts_of(changed, meter_bounds(spark, state))
    if parts:
        topo = spark.table(topo_table).select(*TOPOLOGY_COLUMNS)
        refresh_parts(spark, ws, tables, spark.table(mult_table), topo, parts, changed)
    return spark.table(tables.region).select(*REGION_COLUMNS)


def region_rollup_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Region rollup groups a new snapshot restates, with old and new sums.

    Both rollups share the stored state and the multiplier join; only groups
    whose sums differ (or exist on one side only) are returned.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "restatement")
    state = store_state(spark, ws, inputs.readings(spark))
    snapshots = inputs.topology_snapshots(spark)
    ids = snapshot_ids(snapshots)
    old_id, new_id = (ids[-2], ids[-1]) if len(ids) > 1 else (ids[-1], ids[-1])
    mult = inputs.multipliers(spark)
    old = region(enriched_for(spark, state, mult, snapshot_rows(snapshots, old_id)))
    new = region(enriched_for(spark, state, mult, snapshot_rows(snapshots, new_id)))
    o, n = old.alias("o"), new.alias("n")
    cond = (
        (F.col("o.reading_date") == F.col("n.reading_date"))
        & (F.col("o.reading_timestamp") == F.col("n.reading_timestamp"))
        & F.col("o.region").eqNullSafe(F.col("n.region"))
    )
    joined = o.join(n, cond, "full")
    present_o, present_n = F.col("o.reading_date").isNotNull(), F.col("n.reading_date").isNotNull()
    same = (
        present_o
        & present_n
        & _close(F.col("o.reading_value_sum_region"), F.col("n.reading_value_sum_region"))
        & _close(
            F.col("o.reading_value_multiplier_sum_region"),
            F.col("n.reading_value_multiplier_sum_region"),
        )
    )

    def pick(c: str):
        return F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c)

    return joined.where(~same).select(
        pick("reading_date"),
        pick("reading_timestamp"),
        F.when(present_o, F.col("o.region")).otherwise(F.col("n.region")).alias("region"),
        F.col("o.reading_value_sum_region").alias("old_value_sum"),
        F.col("o.reading_value_multiplier_sum_region").alias("old_value_multiplier_sum"),
        F.col("n.reading_value_sum_region").alias("new_value_sum"),
        F.col("n.reading_value_multiplier_sum_region").alias("new_value_multiplier_sum"),
    )


def late_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, how many daily totals the late feeds restate, and by how much in sum.

    Only readings of meter-days that the late batch mentions are upserted and summed, with and without the batch.
    """
    inputs = InputFolder(folder)
    first, late = inputs.feed(spark, 1), inputs.readings(spark, [f for f in inputs.feeds if f != 1])
    return correction_impact(first, late, inputs.multipliers(spark), latest_topology(spark, inputs))


def correction_impact(readings: DataFrame, late: DataFrame, multipliers: DataFrame, topology: DataFrame) -> DataFrame:
    """Restated and new daily totals per date, once ``late`` is merged into ``readings``, and their change in sum."""
    day = utc_date("reading_timestamp").alias("reading_date")
    mentioned = late.select("meter_id", day).where("meter_id is not null and reading_date is not null").distinct()
    known = readings.select(*READING_COLUMNS, day).join(mentioned, ["meter_id", "reading_date"], "left_semi")
    known, late = known.select(*READING_COLUMNS), late.select(*READING_COLUMNS)
    days = [r[0] for r in mentioned.select("reading_date").distinct().collect()]
    old, new = (
        daily(enrich(public_state(upsert_latest(rows)), multipliers, topology, days)) for rows in (known, known.unionByName(late))
    )
    sums = {"value": "reading_value_sum_day", "multiplied": "reading_value_multiplier_sum_day"}
    old = old.select("reading_date", "meter_id", F.lit(True).alias("known"), *(F.col(c).alias(f"old_{k}") for k, c in sums.items()))
    both = new.join(old, ["reading_date", "meter_id"], "left")
    same = F.col("known").isNotNull()
    for k, c in sums.items():
        same = same & _close(F.col(f"old_{k}"), F.col(c))
    change = {k: F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(F.col(f"old_{k}"), F.lit(0.0)) for k, c in sums.items()}
    restated = both.where(~same).select("reading_date", "known", *(v.alias(k) for k, v in change.items()))
    return restated.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("restated_rows"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("new_rows"),
        exact_sum("value").alias("value_change"),
        exact_sum(F.abs("value")).alias("value_abs_change"),
        exact_sum("multiplied").alias("multiplied_change"),
        exact_sum(F.abs("multiplied")).alias("multiplied_abs_change"),
    )


def readings_without_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and date, state rows no interval of the latest snapshot holds."""
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "unplaced")
    table = store_state(spark, ws, inputs.readings(spark))
    days = partition_dates(spark, table)
    return unplaced_readings(read_state(spark, table), latest_topology(spark, inputs), days)


def missing_multiplier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Meter-days with state rows but no multiplier row, with their reading count."""
    inputs = InputFolder(folder)
    from meterflow.plans.common import state_of

    out = missing_days(state_of(spark, inputs), inputs.multipliers(spark))
    return out.select("meter_id", "reading_date", "readings")


def cluster_enriched_readings(
    spark: SparkSession, folder: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the stored enriched table Z-ordered on hour, instant, meter and region.

    Meter ids are ranked by approximate quantiles (a fixed 255 bounds to the
    driver), instants by time of day, regions by bounds from a sample of their names; the
    interleaved ranks order the rows of each date, and each date is written
    as about ``ceil(bytes / target)`` files.
    """
    inputs = InputFolder(folder)
    ws = new_workspace(spark, "cluster_enriched")
    state = store_state(spark, ws, inputs.readings(spark))
    table = ws.table("iot_scd_joined")
    store_enriched(spark, table, state, inputs.multipliers(spark), latest_topology(spark, inputs))
    zorder_rewrite(spark, table, target_file_bytes)
    return spark.table(table).select(*ENRICHED_COLUMNS)


def zorder_rewrite(spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite every date of the enriched table in Z-order of hour, instant, meter, region within each range of meters."""
    current = spark.table(table)
    files = files_for_bytes(stored_bytes(current), target_file_bytes)
    if not files:
        return
    key = F.col("meter_range") * F.lit(1 << 4 * RANK_BITS) + enriched_order(current, current)
    rewritten = clustered_files(current.drop(*DERIVED_COLUMNS), "reading_date", [key], files)
    replace_partitions(with_derived(rewritten), table)
