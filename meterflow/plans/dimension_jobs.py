"""Jobs over the multiplier and topology dimensions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.readings import stamp_batch
from meterflow.operators.grids import date_grid, interval_grid
from meterflow.operators.multipliers import check_updates, duplicate_keys, update_audit
from meterflow.operators.topology import (
    consecutive_diffs,
    coverage_gaps,
    disjoint_intervals,
    invalid_rows,
    meters_per_region_at as region_counts,
    overlapping_pairs,
    split_intervals,
    subtract_rows,
    with_dates,
)
from meterflow.plans.dimensions import (
    TOPOLOGY_CLUSTER,
    merge_multiplier_updates_into,
    replace_topology,
    reset_multiplier_table,
    sync_snapshots,
)
from meterflow.schemas import MULTIPLIER_COLUMNS, TOPOLOGY_COLUMNS, TOPOLOGY_DATED_COLUMNS
from meterflow.sources.inputs import InputFolder, latest_snapshot, snapshot_ids, snapshot_rows
from meterflow.sources.layout import clustered
from meterflow.sources.tables import append_rows, create_table, new_workspace, replace_table

# Parameters of the jobs below, as the metering and network teams use them.
REGION_COUNT_INSTANT = "2024-03-06 12:00"
COVERAGE_WINDOW = ("2024-03-04 00:00", "2024-03-08 00:15")
CUT_STAMP = "2024-03-10 00:00"
CORRECTION_STAMP = "2024-03-09 00:00"
MULTIPLIER_DATES = (date(2024, 2, 26), date(2024, 3, 8))
PERIOD_RANGE = ("2024-01-01 00:00", "2025-01-01 00:00")
PERIOD_DAYS = 90

LATEST_SNAPSHOT_SQL = """
SELECT DISTINCT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
FROM meter_topology_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM meter_topology_snapshots)
"""

DISJOINT_TOPOLOGY_INTERVALS_SQL = f"""
WITH iv AS (SELECT *, row_number() OVER (ORDER BY update_timestamp, starting_timestamp, ending_timestamp, meter_id) AS rank
            FROM ({LATEST_SNAPSHOT_SQL}) WHERE starting_timestamp < ending_timestamp),
bounds AS (SELECT meter_id, starting_timestamp AS s FROM iv UNION SELECT meter_id, ending_timestamp FROM iv),
steps AS (SELECT *, lead(s) OVER (PARTITION BY meter_id ORDER BY s) AS e FROM bounds),
held AS (SELECT steps.meter_id, s, e, max(rank) AS rank FROM steps
         JOIN iv ON iv.meter_id = steps.meter_id AND starting_timestamp <= s AND e <= ending_timestamp GROUP BY ALL),
marked AS (SELECT *, coalesce(lag(e) OVER w = s AND lag(rank) OVER w = rank, false) AS goes_on
           FROM held WINDOW w AS (PARTITION BY meter_id ORDER BY s)),
numbered AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY meter_id ORDER BY s) AS n FROM marked),
stretches AS (SELECT meter_id, rank, min(s) AS s, max(e) AS e FROM numbered GROUP BY meter_id, rank, n)
SELECT t.meter_id, s AS starting_timestamp, e AS ending_timestamp, region, update_timestamp
FROM stretches t JOIN iv USING (rank)
"""

SYNC_TOPOLOGY_SNAPSHOTS_SQL = f"""
SELECT *, CAST(timezone('UTC', starting_timestamp) AS DATE) AS starting_date,
          CAST(timezone('UTC', ending_timestamp) AS DATE) AS ending_date
FROM ({LATEST_SNAPSHOT_SQL})
"""

TOPOLOGY_WITH_DATES_SQL = """
SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp,
       CAST(timezone('UTC', starting_timestamp) AS DATE) AS starting_date,
       CAST(timezone('UTC', ending_timestamp) AS DATE) AS ending_date
FROM meter_topology_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM meter_topology_snapshots)
"""

REPLACE_TOPOLOGY_SNAPSHOT_SQL = """
SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
FROM meter_topology_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM meter_topology_snapshots)
"""

TOPOLOGY_SNAPSHOT_DIFF_SQL = """
WITH s AS (SELECT DISTINCT * FROM meter_topology_snapshots),
ids AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
        FROM (SELECT DISTINCT snapshot_id FROM s)),
prev AS (SELECT i.next_id AS sid, s.* EXCLUDE (snapshot_id) FROM s JOIN ids i USING (snapshot_id)
         WHERE i.next_id IS NOT NULL),
cur AS (SELECT snapshot_id AS sid, * EXCLUDE (snapshot_id) FROM s
        WHERE snapshot_id > (SELECT min(snapshot_id) FROM s))
SELECT coalesce(n.sid, o.sid) AS snapshot_id,
  CASE WHEN o.meter_id IS NULL THEN 'insert' WHEN n.meter_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN n.meter_id IS NULL THEN o.meter_id ELSE n.meter_id END AS meter_id,
  CASE WHEN n.meter_id IS NULL THEN o.starting_timestamp ELSE n.starting_timestamp END AS starting_timestamp,
  CASE WHEN n.meter_id IS NULL THEN o.ending_timestamp ELSE n.ending_timestamp END AS ending_timestamp,
  CASE WHEN n.meter_id IS NULL THEN o.region ELSE n.region END AS region,
  CASE WHEN n.meter_id IS NULL THEN o.update_timestamp ELSE n.update_timestamp END AS update_timestamp
FROM prev o FULL JOIN cur n
  ON o.sid = n.sid AND o.meter_id = n.meter_id AND o.starting_timestamp = n.starting_timestamp
 AND o.ending_timestamp IS NOT DISTINCT FROM n.ending_timestamp
WHERE o.meter_id IS NULL OR n.meter_id IS NULL
   OR o.region IS DISTINCT FROM n.region OR o.update_timestamp IS DISTINCT FROM n.update_timestamp
"""

SUBTRACT_TOPOLOGY_ROWS_SQL = """
WITH ids AS (SELECT DISTINCT snapshot_id FROM meter_topology_snapshots ORDER BY snapshot_id DESC LIMIT 2)
SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
FROM meter_topology_snapshots WHERE snapshot_id = (SELECT min(snapshot_id) FROM ids)
EXCEPT
SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
FROM meter_topology_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM ids)
"""

VALIDATE_TOPOLOGY_SNAPSHOT_SQL = """
SELECT snapshot_id, meter_id, starting_timestamp, ending_timestamp,
  CASE WHEN ending_timestamp IS NULL THEN 'open_ended'
       WHEN starting_timestamp > ending_timestamp THEN 'inverted'
       WHEN starting_timestamp = ending_timestamp THEN 'empty'
       ELSE 'missing_region' END AS reason
FROM (SELECT DISTINCT * FROM meter_topology_snapshots)
WHERE ending_timestamp IS NULL OR starting_timestamp >= ending_timestamp OR region IS NULL
"""

OVERLAPPING_TOPOLOGY_INTERVALS_SQL = f"""
WITH iv AS (SELECT DISTINCT meter_id, starting_timestamp AS s, ending_timestamp AS e
            FROM ({LATEST_SNAPSHOT_SQL}) WHERE ending_timestamp IS NOT NULL
              AND starting_timestamp < ending_timestamp)
SELECT a.meter_id, a.s AS first_start, a.e AS first_end, b.s AS second_start, b.e AS second_end,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM iv a JOIN iv b ON a.meter_id = b.meter_id AND a.s < b.e AND b.s < a.e
 AND (a.s < b.s OR (a.s = b.s AND a.e < b.e))
"""

METERS_PER_REGION_AT_SQL = f"""
SELECT region, count(DISTINCT meter_id) AS meters, count(*) AS intervals
FROM ({LATEST_SNAPSHOT_SQL})
WHERE starting_timestamp <= TIMESTAMPTZ '2024-03-06 12:00:00+00'
  AND TIMESTAMPTZ '2024-03-06 12:00:00+00' < ending_timestamp
GROUP BY region
"""

TOPOLOGY_COVERAGE_GAPS_SQL = f"""
WITH rows AS ({LATEST_SNAPSHOT_SQL}),
w AS (SELECT TIMESTAMPTZ '2024-03-04 00:00:00+00' AS w0, TIMESTAMPTZ '2024-03-08 00:15:00+00' AS w1),
iv AS (SELECT meter_id, greatest(starting_timestamp, w0) AS s, least(ending_timestamp, w1) AS e
       FROM rows, w
       WHERE ending_timestamp IS NOT NULL AND starting_timestamp < ending_timestamp
         AND starting_timestamp < w1 AND ending_timestamp > w0),
reach AS (SELECT meter_id, s, e, max(e) OVER (PARTITION BY meter_id ORDER BY s, e
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM iv)
SELECT meter_id, coalesce(r, w0) AS gap_start, s AS gap_end FROM reach, w WHERE s > coalesce(r, w0)
UNION ALL
SELECT meter_id, max(e) AS gap_start, any_value(w1) AS gap_end FROM iv, w GROUP BY meter_id
HAVING max(e) < any_value(w1)
UNION ALL
SELECT DISTINCT meter_id, w0 AS gap_start, w1 AS gap_end FROM rows, w
WHERE meter_id NOT IN (SELECT meter_id FROM iv)
"""

SPLIT_TOPOLOGY_INTERVALS_SQL = f"""
WITH rows AS ({LATEST_SNAPSHOT_SQL}),
req AS (SELECT meter_id, cut_timestamp,
          arg_max(region, {{'r': requested_at, 'c': cut_id}}) AS cut_region
        FROM interval_cuts GROUP BY meter_id, cut_timestamp),
applied AS (
  SELECT i.*, q.cut_timestamp, q.cut_region,
    row_number() OVER (PARTITION BY i.meter_id, i.starting_timestamp, i.ending_timestamp
                       ORDER BY q.cut_timestamp) AS rn,
    lead(q.cut_timestamp) OVER (PARTITION BY i.meter_id, i.starting_timestamp, i.ending_timestamp
                                ORDER BY q.cut_timestamp) AS next_cut
  FROM rows i JOIN req q ON i.meter_id = q.meter_id
   AND i.ending_timestamp IS NOT NULL AND i.starting_timestamp < i.ending_timestamp
   AND i.starting_timestamp < q.cut_timestamp AND q.cut_timestamp < i.ending_timestamp)
SELECT meter_id, cut_timestamp AS starting_timestamp, coalesce(next_cut, ending_timestamp) AS ending_timestamp,
       cut_region AS region, TIMESTAMPTZ '2024-03-10 00:00:00+00' AS update_timestamp FROM applied
UNION ALL
SELECT meter_id, starting_timestamp, cut_timestamp, region, TIMESTAMPTZ '2024-03-10 00:00:00+00'
FROM applied WHERE rn = 1
UNION ALL
SELECT * FROM rows r WHERE NOT EXISTS (
  SELECT 1 FROM applied a WHERE a.meter_id = r.meter_id AND a.starting_timestamp = r.starting_timestamp
    AND a.ending_timestamp IS NOT DISTINCT FROM r.ending_timestamp)
"""

MERGE_MULTIPLIER_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM multiplier_updates)
SELECT m.meter_id, CASE WHEN u.meter_id IS NOT NULL THEN u.voltage_multiplier ELSE m.voltage_multiplier END
         AS voltage_multiplier, m.reading_date
FROM meter_multipliers m LEFT JOIN u ON u.meter_id = m.meter_id AND u.reading_date = m.reading_date
"""

MULTIPLIER_UPDATE_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT * FROM multiplier_updates)
SELECT u.meter_id, u.reading_date, u.voltage_multiplier, count(m.meter_id) AS matched_rows,
       count(m.meter_id) FILTER (WHERE m.voltage_multiplier IS DISTINCT FROM u.voltage_multiplier)
         AS changed_rows
FROM u LEFT JOIN meter_multipliers m ON u.meter_id = m.meter_id AND u.reading_date = m.reading_date
GROUP BY u.meter_id, u.reading_date, u.voltage_multiplier
"""

PARTITION_MULTIPLIERS_BY_DATE_SQL = "SELECT meter_id, voltage_multiplier, reading_date FROM meter_multipliers"

DUPLICATE_MULTIPLIER_KEYS_SQL = """
SELECT meter_id, reading_date, count(*) AS rows, count(DISTINCT voltage_multiplier) AS distinct_values,
       bool_or(voltage_multiplier IS NULL) AS has_null
FROM meter_multipliers GROUP BY meter_id, reading_date HAVING count(*) >= 2
"""

STAMP_BATCH_TIME_SQL = """
SELECT *, TIMESTAMPTZ '2024-03-09 00:00:00+00' AS update_timestamp FROM multiplier_updates
"""

METER_DATE_GRID_SQL = f"""
SELECT DISTINCT meter_id, CAST(d AS DATE) AS reading_date
FROM (SELECT DISTINCT meter_id FROM ({LATEST_SNAPSHOT_SQL})),
     unnest(generate_series(DATE '2024-02-26', DATE '2024-03-08', INTERVAL 1 DAY)) AS t(d)
"""

METER_INTERVAL_GRID_SQL = f"""
SELECT meter_id, s AS starting_timestamp, s + INTERVAL 90 DAY AS ending_timestamp
FROM (SELECT DISTINCT meter_id FROM ({LATEST_SNAPSHOT_SQL})),
     unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00',
                            INTERVAL 90 DAY)) AS t(s)
WHERE s < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


def sync_topology_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each snapshot in id order as inserts, updates and deletes to a keyed table."""
    ws = new_workspace(spark, "topology_sync")
    table = sync_snapshots(spark, ws, InputFolder(folder).topology_snapshots(spark))
    return spark.table(table).select(*TOPOLOGY_DATED_COLUMNS)


def topology_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and deleted intervals between consecutive snapshots."""
    snapshots = InputFolder(folder).topology_snapshots(spark)
    return consecutive_diffs(snapshots, snapshot_ids(snapshots))


def topology_with_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot as delivered, with UTC date bounds, stored clustered by meter."""
    ws = new_workspace(spark, "topology")
    rows = latest_snapshot(InputFolder(folder).topology_snapshots(spark), distinct=False)
    table = ws.table("topology")
    replace_table(clustered(with_dates(rows), None, TOPOLOGY_CLUSTER), table)
    return spark.table(table).select(*TOPOLOGY_DATED_COLUMNS)


def replace_topology_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write each snapshot in turn over one stored table; the last one is what remains."""
    ws = new_workspace(spark, "topology_replace")
    snapshots = InputFolder(folder).topology_snapshots(spark)
    table = ws.table("meter_topology")
    for sid in snapshot_ids(snapshots):
        replace_topology(spark, table, snapshot_rows(snapshots, sid, distinct=False))
    return spark.table(table).select(*TOPOLOGY_COLUMNS)


def subtract_topology_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the previous snapshot that the latest one no longer has."""
    snapshots = InputFolder(folder).topology_snapshots(spark)
    ids = snapshot_ids(snapshots)
    previous = ids[-2] if len(ids) > 1 else ids[-1]
    return subtract_rows(snapshot_rows(snapshots, previous), snapshot_rows(snapshots, ids[-1]))


def validate_topology_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with an unusable interval or no region, kept in a quarantine table."""
    ws = new_workspace(spark, "topology_checks")
    bad = invalid_rows(InputFolder(folder).topology_snapshots(spark))
    table = ws.table("quarantined_intervals")
    create_table(spark, table, bad.schema)
    append_rows(bad, table)
    return spark.table(table)


def overlapping_topology_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a meter's intervals in the latest snapshot that share time."""
    return overlapping_pairs(latest_snapshot(InputFolder(folder).topology_snapshots(spark)))


def disjoint_topology_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest topology with overlaps resolved, so that the region join counts no reading twice."""
    return disjoint_intervals(latest_snapshot(InputFolder(folder).topology_snapshots(spark)))


def topology_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Uncovered stretches of the reading window per mapped meter."""
    latest = latest_snapshot(InputFolder(folder).topology_snapshots(spark))
    return coverage_gaps(latest, *COVERAGE_WINDOW)


def split_topology_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot with requested cuts applied and the pieces restamped."""
    inputs = InputFolder(folder)
    latest = latest_snapshot(inputs.topology_snapshots(spark))
    return split_intervals(latest, inputs.interval_cuts(spark), CUT_STAMP)


def meters_per_region_at(spark: SparkSession, folder: str) -> DataFrame:
    """Meters and intervals per region holding the reporting instant."""
    latest = latest_snapshot(InputFolder(folder).topology_snapshots(spark))
    return region_counts(latest, REGION_COUNT_INSTANT).select("region", "meters", "intervals")


def partition_multipliers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a typed, date-partitioned multiplier table and load every row."""
    ws = new_workspace(spark, "multipliers")
    table = ws.table("meter_voltage")
    reset_multiplier_table(spark, table, InputFolder(folder).multipliers(spark))
    return spark.table(table).select(*MULTIPLIER_COLUMNS)


def merge_multiplier_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections applied in place to the stored multipliers; unmatched ones ignored, conflicting ones an error before any write."""
    inputs = InputFolder(folder)
    check_updates(inputs.multiplier_updates(spark))
    ws = new_workspace(spark, "multiplier_merge")
    table = ws.table("meter_voltage")
    reset_multiplier_table(spark, table, inputs.multipliers(spark))
    merge_multiplier_updates_into(spark, table, inputs.multiplier_updates(spark))
    return spark.table(table).select(*MULTIPLIER_COLUMNS)


def multiplier_update_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per correction: stored rows it matches and rows whose value it changes."""
    inputs = InputFolder(folder)
    audit = update_audit(inputs.multipliers(spark), inputs.multiplier_updates(spark))
    return audit.select("meter_id", "reading_date", "voltage_multiplier", "matched_rows", "changed_rows")


def duplicate_multiplier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Meter-days with more than one multiplier row."""
    out = duplicate_keys(InputFolder(folder).multipliers(spark))
    return out.select("meter_id", "reading_date", "rows", "distinct_values", "has_null")


def stamp_batch_time(spark: SparkSession, folder: str, at: datetime | str = CORRECTION_STAMP) -> DataFrame:
    """Every correction stamped with one update time."""
    return stamp_batch(InputFolder(folder).multiplier_updates(spark), "update_timestamp", at)


def meter_date_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every mapped meter on every date a multiplier is expected."""
    latest = latest_snapshot(InputFolder(folder).topology_snapshots(spark), distinct=False)
    meters = latest.select("meter_id").distinct()
    return date_grid(meters, *MULTIPLIER_DATES)


def meter_interval_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Back-to-back 90-day periods for every mapped meter: a starting topology."""
    latest = latest_snapshot(InputFolder(folder).topology_snapshots(spark), distinct=False)
    meters = latest.select("meter_id").distinct()
    return interval_grid(meters, *PERIOD_RANGE, PERIOD_DAYS).select(
        "meter_id", "starting_timestamp", "ending_timestamp"
    )

