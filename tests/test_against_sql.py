"""Each job equals its DuckDB statement over the same tables (smallest scale)."""

from __future__ import annotations

import pytest

from meterflow.plans import dimension_jobs as dj
from meterflow.plans import enrich_jobs as ej
from meterflow.plans import profile_jobs as pj
from meterflow.plans import state_jobs as sj
from meterflow.plans import value_jobs as vj
from meterflow.streaming import jobs as stj
from tests.helpers import duck_rows, rows_of

CASES = {
    "upsert_latest_readings": (sj.upsert_latest_readings, sj.UPSERT_LATEST_READINGS_SQL),
    "channel_view": (sj.channel_view, sj.CHANNEL_VIEW_SQL),
    "quarantine_bad_readings": (sj.quarantine_bad_readings, sj.QUARANTINE_BAD_READINGS_SQL),
    "land_reading_windows": (sj.land_reading_windows, sj.READINGS_SQL),
    "land_reading_messages": (sj.land_reading_messages, sj.LAND_READING_MESSAGES_SQL),
    "dedupe_raw_readings": (sj.dedupe_raw_readings, sj.DEDUPE_RAW_READINGS_SQL),
    "corrected_reading_keys": (sj.corrected_reading_keys, sj.CORRECTED_READING_KEYS_SQL),
    "channel_daily_totals": (sj.channel_daily_totals, sj.CHANNEL_DAILY_TOTALS_SQL),
    "apply_late_changes": (sj.apply_late_changes, sj.UPSERT_LATEST_READINGS_SQL),
    "rebuild_state_for_dates": (sj.rebuild_state_for_dates, sj.REBUILD_STATE_FOR_DATES_SQL),
    "compact_state_files": (sj.compact_state_files, sj.UPSERT_LATEST_READINGS_SQL),
    "preview_readings": (sj.preview_readings, sj.PREVIEW_READINGS_SQL),
    "enrich_readings": (ej.enrich_readings, ej.ENRICH_READINGS_SQL),
    "rollup_hourly": (ej.rollup_hourly, ej.ROLLUP_HOURLY_SQL),
    "rollup_daily": (ej.rollup_daily, ej.ROLLUP_DAILY_SQL),
    "rollup_region": (ej.rollup_region, ej.ROLLUP_REGION_SQL),
    "region_daily_totals": (ej.region_daily_totals, ej.REGION_DAILY_TOTALS_SQL),
    "rollup_totals_by_date": (ej.rollup_totals_by_date, ej.ROLLUP_TOTALS_BY_DATE_SQL),
    "meter_refresh_all": (ej.meter_refresh_all, ej.ROLLUP_DAILY_SQL),
    "refresh_rollups_for_dates": (ej.refresh_rollups_for_dates, ej.REFRESH_ROLLUPS_FOR_DATES_SQL),
    "region_rollup_restatement": (ej.region_rollup_restatement, ej.REGION_ROLLUP_RESTATEMENT_SQL),
    "late_correction_impact": (ej.late_correction_impact, ej.LATE_CORRECTION_IMPACT_SQL),
    "readings_without_region": (ej.readings_without_region, ej.READINGS_WITHOUT_REGION_SQL),
    "missing_multiplier_days": (ej.missing_multiplier_days, ej.MISSING_MULTIPLIER_DAYS_SQL),
    "cluster_enriched_readings": (ej.cluster_enriched_readings, ej.ENRICH_READINGS_SQL),
    "sync_topology_snapshots": (dj.sync_topology_snapshots, dj.SYNC_TOPOLOGY_SNAPSHOTS_SQL),
    "topology_snapshot_diff": (dj.topology_snapshot_diff, dj.TOPOLOGY_SNAPSHOT_DIFF_SQL),
    "topology_with_dates": (dj.topology_with_dates, dj.TOPOLOGY_WITH_DATES_SQL),
    "replace_topology_snapshot": (dj.replace_topology_snapshot, dj.REPLACE_TOPOLOGY_SNAPSHOT_SQL),
    "subtract_topology_rows": (dj.subtract_topology_rows, dj.SUBTRACT_TOPOLOGY_ROWS_SQL),
    "validate_topology_snapshot": (dj.validate_topology_snapshot, dj.VALIDATE_TOPOLOGY_SNAPSHOT_SQL),
    "overlapping_topology_intervals": (dj.overlapping_topology_intervals, dj.OVERLAPPING_TOPOLOGY_INTERVALS_SQL),
    "topology_coverage_gaps": (dj.topology_coverage_gaps, dj.TOPOLOGY_COVERAGE_GAPS_SQL),
    "split_topology_intervals": (dj.split_topology_intervals, dj.SPLIT_TOPOLOGY_INTERVALS_SQL),
    "meters_per_region_at": (dj.meters_per_region_at, dj.METERS_PER_REGION_AT_SQL),
    "partition_multipliers_by_date": (dj.partition_multipliers_by_date, dj.PARTITION_MULTIPLIERS_BY_DATE_SQL),
    "merge_multiplier_updates": (dj.merge_multiplier_updates, dj.MERGE_MULTIPLIER_UPDATES_SQL),
    "multiplier_update_audit": (dj.multiplier_update_audit, dj.MULTIPLIER_UPDATE_AUDIT_SQL),
    "duplicate_multiplier_keys": (dj.duplicate_multiplier_keys, dj.DUPLICATE_MULTIPLIER_KEYS_SQL),
    "stamp_batch_time": (dj.stamp_batch_time, dj.STAMP_BATCH_TIME_SQL),
    "meter_date_grid": (dj.meter_date_grid, dj.METER_DATE_GRID_SQL),
    "meter_interval_grid": (dj.meter_interval_grid, dj.METER_INTERVAL_GRID_SQL),
    "reading_type_profile": (pj.reading_type_profile, pj.READING_TYPE_PROFILE_SQL),
    "late_arrival_profile": (pj.late_arrival_profile, pj.LATE_ARRIVAL_PROFILE_SQL),
    "reading_high_water_mark": (pj.reading_high_water_mark, pj.READING_HIGH_WATER_MARK_SQL),
    "table_row_counts": (pj.table_row_counts, pj.TABLE_ROW_COUNTS_SQL),
    "distinct_load_slots": (pj.distinct_load_slots, pj.DISTINCT_LOAD_SLOTS_SQL),
    "meter_time_grid": (pj.meter_time_grid, pj.METER_TIME_GRID_SQL),
    "missing_reading_slots": (pj.missing_reading_slots, pj.MISSING_READING_SLOTS_SQL),
    "meter_day_timeline": (pj.meter_day_timeline, pj.METER_DAY_TIMELINE_SQL),
    "remove_replaced_files": (sj.remove_replaced_files, sj.UPSERT_LATEST_READINGS_SQL),
    "ingest_landed_messages": (stj.ingest_landed_messages, stj.INGEST_LANDED_MESSAGES_SQL),
    "disjoint_topology_intervals": (dj.disjoint_topology_intervals, dj.DISJOINT_TOPOLOGY_INTERVALS_SQL),
    "reading_value_history": (vj.reading_value_history, vj.READING_VALUE_HISTORY_SQL),
    "estimate_missing_readings": (vj.estimate_missing_readings, vj.ESTIMATE_MISSING_READINGS_SQL),
    "flag_unusual_readings": (vj.flag_unusual_readings, vj.FLAG_UNUSUAL_READINGS_SQL),
    "daily_slot_completeness": (pj.daily_slot_completeness, pj.DAILY_SLOT_COMPLETENESS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, small, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, small))
    want = duck_rows(small, sql)
    assert len(got) == len(want)
    assert got == want
