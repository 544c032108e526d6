"""Jobs over a small folder of made-up tables, with expected rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.plans import dimension_jobs, enrich_jobs, profile_jobs, state_jobs
from meterflow.plans.dimensions import sync_snapshots
from meterflow.schemas import MESSAGE_SCHEMA, MULTIPLIER_SCHEMA, READING_SCHEMA, TOPOLOGY_SNAPSHOT_SCHEMA
from meterflow.sources.inputs import InputFolder
from meterflow.sources.tables import new_workspace, replace_partitions
from tests.helpers import d, rows_of, ts

MONDAY, TUESDAY = d("2024-03-04"), d("2024-03-05")
AT_MONDAY, AT_TUESDAY = ts("2024-03-04 10:00"), ts("2024-03-05 10:00")
START, TURN, END = ts("2024-01-01 00:00"), ts("2024-03-05 00:00"), ts("2025-01-01 00:00")

TABLES = {
    "meter_readings_1": (
        READING_SCHEMA,
        [
            (1, AT_MONDAY, 10.0, "A", ts("2024-03-04 12:00")),
            (1, AT_TUESDAY, 20.0, "A", ts("2024-03-05 12:00")),
            (2, AT_MONDAY, 5.0, "A", ts("2024-03-04 12:00")),
        ],
    ),
    # a correction, and a stale value
    "meter_readings_2": (READING_SCHEMA, [(1, AT_MONDAY, 12.0, "A", ts("2024-03-06 12:00"))]),
    "meter_readings_3": (READING_SCHEMA, [(1, AT_MONDAY, 9.0, "A", ts("2024-03-04 11:00"))]),
    "meter_multipliers": (MULTIPLIER_SCHEMA, [(1, 2, MONDAY), (1, 2, TUESDAY), (2, 1, MONDAY)]),
    # one that changes a row, one that doesn't, and one for an unknown meter
    "multiplier_updates": (MULTIPLIER_SCHEMA, [(1, 3, TUESDAY), (2, 1, MONDAY), (9, 2, MONDAY)]),
    # the second snapshot moves meter 1 to another region from Tuesday on
    "meter_topology_snapshots": (
        TOPOLOGY_SNAPSHOT_SCHEMA,
        [
            (1, START, END, "North", START, 1),
            (2, START, END, "South", START, 1),
            (1, START, TURN, "North", TURN, 2),
            (1, TURN, END, "East", TURN, 2),
            (2, START, END, "South", START, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_corrected_keys(spark, folder):
    found = state_jobs.corrected_reading_keys(spark, folder).select("meter_id", "arrivals", "first_value", "final_value")
    assert rows_of(found) == [(1, 3, 9.0, 12.0)]


def test_multiplier_audit(spark, folder):
    found = dimension_jobs.multiplier_update_audit(spark, folder)
    assert rows_of(found.select("meter_id", "voltage_multiplier", "matched_rows", "changed_rows")) == [
        (1, 3, 1, 1),
        (2, 1, 1, 0),
        (9, 2, 0, 0),
    ]


def test_slot_completeness(spark, folder):
    found = profile_jobs.daily_slot_completeness(spark, folder)
    assert rows_of(found.select("meter_id", "reading_date", "present_slots", "missing_slots")) == [
        (m, d(f"2024-03-0{day}"), n, 96 - n)
        for m, days in ((1, {4: 1, 5: 1, 6: 0, 7: 0}), (2, {4: 1, 5: 0, 6: 0, 7: 0}))
        for day, n in days.items()
    ]


def test_refresh_after_corrections_and_a_new_snapshot(spark, folder):
    found = enrich_jobs.refresh_rollups_for_dates(spark, folder).select(
        "reading_date", "region", "reading_value_sum_region", "reading_value_multiplier_sum_region"
    )
    assert rows_of(found) == [(MONDAY, "North", 12.0, 24.0), (MONDAY, "South", 5.0, 5.0), (TUESDAY, "East", 20.0, 60.0)]


def test_restated_groups(spark, folder):
    found = enrich_jobs.region_rollup_restatement(spark, folder).drop("reading_timestamp")
    assert rows_of(found) == [(TUESDAY, "East", None, None, 20.0, 40.0), (TUESDAY, "North", 20.0, 40.0, None, None)]


def test_totals_agree_or_the_dates_are_named(spark, folder, monkeypatch):
    totals = enrich_jobs.rollup_totals_by_date(spark, folder)
    assert rows_of(totals) == [(MONDAY, 2, 17.0, 29.0), (TUESDAY, 1, 20.0, 40.0)]

    refresh_all = enrich_jobs.refresh_all

    def spoiled(*args):
        tables = refresh_all(*args)
        tuesday = spark.table(tables.daily).where(F.col("reading_date") == TUESDAY)
        replace_partitions(tuesday.withColumn("reading_value_sum_day", F.lit(21.0)), tables.daily, [TUESDAY])
        return tables

    monkeypatch.setattr(enrich_jobs, "refresh_all", spoiled)
    with pytest.raises(enrich_jobs.RollupMismatch, match="on 2024-03-05$"):
        enrich_jobs.rollup_totals_by_date(spark, folder)


def test_snapshot_sync_resumes_where_it_stopped(spark, folder):
    snapshots = InputFolder(folder).topology_snapshots(spark)
    ws = new_workspace(spark, "test_sync")
    for given in (snapshots.where("snapshot_id = 1"), snapshots, snapshots):
        table = sync_snapshots(spark, ws, given)
    assert rows_of(spark.table(table).select("meter_id", "region")) == [(1, "East"), (1, "North"), (2, "South")]
    assert rows_of(spark.table(f"{table}_applied").select("snapshot_id")) == [(1,), (2,)]


def test_messages_land_once_and_a_second_run_adds_nothing(spark):
    noon, midnight = ts("2024-03-04 12:00"), ts("2024-03-05 00:00")
    sent = [
        (1, 7, AT_MONDAY, 1.0, "A", noon),
        (1, 7, AT_MONDAY, 1.0, "A", noon),
        (2, None, AT_MONDAY, None, None, noon),
        (1, 7, AT_MONDAY, 1.0, "A", midnight),
        (3, 7, AT_MONDAY, 1.0, "A", midnight),
    ]
    messages = spark.createDataFrame(sent, MESSAGE_SCHEMA)
    table = new_workspace(spark, "test_messages").table("landed")
    for part in (messages.where("message_id < 3"), messages, messages):
        state_jobs.land_messages(spark, part, table)
    landed = spark.table(table).select("message_id", F.date_format("arrival_timestamp", "HH:mm"))
    assert rows_of(landed) == [(1, "12:00"), (2, "12:00"), (3, "00:00")]


def test_a_rollup_leaves_only_its_own_table(spark, folder):
    before = {b.name for b in spark.catalog.listDatabases()}
    found = enrich_jobs.rollup_daily(spark, folder)
    left = {b.name for b in spark.catalog.listDatabases()} - before
    assert [t.name for b in left for t in spark.catalog.listTables(b) if not t.isTemporary] == ["iot_day"]
    assert found.count() == 3
