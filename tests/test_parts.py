"""Late readings and changed dimensions rewrite only their date and range of meters; rollups still equal a full recompute."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterflow.operators.enrich import enrich
from meterflow.operators.rollups import rollup_daily, rollup_hourly, rollup_region
from meterflow.operators.upsert import public_state, upsert_latest
from meterflow.plans.common import merge_into_state, meter_bounds, parts_of, read_state, store_state
from meterflow.plans.pipeline import PipelineTables, refresh_parts
from meterflow.schemas import DAILY_COLUMNS, ENRICHED_COLUMNS, HOURLY_COLUMNS, MULTIPLIER_SCHEMA, READING_SCHEMA, REGION_COLUMNS
from meterflow.sources.tables import new_workspace
from tests.helpers import d, rows_of, ts

TOPOLOGY = "meter_id long, starting_timestamp timestamp, ending_timestamp timestamp, region string, update_timestamp timestamp"


def _files(spark, table):
    files = spark.table(table).select("reading_date", "meter_range", "_metadata.file_path").distinct().collect()
    found: dict = {}
    for day, n, path in files:
        found.setdefault((day, n), set()).add((path, os.stat(path.removeprefix("file:").replace("///", "/")).st_mtime_ns))
    return found


@pytest.fixture()
def flow(spark):
    # made-up readings: 40 meters, two days, every third value missing
    rows = [
        (m, ts(f"2024-03-0{day} {hour:02d}:00"), None if (m + hour) % 3 == 0 else m + hour / 8, "A", ts("2024-03-06 00:00"))
        for m in range(1, 41)
        for day in (4, 5)
        for hour in range(6)
    ]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    ws = new_workspace(spark, "test_parts")
    state = store_state(spark, ws, readings, "iot_scd", rows_per_part=60)
    names = ("iot_scd_joined", "iot_hour", "iot_day", "iot_region")
    tables = PipelineTables(state, "", *(ws.table(n) for n in names))
    factors = spark.createDataFrame([(m, m % 3 + 1, d("2024-03-04")) for m in range(1, 41)], MULTIPLIER_SCHEMA)
    bounds = ts("2024-03-04 00:00"), ts("2024-03-05 03:00")
    regions = spark.createDataFrame([(m, *bounds, f"R{m % 2}", bounds[0]) for m in range(1, 39)], TOPOLOGY)
    refresh_parts(spark, ws, tables, factors, regions, None)
    return ws, readings, tables, factors, regions


def _check(spark, tables, readings, factors, regions):
    state = public_state(upsert_latest(readings))
    assert rows_of(read_state(spark, tables.state)) == rows_of(state)
    full = enrich(state, factors, regions)
    for table, rollup, columns in (
        (tables.hourly, rollup_hourly, HOURLY_COLUMNS),
        (tables.daily, rollup_daily, DAILY_COLUMNS),
        (tables.region, rollup_region, REGION_COLUMNS),
    ):
        assert rows_of(spark.table(table).select(*columns)) == rows_of(rollup(full))


def test_one_late_row_rewrites_one_part(spark, flow):
    ws, readings, tables, factors, regions = flow
    assert len(meter_bounds(spark, tables.state)) >= 3
    _check(spark, tables, readings, factors, regions)
    stored = {t: _files(spark, t) for t in (tables.state, tables.enriched, tables.hourly, tables.daily)}
    assert len(stored[tables.state]) >= 8
    late = spark.createDataFrame([(17, ts("2024-03-05 01:00"), 99.5, "B", ts("2024-03-07 00:00"))], READING_SCHEMA)
    for _ in range(2):  # a batch delivered again changes nothing
        touched = merge_into_state(spark, tables.state, late)
        assert len(touched) == 1 and touched[0][0] == d("2024-03-05")
        refresh_parts(spark, ws, tables, factors, regions, touched)
        _check(spark, tables, readings.union(late), factors, regions)
    for table, before in stored.items():
        after = _files(spark, table)
        assert before.keys() == after.keys()
        assert {part for part in before if before[part] != after[part]} == set(touched)


def test_refresh_reads_no_reading_of_other_parts(spark, flow):
    ws, readings, tables, factors, regions = flow
    late = spark.createDataFrame([(1, ts("2024-03-04 01:00"), 7.0, "A", ts("2024-03-07 00:00"))], READING_SCHEMA)
    touched = merge_into_state(spark, tables.state, late)
    # readings outside the touched part are made unreadable, so that reading one would fail
    others = {path for part, files in _files(spark, tables.enriched).items() if part not in touched for path, _ in files}
    others |= {path for part, files in _files(spark, tables.state).items() if part not in touched for path, _ in files}
    paths = [p.removeprefix("file:").replace("///", "/") for p in others]
    kept = {p: open(p, "rb").read() for p in paths}
    for p in paths:
        with open(p, "wb") as f:
            f.write(b"broken")
        crc = os.path.join(os.path.dirname(p), f".{os.path.basename(p)}.crc")
        if os.path.exists(crc):
            kept[crc] = open(crc, "rb").read()
            os.remove(crc)
    refresh_parts(spark, ws, tables, factors, regions, touched)
    for p, content in kept.items():
        with open(p, "wb") as f:
            f.write(content)
    _check(spark, tables, readings.union(late), factors, regions)


def test_groups_that_vanish_or_lose_their_values(spark, flow):
    ws, readings, tables, factors, regions = flow
    # meters 39 and 40 get a region, the only readings of "R1" after 02:00 on the second day lose theirs, and a multiplier goes
    day = ts("2024-03-04 00:00"), ts("2024-03-05 02:00")
    changed = regions.where("region = 'R0'").union(
        spark.createDataFrame([(m, *day, "R1" if m < 39 else "R9", day[0]) for m in range(1, 41) if m % 2 or m > 38], TOPOLOGY)
    )
    fewer = factors.where("meter_id > 3")
    parts = sorted({(r[0], r[1]) for r in spark.table(tables.state).select("reading_date", "meter_range").distinct().collect()})
    refresh_parts(spark, ws, tables, fewer, changed, parts)
    _check(spark, tables, readings, fewer, changed)
    assert spark.table(tables.region).where(F.col("region") == "R9").count() > 0


def test_changed_dimensions_leave_rows_of_other_days_as_they_lie(spark, flow):
    ws, readings, tables, factors, regions = flow
    changed = spark.createDataFrame([(17, d("2024-03-04"))], "meter_id long, reading_date date")

    def with_factors(new):
        other = F.coalesce(*(F.when(F.col("meter_id") == m, f) for m, f in new.items()), "voltage_multiplier")
        return factors.withColumn("voltage_multiplier", other)

    # a made-up factor for meter 18, which isn't named as changed, would show if its rows were worked out again
    parts = parts_of(changed, meter_bounds(spark, tables.state))
    refresh_parts(spark, ws, tables, with_factors({17: 9, 18: 77}), regions, parts, changed)
    _check(spark, tables, readings, with_factors({17: 9}), regions)
    full = enrich(public_state(upsert_latest(readings)), with_factors({17: 9}), regions)
    assert rows_of(spark.table(tables.enriched).select(*ENRICHED_COLUMNS)) == rows_of(full)
