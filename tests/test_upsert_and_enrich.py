"""Hand-worked rows: the per-cell upsert, both enrichment joins and the three rollups."""

from __future__ import annotations

import random

import pytest

from meterflow.operators.enrich import enrich
from meterflow.operators.rollups import rollup_daily, rollup_hourly, rollup_region
from meterflow.operators.upsert import changes_of, merge_changes, public_state, upsert_latest
from meterflow.schemas import MULTIPLIER_SCHEMA, READING_SCHEMA
from tests.helpers import d, rows_of, ts

# Made-up readings covering ties, a correction, a NULL update, a stale row,
# an interval boundary, an unknown type and a key that never has a value.
CHANGES = [
    (1, ts("2024-01-01 10:00"), 10.0, "A", ts("2024-01-01 12:00")),
    (1, ts("2024-01-01 10:00"), 20.0, "B", ts("2024-01-01 12:00")),
    (1, ts("2024-01-01 10:00"), 15.0, "A", ts("2024-01-02 00:00")),
    (1, ts("2024-01-01 10:00"), None, "B", ts("2024-01-03 00:00")),
    (1, ts("2024-01-01 10:00"), 99.0, "C", ts("2024-01-01 11:00")),
    (1, ts("2024-01-01 10:15"), 30.0, "D", ts("2024-01-01 12:00")),
    (2, ts("2024-01-01 10:00"), 40.0, "E", ts("2024-01-01 12:00")),
    (2, ts("2024-01-01 10:15"), None, "A", ts("2024-01-01 12:00")),
]
# Odd rows: unkeyable, padded and lower-case channel codes.
ODD = [
    (None, ts("2024-01-01 10:00"), 5.0, "A", ts("2024-01-01 12:00")),
    (1, None, 5.0, "A", ts("2024-01-01 12:00")),
    (3, ts("2024-01-01 10:00"), 7.0, " A", ts("2024-01-01 12:00")),
    (3, ts("2024-01-01 10:00"), 8.0, "a", ts("2024-01-01 11:00")),
]

TOPOLOGY = "meter_id long, starting_timestamp timestamp, ending_timestamp timestamp, region string, update_timestamp timestamp"


@pytest.fixture
def readings(spark):
    return spark.createDataFrame(CHANGES + ODD, READING_SCHEMA)


@pytest.fixture
def dims(spark):
    mult = spark.createDataFrame([(1, 2, d("2024-01-01"))], MULTIPLIER_SCHEMA)
    topo = spark.createDataFrame(
        [
            (1, ts("2024-01-01 00:00"), ts("2024-01-01 10:15"), "North", ts("2024-01-01 00:00")),
            (1, ts("2024-01-01 10:15"), ts("2024-01-01 23:00"), "South", ts("2024-01-01 00:00")),
        ],
        TOPOLOGY,
    )
    return mult, topo


def test_upsert_keeps_latest_non_null_per_cell(readings):
    got = {(r.meter_id, r.reading_timestamp.strftime("%H:%M")): r for r in public_state(upsert_latest(readings)).collect()}
    a = got[(1, "10:00")]
    assert (a.reading_value, a.reading_type) == (15.0, "B")
    assert (a.reading_type_A, a.reading_type_B, a.reading_type_C, a.reading_type_D) == (15.0, 20.0, 99.0, None)
    assert a.arrival_timestamp.day == 3
    b = got[(1, "10:15")]
    assert (b.reading_value, b.reading_type, b.reading_type_D) == (30.0, "D", 30.0)
    c = got[(2, "10:00")]
    assert (c.reading_value, c.reading_type) == (40.0, "E")
    assert (c.reading_type_A, c.reading_type_B, c.reading_type_C, c.reading_type_D) == (None,) * 4
    e = got[(2, "10:15")]
    assert (e.reading_value, e.reading_type, e.reading_type_A) == (None, "A", None)
    odd = got[(3, "10:00")]
    assert (odd.reading_value, odd.reading_type, odd.reading_type_A) == (7.0, " A", None)
    assert len(got) == 5
    assert a.reading_date == d("2024-01-01") and a.reading_hour == 10


def test_enrichment_and_rollups(readings, dims):
    mult, topo = dims
    state = public_state(upsert_latest(readings))
    enriched = enrich(state, mult, topo)
    by_key = {(r.meter_id, r.reading_timestamp.strftime("%H:%M")): r for r in enriched.collect()}
    assert (by_key[(1, "10:00")].reading_value_multiplier, by_key[(1, "10:00")].reading_value_3) == (30.0, 45.0)
    assert by_key[(1, "10:00")].region == "North"
    assert by_key[(1, "10:15")].region == "South"  # a boundary belongs to the later interval
    assert (by_key[(2, "10:00")].reading_value_multiplier, by_key[(2, "10:00")].reading_value_3) == (None, 120.0)
    assert by_key[(2, "10:00")].region is None
    hourly = {(r.meter_id, r.reading_hour): r[3:] for r in rollup_hourly(enriched).collect()}
    assert hourly[(1, 10)] == (45.0, 90.0)
    assert hourly[(2, 10)] == (40.0, None)
    daily = {r.meter_id: r[2:] for r in rollup_daily(enriched).collect()}
    assert daily[1] == (45.0, 90.0)
    region = {(r.reading_timestamp.strftime("%H:%M"), r.region): r[3:] for r in rollup_region(enriched).collect()}
    assert region[("10:00", "North")] == (15.0, 30.0)
    assert region[("10:15", "South")] == (30.0, 60.0)
    assert region[("10:00", None)] == (47.0, None)
    assert region[("10:15", None)] == (None, None)


def test_overlapping_intervals_and_repeated_multipliers_repeat_readings(spark, readings, dims):
    mult, topo = dims
    mult2 = mult.unionByName(mult)
    topo2 = topo.unionByName(
        spark.createDataFrame(
            [(1, ts("2024-01-01 09:00"), ts("2024-01-01 11:00"), "East", ts("2024-01-01 00:00"))], TOPOLOGY
        )
    )
    enriched = enrich(public_state(upsert_latest(readings)), mult2, topo2)
    rows = [r for r in enriched.collect() if r.meter_id == 1 and r.reading_timestamp.minute == 0]
    assert len(rows) == 4  # two multiplier rows x two intervals holding 10:00
    assert sorted({r.region for r in rows}) == ["East", "North"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_order_batching_and_replay_gives_the_same_state(spark, readings, seed):
    want = rows_of(public_state(upsert_latest(readings)))
    rows = CHANGES + ODD
    rng = random.Random(seed)
    rng.shuffle(rows)
    cut = rng.randrange(1, len(rows))
    first, second = rows[:cut], rows[cut:]
    state = upsert_latest(spark.createDataFrame(first, READING_SCHEMA))
    batch = spark.createDataFrame(second, READING_SCHEMA)
    merged = merge_changes(state, batch)
    replayed = merge_changes(merged, batch, spark.createDataFrame(first, READING_SCHEMA))
    assert rows_of(public_state(merged)) == want
    assert rows_of(public_state(replayed)) == want


def test_a_state_row_is_restored_from_its_changes(readings):
    state = upsert_latest(readings)
    assert rows_of(upsert_latest(changes_of(state))) == rows_of(state)


def test_no_python_evaluation_or_nested_loop_in_enrichment(readings, dims):
    mult, topo = dims
    plan = enrich(public_state(upsert_latest(readings)), mult, topo)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan
