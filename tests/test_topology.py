"""Snapshot diffs round-trip, cuts preserve coverage, overlaps and gaps match brute force."""

from __future__ import annotations

import random
from datetime import timedelta

from meterflow.operators.topology import (
    apply_diff,
    coverage_gaps,
    disjoint_intervals,
    held_stretches,
    overlapping_pairs,
    snapshot_diff,
    split_intervals,
)
from meterflow.sources.inputs import InputFolder, snapshot_ids, snapshot_rows
from tests.helpers import norm, rows_of, ts

TOPOLOGY = "meter_id long, starting_timestamp timestamp, ending_timestamp timestamp, region string, update_timestamp timestamp"
CUTS = "cut_id long, meter_id long, cut_timestamp timestamp, region string, requested_at timestamp"
T0 = ts("2024-01-01 00:00")


def test_diff_applied_to_old_gives_new(spark, small):
    snapshots = InputFolder(small).topology_snapshots(spark)
    ids = snapshot_ids(snapshots)
    for old_id, new_id in zip(ids, ids[1:]):
        old, new = snapshot_rows(snapshots, old_id), snapshot_rows(snapshots, new_id)
        diff = snapshot_diff(old, new)
        assert rows_of(apply_diff(old, diff)) == rows_of(new)


def test_split_is_one_delete_and_two_inserts(spark):
    old = spark.createDataFrame([(1, T0, T0 + timedelta(days=7), "North", T0)], TOPOLOGY)
    cut = T0 + timedelta(days=2)
    new = spark.createDataFrame(
        [(1, T0, cut, "North", T0), (1, cut, T0 + timedelta(days=7), "South", T0)], TOPOLOGY
    )
    changes = sorted(r.change for r in snapshot_diff(old, new).collect())
    assert changes == ["delete", "insert", "insert"]


def test_cuts_keep_coverage_and_ignore_outside_cuts(spark):
    # Made-up intervals: one to cut twice, one open-ended, one inverted.
    rows = spark.createDataFrame(
        [
            (1, T0, T0 + timedelta(days=10), "North", T0),
            (2, T0, None, "West", T0),
            (3, T0 + timedelta(days=2), T0, "East", T0),
        ],
        TOPOLOGY,
    )
    cuts = spark.createDataFrame(
        [
            (10, 1, T0 + timedelta(days=3), "South", T0),
            (11, 1, T0 + timedelta(days=6), "Old", T0),
            (12, 1, T0 + timedelta(days=6), "New", T0 + timedelta(hours=1)),
            (13, 1, T0 + timedelta(days=10), "Bound", T0),
            (14, 2, T0 + timedelta(days=1), "Open", T0),
            (15, 9, T0 + timedelta(days=1), "Unknown", T0),
        ],
        CUTS,
    )
    out = split_intervals(rows, cuts, "2024-03-10 00:00").orderBy("meter_id", "starting_timestamp").collect()
    pieces = [(r.starting_timestamp, r.ending_timestamp, r.region) for r in out if r.meter_id == 1]

    def day(n):
        return norm(T0 + timedelta(days=n))

    assert pieces == [(day(0), day(3), "North"), (day(3), day(6), "South"), (day(6), day(10), "New")]
    assert {r.update_timestamp for r in out if r.meter_id == 1} == {norm(ts("2024-03-10 00:00"))}
    assert [r.region for r in out if r.meter_id == 2] == ["West"]
    assert [r.region for r in out if r.meter_id == 3] == ["East"]


def test_overlaps_and_gaps_match_brute_force(spark, small):
    snapshots = InputFolder(small).topology_snapshots(spark)
    latest = snapshot_rows(snapshots, snapshot_ids(snapshots)[-1])
    rows = [r for r in latest.collect()]
    usable = {
        (r.meter_id, r.starting_timestamp, r.ending_timestamp)
        for r in rows
        if r.ending_timestamp is not None and r.starting_timestamp < r.ending_timestamp
    }
    want = set()
    for a in usable:
        for b in usable:
            if a[0] == b[0] and (a[1], a[2]) < (b[1], b[2]) and a[1] < b[2] and b[1] < a[2]:
                want.add((a[0], a[1], a[2], b[1], b[2]))
    got = {tuple(r[:5]) for r in overlapping_pairs(latest).collect()}
    assert got == want

    w0, w1 = norm(ts("2024-03-04 00:00")), norm(ts("2024-03-08 00:15"))
    expected = set()
    for m in {r.meter_id for r in rows}:
        spans = sorted((max(s, w0), min(e, w1)) for (mm, s, e) in usable if mm == m and s < w1 and e > w0)
        cursor = w0
        for s, e in spans:
            if s > cursor:
                expected.add((m, cursor, s))
            cursor = max(cursor, e)
        if cursor < w1:
            expected.add((m, cursor, w1))
    gaps = {tuple(r) for r in coverage_gaps(latest, "2024-03-04 00:00", "2024-03-08 00:15").collect()}
    assert gaps == expected


def _holder(intervals, at):
    """The interval that holds at an instant, by looking at all of them."""
    covering = [i for i in intervals if i["start"] <= at < i["end"]]
    return max(covering, key=lambda i: (i["updated"], i["start"], i["end"]), default=None)


def test_one_interval_holds_at_every_covered_instant():
    draw = random.Random(5)
    for _ in range(300):
        starts = [draw.randrange(12) for _ in range(draw.randrange(1, 9))]
        keys = {(s, s + draw.randrange(1, 9)) for s in starts}
        intervals = [{"start": s, "end": e, "updated": draw.randrange(3)} for s, e in sorted(keys)]
        found = list(held_stretches(iter(intervals)))
        for at in range(22):
            assert [i for i, s, e in found if s <= at < e] == [i for i in [_holder(intervals, at)] if i]
        # stretches are maximal: none goes on in the next one
        assert all(not (a[0] is b[0] and a[2] == b[1]) for a, b in zip(found, found[1:]))


def test_an_interrupted_interval_gives_two_rows(spark):
    rows = [
        (1, ts("2024-03-01 00:00"), ts("2024-03-09 00:00"), None, ts("2024-03-01 00:00")),
        (1, ts("2024-03-03 00:00"), ts("2024-03-04 00:00"), "East", ts("2024-03-02 00:00")),
        (1, ts("2024-03-09 00:00"), ts("2024-03-10 00:00"), "East", ts("2024-03-01 00:00")),
        (1, ts("2024-03-05 00:00"), ts("2024-03-06 00:00"), "West", ts("2024-02-01 00:00")),
        (2, ts("2024-03-05 00:00"), None, "West", ts("2024-02-01 00:00")),
        (2, ts("2024-03-05 00:00"), ts("2024-03-04 00:00"), "West", ts("2024-02-01 00:00")),
    ]
    topology = spark.createDataFrame(rows + rows[:2], TOPOLOGY)
    found = [(r.starting_timestamp.day, r.ending_timestamp.day, r.region) for r in disjoint_intervals(topology).collect()]
    assert sorted(found) == [(1, 3, None), (3, 4, "East"), (4, 9, None), (9, 10, "East")]
