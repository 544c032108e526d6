"""Slot bitmaps on rows worked out by hand."""

from __future__ import annotations

from meterflow.operators.slots import day_timeline, missing_slots
from meterflow.schemas import READING_SCHEMA
from tests.helpers import d, norm, rows_of, ts


def _rows(spark, *readings):
    # made-up readings of a few meters
    rows = [(m, ts(at) if at else None, v, "A", ts("2024-03-09 00:00")) for m, at, v in readings]
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_missing_slots_on_a_range_that_starts_off_the_quarter_hour(spark):
    readings = _rows(
        spark,
        (1, "2024-03-04 00:05", 1.0), (1, "2024-03-04 00:05", None), (1, "2024-03-04 00:10", 2.0), (1, "2024-03-04 00:35", 0.0),
        (2, "2024-03-04 00:20", None), (3, "2024-03-04 01:00", 1.0), (None, "2024-03-04 00:20", 1.0), (4, None, 1.0),
    )
    found = rows_of(missing_slots(readings, "2024-03-04 00:05", "2024-03-04 00:50"))
    at = [norm(ts(f"2024-03-04 00:{m:02d}")) for m in (5, 20, 35, 50)]
    assert found == sorted([(1, at[1]), (1, at[3]), *((2, t) for t in at)], key=repr)


def test_missing_slots_over_several_days_and_steps(spark):
    readings = _rows(spark, (1, "2024-03-04 00:00", 1.0), (1, "2024-03-06 12:00", 1.0))
    assert missing_slots(readings, "2024-03-04", "2024-03-07").count() == 3 * 96 + 1 - 2
    assert missing_slots(readings, "2024-03-04", "2024-03-07", 60).count() == 3 * 24 + 1 - 2


def test_day_timeline(spark):
    readings = _rows(
        spark,
        (1, "2024-03-04 00:00", 1.0), (1, "2024-03-04 08:00", 2.0), (1, "2024-03-04 08:07", 2.0), (1, "2024-03-04 23:45", 2.0),
        (1, "2024-03-05 10:00", None), (2, "2024-03-04 23:50", 4.0),
        *((3, f"2024-03-04 {h:02d}:{m:02d}", 1.0) for h in range(24) for m in (0, 15, 30, 45)),
    )
    day = {m: norm(ts(f"2024-03-04 {m}")) for m in ("00:00", "23:45", "23:50")}
    assert rows_of(day_timeline(readings)) == sorted(
        [
            (1, d("2024-03-04"), day["00:00"], day["23:45"], 62),
            (1, d("2024-03-05"), None, None, 96),
            (2, d("2024-03-04"), day["23:50"], day["23:50"], 96),
            (3, d("2024-03-04"), day["00:00"], day["23:45"], 0),
        ],
        key=repr,
    )
