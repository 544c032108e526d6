"""Versions, estimates, forecasts and unusual values on rows worked out by hand."""

from __future__ import annotations

from meterflow.operators.estimates import estimate_missing, forecast_hours, unusual_values
from meterflow.operators.history import value_history
from meterflow.operators.upsert import public_state, upsert_latest
from meterflow.schemas import READING_SCHEMA
from tests.helpers import norm, rows_of, ts


def _readings(spark, *rows):
    # made-up readings: meter, instant, value and, if given, channel and arrival
    full = [(m, ts(at), v, *(rest or ("A", "2024-03-09 00:00"))) for m, at, v, *rest in rows]
    return spark.createDataFrame([(*r[:4], ts(r[4])) for r in full], READING_SCHEMA)


def _state(spark, *rows):
    return public_state(upsert_latest(_readings(spark, *rows)))


def test_a_value_that_returns_starts_a_new_version(spark):
    at = "2024-03-04 00:00"
    arrivals = [("05 00:00", 1.0, "A"), ("05 00:00", 2.0, "B"), ("06 00:00", 2.0, "A"), ("07 00:00", None, "A"),
                ("08 00:00", 3.0, None), ("09 00:00", 2.0, "A"), ("09 00:00", 2.0, "A")]
    readings = _readings(spark, *((1, at, v, c, f"2024-03-{when}") for when, v, c in arrivals))
    day = {n: norm(ts(f"2024-03-0{n} 00:00")) for n in (5, 8, 9)}
    key = (1, norm(ts(at)))
    assert rows_of(value_history(readings)) == sorted(
        [(*key, day[5], day[8], 2.0), (*key, day[8], day[9], 3.0), (*key, day[9], None, 2.0)], key=repr
    )


def test_estimates_lie_on_the_line_across_days_and_off_the_grid(spark):
    state = _state(spark, (1, "2024-03-03 23:50", 10.0), (1, "2024-03-06 00:10", 30.0), (1, "2024-03-05 00:00", None), (3, "2024-03-04 12:00", None))
    slots = _state(spark, (1, "2024-03-05 00:00", None), (1, "2024-03-07 00:00", None), (1, "2024-03-01 00:00", None), (3, "2024-03-04 12:00", None))
    found = {(r.meter_id, norm(r.reading_timestamp).day): r for r in estimate_missing(slots, state).collect()}
    assert {k: r.estimated_value for k, r in found.items()} == {
        (1, 5): 10.0 + 20.0 * (24 * 60 + 10) / (48 * 60 + 20), (1, 7): 30.0, (1, 1): 10.0, (3, 4): None
    }
    assert found[1, 7].after_timestamp is None and found[1, 1].before_timestamp is None


def test_a_forecast_follows_the_shared_course_of_the_day_and_no_later_reading(spark):
    course = [(m, f"2024-03-0{day} {h:02d}:00", m * (1.0 + (h >= 12))) for m in (1, 10, 100) for day in (4, 5) for h in range(24)]
    sparse = [(5, "2024-03-05 03:00", 6.0), (7, "2020-01-01 00:00", 4.0), (8, "2024-03-06 00:00", 1.0), (9, "2024-03-05 00:00", 0.0)]
    later = [(1, "2024-03-06 00:00", 999.0), (10, "2024-03-07 00:00", 999.0)]
    got = rows_of(forecast_hours(_state(spark, *course, *sparse, *later), "2024-03-06"))
    assert got == rows_of(forecast_hours(_state(spark, *course, *sparse), "2024-03-06"))
    loads = {(m, h): v for m, h, v in got}
    assert {m for m, _ in loads} == {1, 5, 7, 9, 10, 100} and len(loads) == 6 * 24 and None not in loads.values()
    assert all(abs(loads[m, h] - m * (1.0 + (h >= 12))) < 0.01 * m for m in (1, 10, 100) for h in range(24))
    assert loads[9, 12] == 0.0 and loads[7, 12] > loads[7, 0] > 0


def test_unusual_values(spark):
    def series(meter, channel, *values):
        return [(meter, f"2024-03-04 {i:02d}:00", v, channel, "2024-03-09 00:00") for i, v in enumerate(values)]

    rows = series(1, "A", 9.0, 10.0, 11.0, 10.0, 9.0, 11.0, 30.0, 30.5) + series(2, "B", 5.0, 5.0, 5.0, 5.1) + series(3, "C", 1.0, 1e9)
    for scale in (1.0, 0.1):
        state = _state(spark, *((m, at, v * scale, c, w) for m, at, v, c, w in rows))
        found = {(r.meter_id, r.channel, round(r.channel_value / scale, 6)) for r in unusual_values(state, factor=19.5).collect()}
        assert found == {(1, "A", 30.5), (2, "B", 5.1)}  # 30.0 lies exactly 19.5 spreads from the median
