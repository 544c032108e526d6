"""Jobs without an exact SQL answer, checked against brute force."""

from __future__ import annotations

import math

from meterflow.plans.profile_jobs import arrival_latency_quantiles
from meterflow.plans.state_jobs import UPSERT_LATEST_READINGS_SQL, sample_audit_readings
from meterflow.sources.inputs import InputFolder
from tests.helpers import duck_rows, rows_of


def test_latency_quantiles_within_one_percent_of_rank(spark, small):
    readings = InputFolder(small).readings(spark).where("reading_timestamp IS NOT NULL").collect()
    by_feed: dict[int, list[float]] = {}
    for r in readings:
        lat = (r.arrival_timestamp - r.reading_timestamp).total_seconds()
        by_feed.setdefault(r.feed, []).append(lat)
    for row in arrival_latency_quantiles(spark, small).collect():
        lats = sorted(by_feed[row.feed])
        n = len(lats)
        assert row.rows == n
        assert row.max_seconds == int(math.floor(lats[-1]))
        for q, got in ((0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert lats[lo - 1] <= got <= lats[hi - 1]


def test_sample_is_exact_distinct_state_rows_and_repeatable(spark, small):
    first = rows_of(sample_audit_readings(spark, small, n=100, seed=7))
    again = rows_of(sample_audit_readings(spark, small, n=100, seed=7))
    other = rows_of(sample_audit_readings(spark, small, n=100, seed=8))
    state = set(duck_rows(small, UPSERT_LATEST_READINGS_SQL))
    assert len(first) == 100 and len(set(first)) == 100
    assert set(first) <= state
    assert first == again
    assert first != other
