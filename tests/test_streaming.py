"""Streaming ingest: restarts, late files and replays give the batch upsert's state."""

from __future__ import annotations

import os
import tempfile

import pytest

from meterflow.operators.upsert import public_state, upsert_latest
from meterflow.plans.common import read_state
from meterflow.plans.enrich_jobs import rollup_daily
from meterflow.schemas import MESSAGE_SCHEMA, READING_COLUMNS
from meterflow.sources.inputs import InputFolder
from meterflow.sources.tables import append_rows, create_table, new_workspace
from meterflow.streaming.feeds import FeedSource, folder_sources, scan_feeds
from meterflow.streaming.ingest import ingest_feeds
from meterflow.streaming.jobs import continuous_meter_refresh, refresh_continuously, stream_scan_readings
from meterflow.streaming.messages import ingest_messages
from tests.helpers import rows_of, ts


def _split_feed(spark, small, feed, folder, parts):
    """Write one feed's rows as ``parts`` files, returning the file paths in order."""
    df = InputFolder(small).feed(spark, feed).repartition(parts).cache()
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"part{i}")
        df.where(df.meter_id.isNull() | (df.meter_id % parts == i)).write.parquet(out)
        paths.append(out)
    return paths


def test_restart_picks_up_new_files_and_replay_changes_nothing(spark, small):
    scratch = tempfile.mkdtemp(prefix="meterflow-stream-")
    staged = {}
    for feed in (1, 2, 3):
        staged[feed] = _split_feed(spark, small, feed, os.path.join(scratch, f"staged{feed}"), 2)
    landing = {feed: os.path.join(scratch, f"feed{feed}") for feed in (1, 2, 3)}
    for feed in (1, 2, 3):
        os.makedirs(landing[feed])

    def land(part):
        for feed in (1, 2, 3):
            src = staged[feed][part]
            for name in os.listdir(src):
                if name.endswith(".parquet"):
                    os.link(os.path.join(src, name), os.path.join(landing[feed], f"p{part}-{name}"))

    ws = new_workspace(spark, "test_ingest")
    sources = [FeedSource(f, landing[f]) for f in (1, 2, 3)]
    state, quarantine, ckpt = ws.table("s"), ws.table("q"), ws.path("ckpt")
    land(0)
    ingest_feeds(spark, sources, state, quarantine, ckpt, max_files_per_trigger=1)
    land(1)
    ingest_feeds(spark, sources, state, quarantine, ckpt, max_files_per_trigger=1)
    want = rows_of(public_state(upsert_latest(InputFolder(small).readings(spark))))
    assert rows_of(read_state(spark, state)) == want
    quarantined = rows_of(spark.table(quarantine))
    assert quarantined
    # A replay of every file from a new checkpoint leaves state and quarantine unchanged.
    ingest_feeds(spark, sources, state, quarantine, ws.path("ckpt2"))
    assert rows_of(read_state(spark, state)) == want
    assert rows_of(spark.table(quarantine)) == quarantined


def test_stream_scan_reads_each_row_once(spark, small):
    ws = new_workspace(spark, "test_scan")
    inputs = InputFolder(small)
    sources = [FeedSource(n, small, f"meter_readings_{n}.parquet") for n in (1, 2, 3)]
    sink, ckpt = ws.path("rows"), ws.path("ckpt")
    scan_feeds(spark, sources, sink, ckpt)
    scan_feeds(spark, sources, sink, ckpt)
    got = rows_of(spark.read.parquet(sink).select("feed", *READING_COLUMNS))
    assert got == rows_of(inputs.readings(spark))


@pytest.fixture
def folders_of_files(spark, small, tmp_path):
    """The small tables, with the first two feeds as folders of several files."""
    for name in os.listdir(small):
        if name in ("meter_readings_1.parquet", "meter_readings_2.parquet"):
            spark.read.parquet(os.path.join(small, name)).repartition(3).write.parquet(str(tmp_path / name))
        else:
            os.symlink(os.path.join(small, name), tmp_path / name)
    return str(tmp_path)


def test_feeds_stored_as_folders_are_streamed_whole(spark, small, folders_of_files):
    assert rows_of(stream_scan_readings(spark, folders_of_files)) == rows_of(InputFolder(small).readings(spark))


def test_a_file_added_to_a_feed_folder_is_read_by_the_next_run(spark, folders_of_files):
    inputs, ws = InputFolder(folders_of_files), new_workspace(spark, "test_added")
    for _ in range(2):
        scan_feeds(spark, folder_sources(inputs), ws.path("rows"), ws.path("ckpt"))
        assert rows_of(spark.read.parquet(ws.path("rows")).select("feed", *READING_COLUMNS)) == rows_of(inputs.readings(spark))
        inputs.feed(spark, 3).write.mode("append").parquet(inputs.path("meter_readings_1"))


def test_continuous_refresh_of_feeds_stored_as_folders(spark, small, folders_of_files):
    assert rows_of(continuous_meter_refresh(spark, folders_of_files)) == rows_of(rollup_daily(spark, small))


def test_continuous_refresh_over_several_batches_and_a_restart(spark, small, tmp_path):
    inputs = InputFolder(small)
    parts = _split_feed(spark, small, 1, str(tmp_path / "staged"), 3)
    landing = tmp_path / "feed1"
    landing.mkdir()
    sources = [FeedSource(1, str(landing))] + [FeedSource(n, small, f"meter_readings_{n}.parquet") for n in (2, 3)]
    ws = new_workspace(spark, "test_continuous")
    for batch in (parts[:2], parts[2:]):
        for part in batch:
            for name in os.listdir(part):
                if name.endswith(".parquet"):
                    os.link(os.path.join(part, name), landing / f"{os.path.basename(part)}-{name}")
        daily = refresh_continuously(spark, ws, inputs, sources, max_files_per_trigger=1)
    assert rows_of(daily) == rows_of(rollup_daily(spark, small))


def test_a_message_sent_again_changes_nothing_however_the_stream_is_stopped(spark):
    ws = new_workspace(spark, "test_landed")
    landing, state = ws.table("landing"), ws.table("state")
    create_table(spark, landing, MESSAGE_SCHEMA)
    at = ts("2024-03-04 00:00")
    ingest_messages(spark, landing, state, ws.path("ckpt"))
    assert read_state(spark, state).count() == 0
    # made-up messages: number, meter, instant, value, channel and arrival
    loads = [
        [(1, 7, at, 1.0, "A", ts("2024-03-05 00:00")), (2, None, at, 9.0, "A", ts("2024-03-05 00:00"))],
        [(1, 7, at, 5.0, "A", ts("2024-03-06 00:00")), (3, 8, at, 2.0, "B", ts("2024-03-06 00:00"))],
        [(4, 8, at, 3.0, "A", ts("2024-03-07 00:00")), (4, 8, at, 3.0, "A", ts("2024-03-07 00:00")), (3, 7, at, 6.0, "A", ts("2024-03-08 00:00"))],
    ]
    seen = []
    for load in loads:
        append_rows(spark.createDataFrame(load, MESSAGE_SCHEMA), landing)
        ingest_messages(spark, landing, state, ws.path("ckpt"))
        seen.append(rows_of(read_state(spark, state).select("meter_id", "reading_value")))
    assert seen == [[(7, 1.0)], [(7, 1.0), (8, 2.0)], [(7, 1.0), (8, 3.0)]]
    ingest_messages(spark, landing, state, ws.path("another"))  # all loads again, in one micro-batch
    assert rows_of(read_state(spark, state).select("meter_id", "reading_value")) == seen[-1]
