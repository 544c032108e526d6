"""Stored dates survive interrupted rewrites, file counts follow sizes, and a crowded meter-day is split."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from meterflow.functions.readings import exact_sum
from meterflow.functions.time import day_interval, instant
from meterflow.operators.enrich import enrich
from meterflow.operators.rollups import rollup_daily
from meterflow.operators.upsert import public_state, upsert_latest
from meterflow.plans import common
from meterflow.plans.common import merge_into_state, read_state, store_state
from meterflow.plans.state_jobs import compact_table, quarantine_bad_readings
from meterflow.schemas import MULTIPLIER_SCHEMA, READING_SCHEMA
from meterflow.sources import tables
from meterflow.sources.inputs import InputFolder
from meterflow.sources.layout import rank_by_bounds, stored_bytes, text_bounds
from tests.helpers import d, rows_of, ts


def test_a_stopped_merge_loses_nothing(spark, small, monkeypatch):
    readings = InputFolder(small).readings(spark)
    first, second = readings.where("feed = 1"), readings.where("feed <> 1")
    table = store_state(spark, tables.new_workspace(spark, "test_stop"), first)
    before = rows_of(read_state(spark, table))

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "partition_dates", stopped)  # after the new files are written, before dates are switched
        with pytest.raises(KeyboardInterrupt):
            merge_into_state(spark, table, second)
    assert rows_of(read_state(spark, table)) == before
    merge_into_state(spark, table, second)
    assert rows_of(read_state(spark, table)) == rows_of(public_state(upsert_latest(readings)))


@pytest.mark.parametrize("rows_per_part", [8_000_000, 500])
def test_storing_and_merging_shuffle_every_row_once(spark, small, monkeypatch, rows_per_part):
    plans = []

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.replace_partitions(df, *args, **kwargs)

    monkeypatch.setattr(common, "replace_partitions", noted)
    inputs = InputFolder(small)
    table = store_state(spark, tables.new_workspace(spark, "test_once"), inputs.feed(spark, 1), rows_per_part=rows_per_part)
    merge_into_state(spark, table, inputs.feed(spark, 2))
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    assert rows_of(read_state(spark, table)) == rows_of(public_state(upsert_latest(inputs.readings(spark, [1, 2]))))


def test_small_values_add_up(spark):
    df = spark.createDataFrame([(0.004,), (0.004,), (None,)], "v double")
    assert df.agg(exact_sum("v")).first()[0] == 0.008


def test_regions_with_equal_beginnings_have_their_own_ranks(spark):
    df = spark.createDataFrame([("Northeast",), ("Northwest",), ("Nord",), (None,)], "region string")
    ranked = df.select("region", rank_by_bounds(F.col("region"), text_bounds(df, "region")).alias("r")).collect()
    ranks = {r.region: r.r for r in ranked}
    assert ranks["Nord"] < ranks["Northeast"] < ranks["Northwest"]


def _files(spark, table):
    rows = spark.table(table).select("reading_date", F.col("_metadata.file_path").alias("f")).distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r.reading_date, []).append(r.f.replace("file:", "").replace("///", "/"))
    return out


def test_compaction_gives_each_date_its_own_file_count(spark):
    # made-up readings: one crowded date and one with a single row
    crowded = spark.range(40_000).select(
        (F.col("id") % 50).alias("meter_id"),
        F.timestamp_seconds(F.lit(1_709_510_400) + F.col("id") * 2).alias("reading_timestamp"),
        F.rand(1).alias("reading_value"),
        F.lit("A").alias("reading_type"),
        F.timestamp_seconds(F.lit(1_709_700_000)).alias("arrival_timestamp"),
    )
    lone = spark.createDataFrame([(1, ts("2024-03-09 10:00"), 1.0, "A", ts("2024-03-09 12:00"))], READING_SCHEMA)
    table = store_state(spark, tables.new_workspace(spark, "test_compact"), crowded.unionByName(lone))
    before = rows_of(read_state(spark, table).agg(F.count("*"), F.sum(F.xxhash64("meter_id", "reading_timestamp") % 1000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        sizes = stored_bytes(spark.table(table))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sizes == {day: sum(map(os.path.getsize, files)) for day, files in _files(spark, table).items()}
    target = max(sizes.values()) // 3 + 1
    compact_table(spark, table, ["reading_timestamp", "meter_id"], target)
    assert {k: len(v) for k, v in _files(spark, table).items()} == {k: math.ceil(v / target) for k, v in sizes.items()}
    assert before == rows_of(read_state(spark, table).agg(F.count("*"), F.sum(F.xxhash64("meter_id", "reading_timestamp") % 1000)))


def test_day_steps_are_24_hours_in_any_time_zone(spark):
    step = spark.range(1).select(F.unix_micros(instant("2024-01-01") + day_interval(90)))
    found = []
    for zone in ("UTC", "America/Montreal"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(step.first()[0])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [1_711_843_200_000_000] * 2  # 2024-03-31 00:00 UTC


def test_rejected_and_keyable_rows_make_up_the_input(spark, small):
    bad = quarantine_bad_readings(spark, small).count()
    assert bad + spark.table("keyable_readings").count() == InputFolder(small).readings(spark).count()


def test_repeated_dimensions_repeat_readings_and_a_crowded_day_is_split(spark, tmp_path):
    # made-up state: meter 7 reports far more often than the others, has two multipliers and two overlapping intervals
    many = spark.range(200_000).select(
        F.when(F.col("id") < 190_000, 7).otherwise(F.col("id")).cast("long").alias("meter_id"),
        F.timestamp_seconds(F.lit(1_709_510_400) + F.col("id") % 80_000).alias("reading_timestamp"),
        F.rand(1).alias("reading_value"),
        F.lit("A").alias("reading_type"),
        F.timestamp_seconds(F.lit(1_709_700_000)).alias("arrival_timestamp"),
    )
    columns = {f"reading_type_{c}": F.col("reading_value") for c in "ABCD"}
    many = many.withColumns(columns | {"reading_date": F.lit(d("2024-03-04")), "reading_hour": F.lit(1)})
    many.write.parquet(str(tmp_path / "state"))
    factors = spark.createDataFrame([(7, 2, d("2024-03-04")), (7, 3, d("2024-03-04"))], MULTIPLIER_SCHEMA)
    day = (ts("2024-03-04 00:00"), ts("2024-03-05 00:00"))
    topology = "meter_id long, starting_timestamp timestamp, ending_timestamp timestamp, region string, update_timestamp timestamp"
    periods = spark.createDataFrame([(7, *day, "North", day[0]), (7, *day, "South", day[0])], topology)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        daily = rollup_daily(enrich(spark.read.parquet(str(tmp_path / "state")), factors, periods))
        found = daily.collect()
        assert "skew=true" in daily._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    total = many.where("meter_id = 7").agg(exact_sum("reading_value")).first()[0]
    busy = next(r for r in found if r.meter_id == 7)
    assert busy.reading_value_sum_day == pytest.approx(4 * total)
    assert busy.reading_value_multiplier_sum_day == pytest.approx(10 * total)
