"""Stored tables: partition-scoped rewrites, dropped empty dates, staged replacement, layout."""

from __future__ import annotations

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from meterflow.operators.multipliers import ConflictingUpdates
from meterflow.plans.dimensions import merge_multiplier_updates_into, reset_multiplier_table
from meterflow.schemas import MULTIPLIER_SCHEMA
from meterflow.sources.tables import (
    create_table,
    new_workspace,
    partition_dates,
    remove_replaced_files,
    replace_partitions,
    replace_table,
)
from tests.helpers import d, rows_of


def _files(spark, table):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    root = location.replace("file:", "")
    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_replace_partitions_touches_only_its_dates_and_drops_empty_ones(spark):
    ws = new_workspace(spark, "test_partitions")
    table = ws.table("t")
    create_table(spark, table, MULTIPLIER_SCHEMA, ["reading_date"])
    rows = [(1, 1, d("2024-03-01")), (1, 2, d("2024-03-02")), (1, 3, d("2024-03-03"))]
    replace_partitions(spark.createDataFrame(rows, MULTIPLIER_SCHEMA), table)
    before = _files(spark, table)
    kept = {p: t for p, t in before.items() if "2024-03-01" in p}
    new = spark.createDataFrame([(1, 9, d("2024-03-02"))], MULTIPLIER_SCHEMA)
    replace_partitions(new, table, dates=[d("2024-03-02"), d("2024-03-03")])
    after = _files(spark, table)
    assert {p: after[p] for p in kept} == kept
    assert partition_dates(spark, table) == [d("2024-03-01"), d("2024-03-02")]
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == [(1, 1, d("2024-03-01")), (1, 9, d("2024-03-02"))]


def test_replace_table_from_itself(spark):
    ws = new_workspace(spark, "test_replace")
    table = ws.table("t")
    replace_table(spark.range(5).withColumnRenamed("id", "x"), table)
    replace_table(spark.table(table).where("x % 2 = 0").withColumn("x", F.col("x") * 10), table)
    assert sorted(r.x for r in spark.table(table).collect()) == [0, 20, 40]
    assert [t.name for t in spark.catalog.listTables(ws.database) if not t.isTemporary] == ["t"]


def test_conflicting_corrections_fail_before_any_write(spark):
    ws = new_workspace(spark, "test_conflict")
    table = ws.table("m")
    reset_multiplier_table(spark, table, spark.createDataFrame([(1, 1, d("2024-03-01"))], MULTIPLIER_SCHEMA))
    before = _files(spark, table)
    # Made-up corrections giving one key two values.
    updates = spark.createDataFrame([(1, 2, d("2024-03-01")), (1, None, d("2024-03-01"))], MULTIPLIER_SCHEMA)
    with pytest.raises(ConflictingUpdates):
        merge_multiplier_updates_into(spark, table, updates)
    assert _files(spark, table) == before


def test_repeated_corrections_count_once_and_unmatched_are_ignored(spark):
    ws = new_workspace(spark, "test_merge")
    table = ws.table("m")
    target = [(1, 1, d("2024-03-01")), (1, 1, d("2024-03-01")), (2, 3, d("2024-03-02"))]
    reset_multiplier_table(spark, table, spark.createDataFrame(target, MULTIPLIER_SCHEMA))
    before = _files(spark, table)
    updates = spark.createDataFrame(
        [(1, None, d("2024-03-01")), (1, None, d("2024-03-01")), (7, 2, d("2024-03-02"))], MULTIPLIER_SCHEMA
    )
    merge_multiplier_updates_into(spark, table, updates)
    got = sorted((tuple(r) for r in spark.table(table).collect()), key=repr)
    assert got == sorted([(1, None, d("2024-03-01"))] * 2 + [(2, 3, d("2024-03-02"))], key=repr)
    untouched = {p: t for p, t in before.items() if "2024-03-02" in p}
    after = _files(spark, table)
    assert {p: after[p] for p in untouched} == untouched


def test_only_replaced_files_past_their_time_are_removed(spark):
    ws = new_workspace(spark, "test_clean_up")
    tables = [ws.table("a"), ws.table("b")]
    first = spark.createDataFrame([(1, d("2024-03-04")), (2, d("2024-03-05")), (3, d("2024-03-06"))], "v int, reading_date date")
    second = first.where("v = 2").withColumn("v", F.lit(20))
    for table in tables:
        create_table(spark, table, first.schema, ["reading_date"])
        replace_partitions(first, table)
        replace_partitions(second, table, dates=[d("2024-03-05"), d("2024-03-06")])  # the last date becomes empty

    def files():
        found = pathlib.Path(ws.location.removeprefix("file:")).rglob("*.parquet")
        return sorted(str(f) for f in found)

    before = files()
    assert remove_replaced_files(spark, tables[0], keep_seconds=3600) == 0 and files() == before
    assert remove_replaced_files(spark, tables[0], keep_seconds=0) == 1
    left = files()
    assert len(left) == len(before) - 1 and sum("a__new" in f for f in left) == 2 and sum("b__new" in f for f in left) == 3
    assert remove_replaced_files(spark, tables[0], keep_seconds=0) == 0 and files() == left
    replace_partitions(first.where("v = 3"), tables[0], dates=[d("2024-03-06")])
    assert rows_of(spark.table(tables[0]).select("v")) == [(1,), (20,), (3,)]
    assert rows_of(spark.table(tables[1]).select("v")) == [(1,), (20,)]
