"""Readers for the input tables, always with their declared schemas.

An input folder holds one Parquet file or directory per table, named
``<table>.parquet``: the reading feeds ``meter_readings_<n>``, the daily
multipliers, their corrections, the topology snapshots and interval cuts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import (
    INTERVAL_CUT_SCHEMA,
    MESSAGE_SCHEMA,
    MULTIPLIER_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
    TOPOLOGY_COLUMNS,
    TOPOLOGY_SNAPSHOT_SCHEMA,
)

FEED_TABLE = "meter_readings_{feed}"
DEFAULT_FEEDS = (1, 2, 3)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """One append-only reading feed, read with the declared five-column schema."""
    return spark.read.schema(READING_SCHEMA).parquet(path)


def tag_and_union(feeds: Mapping[int, DataFrame]) -> DataFrame:
    """Union several feeds by name, adding ``feed`` (int) first."""
    tagged = [
        df.select(F.lit(feed).cast("int").alias("feed"), *READING_COLUMNS)
        for feed, df in sorted(feeds.items())
    ]
    return reduce(DataFrame.unionByName, tagged)


@dataclass(frozen=True)
class InputFolder:
    """The input tables of one folder, by table name."""

    folder: str
    feeds: tuple[int, ...] = DEFAULT_FEEDS

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def feed_table(self, feed: int) -> str:
        return FEED_TABLE.format(feed=feed)

    def feed(self, spark: SparkSession, feed: int) -> DataFrame:
        return read_feed(spark, self.path(self.feed_table(feed)))

    def readings(self, spark: SparkSession, feeds: Iterable[int] | None = None) -> DataFrame:
        """All rows of the chosen feeds with a ``feed`` column."""
        chosen = tuple(feeds) if feeds is not None else self.feeds
        return tag_and_union({n: self.feed(spark, n) for n in chosen})

    def messages(self, spark: SparkSession) -> DataFrame:
        """Readings relayed by the gateway that numbers its messages."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path("reading_messages"))

    def multipliers(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MULTIPLIER_SCHEMA).parquet(self.path("meter_multipliers"))

    def multiplier_updates(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MULTIPLIER_SCHEMA).parquet(self.path("multiplier_updates"))

    def topology_snapshots(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPOLOGY_SNAPSHOT_SCHEMA).parquet(
            self.path("meter_topology_snapshots")
        )

    def interval_cuts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(INTERVAL_CUT_SCHEMA).parquet(self.path("interval_cuts"))

    def table_names(self) -> list[str]:
        return [self.feed_table(n) for n in self.feeds] + [
            "meter_multipliers",
            "multiplier_updates",
            "meter_topology_snapshots",
            "interval_cuts",
        ]


def snapshot_ids(snapshots: DataFrame) -> list[int]:
    """The snapshot ids present, ascending (a handful of values)."""
    rows = snapshots.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()
    return sorted(r[0] for r in rows.collect())


def snapshot_rows(snapshots: DataFrame, snapshot_id: int, distinct: bool = True) -> DataFrame:
    """The five topology columns of one snapshot; exact repeats once if ``distinct``.

    The id filter reaches the Parquet scan, so only that snapshot is read.
    """
    rows = snapshots.where(F.col("snapshot_id") == F.lit(snapshot_id)).select(*TOPOLOGY_COLUMNS)
    return rows.distinct() if distinct else rows


def latest_snapshot(snapshots: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of the highest snapshot id."""
    ids = snapshot_ids(snapshots)
    if not ids:
        return snapshots.select(*TOPOLOGY_COLUMNS).limit(0)
    return snapshot_rows(snapshots, ids[-1], distinct)
