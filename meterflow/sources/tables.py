"""Stored tables: managed Parquet tables in a catalog namespace.

Every stored table lives in a namespace (a database) whose location is a
folder on shared storage, so the tables survive the loss of any executor and
Spark, not this library, owns their files. Partitioned tables are created with
dynamic partition overwrite, so rewriting some dates never touches the others.

The shared root is the cluster's ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set here only in local mode)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="meterflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass(frozen=True)
class Workspace:
    """A namespace of stored tables plus a folder for stream checkpoints and sinks."""

    spark: SparkSession
    database: str
    location: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.location}/_streams/{name}"


def prefer_micros_timestamps(spark: SparkSession) -> None:
    """Write Parquet timestamps as INT64 microseconds instead of the legacy INT96.

    INT96 columns carry no min/max statistics, so filters on an instant could
    never skip a file or row group of a stored table.
    """
    key = "spark.sql.parquet.outputTimestampType"
    if spark.conf.get(key, "INT96").upper() == "INT96":
        spark.conf.set(key, "TIMESTAMP_MICROS")


def open_workspace(spark: SparkSession, database: str, location: str | None = None) -> Workspace:
    """Create (if absent) and return a namespace stored under ``location``."""
    prefer_micros_timestamps(spark)
    location = location or f"{shared_root(spark)}/meterflow/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{location}'")
    return Workspace(spark, database, location)


def new_workspace(spark: SparkSession, purpose: str) -> Workspace:
    """A fresh namespace for one run of a job."""
    return open_workspace(spark, f"meterflow_{purpose}_{uuid.uuid4().hex[:12]}")


def drop_workspace(ws: Workspace) -> None:
    """Remove a namespace from ``new_workspace`` with all its tables, once nothing reads them any more."""
    ws.spark.sql(f"DROP DATABASE {quote(ws.database)} CASCADE")


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a Parquet table if absent (dropping it first when ``replace``).

    Partitioned tables overwrite dynamically: a write replaces exactly the
    partitions its rows fall in.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    opts = " OPTIONS ('partitionOverwriteMode' = 'dynamic')" if partition_by else ""
    known = f" TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})" if properties else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({ddl(schema)}) USING parquet{opts}{parts}{known}")


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A property given at the table's creation; None without it."""
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()}.get(key)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _in_table_order(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    return df.select(*spark.table(table).columns)


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows by column name."""
    spark = df.sparkSession
    _in_table_order(df, spark, table).write.insertInto(table)


#: A UTC date and the number of a range of meters: one partition of a table that has both levels.
Part = tuple[date, int]
PART_COLUMNS = ["reading_date", "meter_range"]


def partitions(spark: SparkSession, table: str) -> dict[str, dict[str, str]]:
    """Every partition by its name (``column=value/...``), with its values, from catalog metadata."""
    names = [r[0] for r in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect()]
    return {name: dict(level.split("=", 1) for level in name.split("/")) for name in names}


def partition_dates(spark: SparkSession, table: str, column: str = "reading_date") -> list[date]:
    """The dates of a table partitioned by date (and perhaps further), from catalog metadata."""
    found = {values[column] for values in partitions(spark, table).values() if column in values}
    return sorted(date.fromisoformat(v) for v in found if v != _NULL_PARTITION)


def part_filter(parts: Iterable[Part]) -> "F.Column":
    """A predicate on both partition columns that Spark uses to prune partitions."""
    ranges: dict[date, list[int]] = {}
    for d, n in sorted(set(parts)):
        ranges.setdefault(d, []).append(n)
    dates: dict[tuple[int, ...], list[date]] = {}
    for d, found in ranges.items():
        dates.setdefault(tuple(found), []).append(d)
    terms = [date_filter("reading_date", days) & F.col("meter_range").isin(list(found)) for found, days in dates.items()]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def date_filter(column: str, dates: Iterable[date]) -> "F.Column":
    """A predicate on a partition column that Spark uses to prune partitions."""
    return F.col(column).isin([F.lit(d) for d in dates])


def replace_partitions(
    df: DataFrame,
    table: str,
    dates: Iterable[date] | None = None,
    column: str = "reading_date",
    parts: Iterable[Part] | None = None,
    compression: str = "snappy",
) -> list[date]:
    """Make the table's partitions in scope equal to ``df``'s rows.

    The scope is ``dates``, or ``parts`` of a table that has a second level, or every
    partition (a full refresh). Only partitions in scope are rewritten; one that
    ``df`` has no rows for is dropped, so no stale partition survives. Returns the dates written.

    The rows go to a new folder first; then each partition is pointed to its part of
    it. A job stopped at any moment leaves every partition with either its old or its
    new rows, and running readers keep the files they opened: replaced files stay
    until ``remove_replaced_files`` is called.
    """
    spark = df.sparkSession
    if parts is not None:
        names = {f"reading_date={d.isoformat()}/meter_range={n}" for d, n in parts}
        df = df.where(part_filter(parts))
    elif dates is not None:
        days = {d.isoformat() for d in dates}
        df = df.where(date_filter(column, sorted(set(dates))))
    staging = f"{table}__new_{uuid.uuid4().hex[:12]}"
    folder = _version_folder(spark, staging)
    levels = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    schema = ddl(spark.table(table).schema)
    spark.sql(
        f"CREATE TABLE {quote(staging)} ({schema}) USING parquet OPTIONS ('compression' = '{compression}') "
        f"PARTITIONED BY ({', '.join(map(quote, levels))}) LOCATION '{folder}'"
    )
    try:
        _in_table_order(df, spark, table).write.insertInto(staging)
        dates_written = partition_dates(spark, staging, column)
        written = partitions(spark, staging)
        if any(_NULL_PARTITION in values.values() for values in written.values()):
            raise ValueError(f"rows without {' or '.join(levels)} can't be stored in {table}")
    finally:
        spark.sql(f"DROP TABLE {quote(staging)}")  # an external table: its files stay
    stored = partitions(spark, table)

    def spec(values: dict[str, str]) -> str:
        return f"PARTITION ({', '.join(f"{quote(c)} = '{v}'" for c, v in values.items())})"

    home = _version_folder(spark, table)
    for name in written.keys() & stored.keys():
        spark.sql(f"ALTER TABLE {quote(table)} {spec(written[name])} SET LOCATION '{folder}/{name}'")
        _moved(home, name, f"{folder}/{name}")
    if added := [f"{spec(written[name])} LOCATION '{folder}/{name}'" for name in sorted(written.keys() - stored.keys())]:
        spark.sql(f"ALTER TABLE {quote(table)} ADD {' '.join(added)}")
        for name in written.keys() - stored.keys():
            _moved(home, name, f"{folder}/{name}")
    for name in stored.keys() - written.keys():
        if name in names if parts is not None else dates is None or stored[name][column] in days:
            spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS {spec(stored[name])}")
            _in_use.pop((home, name), None)  # Spark deletes the files of a dropped partition
    spark.catalog.refreshTable(table)
    return dates_written


#: Folders that this process wrote partitions to: those in use, by table and partition, and, for each table,
#: those replaced since, with the time.
_in_use: dict[tuple[str, str], str] = {}
_replaced: dict[str, list[tuple[str, float]]] = {}


def _moved(home: str, partition: str, folder: str) -> None:
    """Note that a partition of the table at ``home`` now lies in ``folder``."""
    if before := _in_use.pop((home, partition), None):
        _replaced.setdefault(home, []).append((before, time.time()))
    _in_use[home, partition] = folder


def remove_replaced_files(spark: SparkSession, table: str, keep_seconds: float = 7 * 86_400) -> int:
    """Delete partition folders of ``table`` that were replaced at least ``keep_seconds`` ago; returns how many.

    Give readers that opened the old files time to finish. Only folders that this process wrote itself are
    deleted, so a long-running ingest frees what its own rewrites leave behind, and nothing else is touched.
    """
    home = _version_folder(spark, table)
    due = time.time() - keep_seconds
    removed = [(folder, at) for folder, at in _replaced.get(home, []) if at <= due]
    for folder, at in removed:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        _replaced[home].remove((folder, at))
    return len(removed)


def _version_folder(spark: SparkSession, name: str) -> str:
    """Where a new version of a table's files goes: beside the tables of its namespace."""
    database, _, own = name.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    return f"{home}/_versions/{own}"


def replace_table(df: DataFrame, table: str) -> None:
    """Replace an unpartitioned table as a whole, also when ``df`` is computed from it.

    The new content is written to a folder of its own first; then one statement points
    the table to it. A job stopped at any moment leaves the old or the new content.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        df.write.format("parquet").mode("error").saveAsTable(table)
        return
    folder = _version_folder(spark, f"{table}__new_{uuid.uuid4().hex[:12]}")
    _in_table_order(df, spark, table).write.parquet(folder)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
