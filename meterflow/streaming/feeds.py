"""Reading feeds as streams, always with the declared schema (no inference)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import READING_COLUMNS, READING_SCHEMA
from meterflow.sources.inputs import InputFolder


#: Bytes of files that one micro-batch takes of each feed. A batch rewrites all parts of the stored tables that it
#: touches, so a backlog of many small files is worked off in few, large steps.
BYTES_PER_BATCH = 8 << 30


@dataclass(frozen=True)
class FeedSource:
    """A folder (or a glob) new Parquet files of one feed land in; ``pattern`` filters file names."""

    feed: int
    path: str
    pattern: str | None = None


def folder_sources(inputs: InputFolder) -> list[FeedSource]:
    """The feeds of an input folder, each a single file or a folder of files.

    A stream takes a single file only as a match of a glob, so the last letter stands in brackets.
    """
    return [FeedSource(n, f"{inputs.path(inputs.feed_table(n))[:-1]}[t]") for n in inputs.feeds]


def feed_stream(
    spark: SparkSession, source: FeedSource, max_files_per_trigger: int | None = None, with_file: bool = False
) -> DataFrame:
    """New rows of one feed, tagged with its number and, if wanted, the ``source_file`` they came in.

    A micro-batch takes ``BYTES_PER_BATCH``, or ``max_files_per_trigger`` files if given.
    """
    reader = spark.readStream.schema(READING_SCHEMA)
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    file = [F.col("_metadata.file_path").alias("source_file")] if with_file else []
    return reader.parquet(source.path).select(
        F.lit(source.feed).cast("int").alias("feed"), *READING_COLUMNS, *file
    )


def feeds_stream(
    spark: SparkSession,
    sources: Sequence[FeedSource],
    max_files_per_trigger: int | None = None,
    with_file: bool = False,
) -> DataFrame:
    """All feeds as one stream, so one query (and one checkpoint) serves them all."""
    return reduce(
        DataFrame.unionByName, [feed_stream(spark, s, max_files_per_trigger, with_file) for s in sources]
    )


def scan_feeds(
    spark: SparkSession,
    sources: Sequence[FeedSource],
    sink_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Copy every new feed row once into a Parquet sink and stop when caught up.

    The file sink commits each micro-batch through its own log together with
    the source offsets in ``checkpoint``, so a restart reads only rows not yet
    read, and rows appended later are picked up by the next run.
    """
    query = (
        feeds_stream(spark, sources, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
