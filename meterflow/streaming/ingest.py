"""Streaming upsert of the reading feeds into the stored current-state table.

State lives in the target table, not in the streaming state store, because no
key ever expires: a correction may arrive for a reading of any age, so no
watermark applies. Each micro-batch is merged per cell into the parts (dates and
ranges of meters) it touches (see ``meterflow.operators.upsert``). The merge is
idempotent, so a micro-batch replayed after a failure, or a full replay from a
new checkpoint, leaves the same state. Rows that cannot be keyed go to a
quarantine table partitioned by the file they came in. A file is always read as
a whole, so a replay writes its partition anew and no other file's rows change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.upsert import split_keyable
from meterflow.plans.common import merge_into_state, write_state
from meterflow.schemas import READING_COLUMNS, READING_SCHEMA
from meterflow.sources.tables import Part, create_table, table_exists
from meterflow.streaming.feeds import FeedSource, feeds_stream

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("feed", T.IntegerType())]
    + list(READING_SCHEMA.fields)
    + [T.StructField("reason", T.StringType()), T.StructField("source", T.StringType())]
)


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    state_table: str,
    quarantine_table: str,
) -> list[Part]:
    """Quarantine unkeyable rows and merge the rest into the state; returns touched parts."""
    good, bad = split_keyable(batch)
    rejected = bad.select("feed", *READING_COLUMNS, "reason", F.md5(F.col("source_file").cast("binary")).alias("source"))
    if not rejected.isEmpty():
        rejected.write.insertInto(quarantine_table, overwrite=True)
    return merge_into_state(spark, state_table, good.select(*READING_COLUMNS))


def ingest_feeds(
    spark: SparkSession,
    sources: Sequence[FeedSource],
    state_table: str,
    quarantine_table: str,
    checkpoint: str,
    after_batch: Callable[[SparkSession, list[Part]], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every available feed row into the state, then stop.

    One query over the union of the feeds, so one checkpoint covers all of
    them and the state has a single writer. ``after_batch`` receives the
    micro-batch's session and the parts it touched (for downstream refreshes).

    Micro-batches run in the stream's own session, so all their reads and
    writes go through it; the caller's session re-lists the targets when the
    stream stops.
    """
    create_table(spark, quarantine_table, QUARANTINE_SCHEMA, ["source"])

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        batch = batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = merge_batch(session, batch, state_table, quarantine_table)
            if after_batch is not None and touched:
                after_batch(session, touched)
        finally:
            batch.unpersist()

    query = (
        feeds_stream(spark, sources, max_files_per_trigger, with_file=True)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not table_exists(spark, state_table):  # nothing has arrived yet
        write_state(spark, state_table, spark.createDataFrame([], READING_SCHEMA))
    for table in (state_table, quarantine_table):
        spark.catalog.refreshTable(table)
