"""Follow a landing table of numbered messages and keep the current state up to date.

The gateway sends some messages again, perhaps with other content. A message counts once, by the row that arrived
first. The stream's state store remembers that row for each number, so neither the landing table nor
earlier loads are read again. It keeps every number, since a message may be repeated at any time; where there are
many, choose Spark's RocksDB state store, which isn't limited by executor memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.common import merge_into_state, write_state
from meterflow.schemas import READING_COLUMNS, READING_SCHEMA
from meterflow.sources.tables import table_exists


def first_messages(messages: DataFrame) -> DataFrame:
    """The reading of each message number in the row that arrived first; also on a stream."""
    rest = [c for c in READING_COLUMNS if c != "arrival_timestamp"]
    first = F.min(F.struct("arrival_timestamp", *rest)).alias("first")
    return messages.groupBy("message_id").agg(first).select(*(F.col(f"first.{c}").alias(c) for c in READING_COLUMNS))


def ingest_messages(spark: SparkSession, landing_table: str, state_table: str, checkpoint: str) -> None:
    """Merge what was appended to ``landing_table`` since the last call into the stored state, then stop.

    A message sent again gives the same reading again, and merging a reading twice changes nothing. The same holds
    for a micro-batch that is repeated after a stop.
    """

    def on_batch(readings: DataFrame, batch_id: int) -> None:
        kept = readings.persist(StorageLevel.MEMORY_AND_DISK)  # the state store is updated once, not by every action
        try:
            merge_into_state(kept.sparkSession, state_table, kept)
        finally:
            kept.unpersist()

    query = (
        first_messages(spark.readStream.table(landing_table))
        .writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not table_exists(spark, state_table):  # nothing has arrived yet
        write_state(spark, state_table, spark.createDataFrame([], READING_SCHEMA))
    spark.catalog.refreshTable(state_table)
