"""Smart-meter reading pipeline on Spark.

Merges late, duplicated and corrected meter readings from several append-only
feeds into one current-state table, keeps the voltage-multiplier and topology
dimensions in step with corrections and snapshots, enriches each reading with
the multiplier and region in force at that moment, and maintains hourly, daily
and regional totals in date-partitioned, clustered Parquet tables.

Subpackages:

- ``functions``: column expressions (UTC time keys, channel split, exact sums).
- ``sources``: readers for the input tables and the stored-table layer.
- ``operators``: DataFrame -> DataFrame building blocks (upsert, joins, rollups,
  snapshot diffs, grids, profiles).
- ``plans``: the batch jobs, each a function of ``(spark, folder)``.
- ``streaming``: the incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
