"""Z-order clustering lets a filter on one meter or one instant skip files."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterflow.plans.common import store_state
from meterflow.plans.enrich_jobs import zorder_rewrite
from meterflow.plans.pipeline import refresh_all, store_enriched
from meterflow.sources.inputs import InputFolder, latest_snapshot
from meterflow.sources.layout import clustered_files, files_for_bytes, stored_bytes
from meterflow.sources.tables import create_table, new_workspace, replace_partitions

TARGET = 24 * 1024


def _ranges(spark, table, column, rows="true"):
    out = []
    for (path,) in spark.table(table).where(rows).select("_metadata.file_path").distinct().collect():
        meta = pq.ParquetFile(path.removeprefix("file:").replace("///", "/")).metadata
        idx = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(idx).statistics for i in range(meta.num_row_groups)]
        stats = [s for s in stats if s is not None and s.has_min_max]
        if stats:
            out.append((min(s.min for s in stats), max(s.max for s in stats)))
    return out


def _touched(ranges, value):
    return sum(1 for lo, hi in ranges if lo <= value <= hi)


def test_zorder_beats_single_column_sorts(spark, small):
    inputs = InputFolder(small)
    ws = new_workspace(spark, "test_layout")
    state = store_state(spark, ws, inputs.readings(spark))
    mult, topo = inputs.multipliers(spark), latest_snapshot(inputs.topology_snapshots(spark))
    zorder = ws.table("zorder")
    store_enriched(spark, zorder, state, mult, topo)
    zorder_rewrite(spark, zorder, TARGET)
    files = files_for_bytes(stored_bytes(spark.table(zorder)), TARGET)
    assert sum(files.values()) >= 4

    def single(name, column):
        table = ws.table(name)
        rows = spark.table(zorder)
        create_table(spark, table, rows.schema, ["reading_date"])
        replace_partitions(clustered_files(rows, "reading_date", [column], files), table)
        return table

    by_time = single("by_time", "reading_timestamp")
    by_meter = single("by_meter", "meter_id")
    sample = spark.table(zorder).where(F.col("meter_id").isNotNull()).select("meter_id", "reading_timestamp")
    picks = sample.orderBy(F.xxhash64("meter_id", "reading_timestamp")).limit(20).collect()

    z_meter = _ranges(spark, zorder, "meter_id")
    t_meter = _ranges(spark, by_time, "meter_id")
    assert sum(_touched(z_meter, p.meter_id) for p in picks) < sum(_touched(t_meter, p.meter_id) for p in picks)

    z_time = _ranges(spark, zorder, "reading_timestamp")
    m_time = _ranges(spark, by_meter, "reading_timestamp")
    instants = [p.reading_timestamp for p in picks]
    norm = [t.replace(tzinfo=None) for t in instants]
    z = sum(_touched([(lo.replace(tzinfo=None), hi.replace(tzinfo=None)) for lo, hi in z_time], t) for t in norm)
    m = sum(_touched([(lo.replace(tzinfo=None), hi.replace(tzinfo=None)) for lo, hi in m_time], t) for t in norm)
    assert z < m


def test_a_full_refresh_lets_a_meter_filter_skip_files(spark, small):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        table = refresh_all(spark, new_workspace(spark, "test_refresh"), InputFolder(small)).enriched
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = spark.table(table).where("reading_date = '2024-03-05'")
    files = _ranges(spark, table, "meter_id", "reading_date = '2024-03-05'")
    meters = [r[0] for r in rows.select("meter_id").distinct().collect()]
    assert len(files) >= 4
    assert sum(_touched(files, m) for m in meters) < 0.8 * len(files) * len(meters)
