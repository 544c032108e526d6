"""Validity-interval dimension: snapshot diffs, checks, gaps, cuts and point-in-time counts.

Intervals are half-open ``[starting_timestamp, ending_timestamp)``. The key of
an interval is ``(meter_id, starting_timestamp, ending_timestamp)`` with NULL
equal to NULL; a snapshot holds each key once after exact repeats are removed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import instant, utc_date
from meterflow.operators.enrich import intervals_by_day, usable_intervals
from meterflow.schemas import INTERVAL_KEY, TOPOLOGY_COLUMNS, TOPOLOGY_DATED_COLUMNS

CHANGE_COLUMNS = ["change", *TOPOLOGY_COLUMNS]


def with_dates(topology: DataFrame) -> DataFrame:
    """Add ``starting_date`` and ``ending_date``: UTC dates of the bounds (NULL stays NULL)."""
    return topology.withColumns(
        {"starting_date": utc_date("starting_timestamp"), "ending_date": utc_date("ending_timestamp")}
    ).select(*TOPOLOGY_DATED_COLUMNS)


def _key_match(left: str, right: str) -> Column:
    return (
        (F.col(f"{left}.meter_id") == F.col(f"{right}.meter_id"))
        & (F.col(f"{left}.starting_timestamp") == F.col(f"{right}.starting_timestamp"))
        & F.col(f"{left}.ending_timestamp").eqNullSafe(F.col(f"{right}.ending_timestamp"))
    )


def _classify(joined: DataFrame, keep: list[str]) -> DataFrame:
    """Label full-outer-joined ``o``/``n`` rows with their change; drop unchanged keys."""
    o_missing = F.col("o.meter_id").isNull()
    n_missing = F.col("n.meter_id").isNull()
    changed = ~F.col("o.region").eqNullSafe(F.col("n.region")) | ~F.col(
        "o.update_timestamp"
    ).eqNullSafe(F.col("n.update_timestamp"))
    change = (
        F.when(o_missing, F.lit("insert"))
        .when(n_missing, F.lit("delete"))
        .when(changed, F.lit("update"))
    )

    def side(c: str) -> Column:
        return F.when(n_missing, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c)

    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*[side(c) for c in keep if c == "snapshot_id"], "change", *[side(c) for c in TOPOLOGY_COLUMNS])
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert, update and delete rows turning ``old`` into ``new`` (both one row per key).

    ``change`` is 'insert' for a key only in ``new``, 'delete' for a key only
    in ``old``, and 'update' when region or update_timestamp differ (NULL
    equal to NULL, text exactly). Inserts and updates carry the new values,
    deletes the old ones. A full outer join on the key; one shuffle per side.
    """
    o = old.select(*TOPOLOGY_COLUMNS).alias("o")
    n = new.select(*TOPOLOGY_COLUMNS).alias("n")
    return _classify(o.join(n, _key_match("o", "n"), "full"), [])


def apply_diff(old: DataFrame, diff: DataFrame) -> DataFrame:
    """Apply a diff to the snapshot it was taken from: the result equals the new snapshot."""
    touched = diff.where(F.col("change").isin("update", "delete")).select(*INTERVAL_KEY).alias("d")
    kept = old.select(*TOPOLOGY_COLUMNS).alias("o").join(touched, _key_match("o", "d"), "left_anti")
    added = diff.where(F.col("change").isin("insert", "update")).select(*TOPOLOGY_COLUMNS)
    return kept.select(*TOPOLOGY_COLUMNS).unionByName(added)


DIFF_SCHEMA = (
    "snapshot_id int, change string, meter_id bigint, starting_timestamp timestamp, "
    "ending_timestamp timestamp, region string, update_timestamp timestamp"
)


def consecutive_diffs(snapshots: DataFrame, ids: list[int]) -> DataFrame:
    """Diff of each snapshot against the one before it, with ``snapshot_id`` of the newer.

    All pairs are compared in one join: each row of the previous snapshot is
    relabelled with the next id (a broadcast of a few id pairs) and joined
    with that snapshot on (snapshot_id, key).
    """
    spark = snapshots.sparkSession
    if len(ids) < 2:
        return spark.createDataFrame([], DIFF_SCHEMA)
    nexts = spark.createDataFrame(list(zip(ids[:-1], ids[1:])), "snapshot_id int, next_id int")
    rows = snapshots.select("snapshot_id", *TOPOLOGY_COLUMNS).distinct()
    prev = (
        rows.join(F.broadcast(nexts), "snapshot_id")
        .drop("snapshot_id")
        .withColumnRenamed("next_id", "snapshot_id")
    )
    cur = rows.where(F.col("snapshot_id").isin(ids[1:]))
    o, n = prev.alias("o"), cur.alias("n")
    cond = (F.col("o.snapshot_id") == F.col("n.snapshot_id")) & _key_match("o", "n")
    return _classify(o.join(n, cond, "full"), ["snapshot_id"])


def subtract_rows(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct rows of ``previous`` equal to no row of ``latest`` (EXCEPT DISTINCT)."""
    return previous.select(*TOPOLOGY_COLUMNS).subtract(latest.select(*TOPOLOGY_COLUMNS))


def invalid_rows(snapshots: DataFrame) -> DataFrame:
    """Rows with an unusable interval or no region, with the first failing reason."""
    start, end = F.col("starting_timestamp"), F.col("ending_timestamp")
    reason = (
        F.when(end.isNull(), F.lit("open_ended"))
        .when(start > end, F.lit("inverted"))
        .when(start == end, F.lit("empty"))
        .when(F.col("region").isNull(), F.lit("missing_region"))
    )
    return (
        snapshots.distinct()
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("snapshot_id", "meter_id", "starting_timestamp", "ending_timestamp", "reason")
    )


def overlapping_pairs(topology: DataFrame) -> DataFrame:
    """Pairs of one meter's usable intervals that share time, each pair once.

    An equi-join on the meter with the overlap test as residual condition:
    only a meter's own intervals are compared and only overlapping pairs come
    out.
    """
    iv = usable_intervals(topology.select(*TOPOLOGY_COLUMNS).distinct()).select(
        "meter_id", F.col("starting_timestamp").alias("s"), F.col("ending_timestamp").alias("e")
    ).distinct()
    a, b = iv.alias("a"), iv.alias("b")
    before = (F.col("a.s") < F.col("b.s")) | (
        (F.col("a.s") == F.col("b.s")) & (F.col("a.e") < F.col("b.e"))
    )
    cond = (
        (F.col("a.meter_id") == F.col("b.meter_id"))
        & (F.col("a.s") < F.col("b.e"))
        & (F.col("b.s") < F.col("a.e"))
        & before
    )
    return a.join(b, cond).select(
        F.col("a.meter_id").alias("meter_id"),
        F.col("a.s").alias("first_start"),
        F.col("a.e").alias("first_end"),
        F.col("b.s").alias("second_start"),
        F.col("b.e").alias("second_end"),
        F.greatest("a.s", "b.s").alias("overlap_start"),
        F.least("a.e", "b.e").alias("overlap_end"),
    )


def coverage_gaps(topology: DataFrame, window_start: datetime | str, window_end: datetime | str) -> DataFrame:
    """Maximal stretches of ``[window_start, window_end)`` no usable interval covers, per meter.

    Per meter, intervals are clipped to the window and ordered by start; a gap
    opens wherever a start lies after the furthest end seen so far. Meters with
    no usable interval in the window get the whole window.
    """
    w0, w1 = instant(window_start), instant(window_end)
    rows = topology.select(*TOPOLOGY_COLUMNS)
    meters = rows.select("meter_id").distinct()
    iv = (
        usable_intervals(rows)
        .where((F.col("starting_timestamp") < w1) & (F.col("ending_timestamp") > w0))
        .select(
            "meter_id",
            F.greatest("starting_timestamp", w0).alias("s"),
            F.least("ending_timestamp", w1).alias("e"),
        )
    )
    by_start = Window.partitionBy("meter_id").orderBy("s", "e")
    reach = F.max("e").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    inner = (
        iv.withColumn("gap_start", F.coalesce(reach, w0))
        .where(F.col("s") > F.col("gap_start"))
        .select("meter_id", "gap_start", F.col("s").alias("gap_end"))
    )
    tail = (
        iv.groupBy("meter_id")
        .agg(F.max("e").alias("gap_start"))
        .where(F.col("gap_start") < w1)
        .select("meter_id", "gap_start", w1.alias("gap_end"))
    )
    uncovered = meters.join(iv.select("meter_id").distinct(), "meter_id", "left_anti").select(
        "meter_id", w0.alias("gap_start"), w1.alias("gap_end")
    )
    return inner.unionByName(tail).unionByName(uncovered)


def held_stretches(intervals: Iterable[dict]) -> Iterator[tuple[dict, int, int]]:
    """Which of the ``intervals``, given by ascending ``start``, holds when: (interval, from, to).

    The greatest ``(updated, start, end)`` of those that cover an instant holds. Only intervals that
    may still hold are kept in memory.
    """

    def pieces() -> Iterator[tuple[int, dict, int, int]]:
        waiting: list[tuple] = []
        at = 0
        for number, new in enumerate(chain(intervals, [None])):
            while waiting and (new is None or at < new["start"]):
                *_, holder, top = waiting[0]
                if top["end"] <= at:
                    heapq.heappop(waiting)
                    continue
                until = top["end"] if new is None else min(top["end"], new["start"])
                yield holder, top, at, until
                at = until
            if new is not None:
                at = new["start"]
                updated = float("inf") if new["updated"] is None else -new["updated"]
                heapq.heappush(waiting, (updated, -new["start"], -new["end"], number, new))

    for _, own in groupby(pieces(), key=lambda piece: piece[0]):
        _, interval, start, end = next(own)
        for *_, end in own:
            pass
        yield interval, start, end


def disjoint_intervals(topology: DataFrame) -> DataFrame:
    """Cut a meter's overlapping intervals so that one holds at every instant that any of them covers.

    Where several cover an instant, the one updated last holds (then the one that starts, then that ends last). An
    interval that another interrupts gives several rows, one that never holds gives none, and
    rows of different intervals are never joined. Intervals that can hold no instant are left out.

    Only intervals in a chain of overlaps are compared, each chain by itself; all others pass as they are.
    """
    micros = {"start": "starting_timestamp", "end": "ending_timestamp", "updated": "update_timestamp"}
    rows = usable_intervals(topology.select(*TOPOLOGY_COLUMNS).distinct()).select(
        "meter_id", "region", *(F.unix_micros(c).alias(name) for name, c in micros.items())
    )
    by_start = Window.partitionBy("meter_id").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") < reach, 0).otherwise(1)
    chains = rows.withColumn("opens", opens).withColumn("chain", F.sum("opens").over(by_start))
    follows = F.coalesce(F.lead("opens").over(by_start), F.lit(1)) == 0
    marked = chains.withColumn("overlaps", (F.col("opens") == 0) | follows)
    columns = ["meter_id", "region", *micros]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intervals = (row for batch in batches for row in batch.to_pylist())
        found = []
        for _, own in groupby(intervals, key=lambda row: (row["meter_id"], row["chain"])):
            for interval, start, end in held_stretches(own):
                found.append({**{c: interval[c] for c in columns}, "start": start, "end": end})
                if len(found) == 10_000:
                    yield pa.RecordBatch.from_pylist(found, schema=arrow)
                    found = []
        yield pa.RecordBatch.from_pylist(found, schema=arrow)

    arrow = pa.schema([(c, pa.string() if c == "region" else pa.int64()) for c in columns])
    overlapping = marked.where("overlaps").select(*columns, "chain")
    resolved = (
        overlapping.repartition("meter_id", "chain")
        .sortWithinPartitions("meter_id", "chain", "start", "end")
        .mapInArrow(cut, rows.select(*columns).schema)
    )
    every = marked.where(~F.col("overlaps")).select(*columns).unionByName(resolved)
    return every.withColumns({c: F.timestamp_micros(name) for name, c in micros.items()}).select(*TOPOLOGY_COLUMNS)


def latest_cut_requests(cuts: DataFrame) -> DataFrame:
    """Per (meter, cut instant), the request with the latest ``requested_at`` (ties: highest id)."""
    latest = F.max(F.struct("requested_at", "cut_id", "region")).alias("req")
    return cuts.groupBy("meter_id", "cut_timestamp").agg(latest).select(
        "meter_id", "cut_timestamp", F.col("req.region").alias("cut_region")
    )


def split_intervals(topology: DataFrame, cuts: DataFrame, stamped_at: datetime | str) -> DataFrame:
    """Cut intervals at requested instants; later pieces take the request's region.

    A cut applies to each usable interval of its meter strictly containing
    it. An interval with cuts ``c1 < ... < ck`` becomes ``[start, c1)``,
    ``[c1, c2)``, ..., ``[ck, end)``; the first piece keeps its region, the
    piece from ``ci`` takes that request's region, and every piece is stamped
    ``stamped_at``. Uncut intervals are returned unchanged.
    """
    at = instant(stamped_at)
    rows = topology.select(*TOPOLOGY_COLUMNS).distinct()
    requests = latest_cut_requests(cuts).alias("c")
    iv = usable_intervals(rows).alias("i")
    cond = (
        (F.col("i.meter_id") == F.col("c.meter_id"))
        & (F.col("i.starting_timestamp") < F.col("c.cut_timestamp"))
        & (F.col("c.cut_timestamp") < F.col("i.ending_timestamp"))
    )
    applied = iv.join(requests, cond).select("i.*", "c.cut_timestamp", "c.cut_region")
    per_interval = Window.partitionBy(*INTERVAL_KEY).orderBy("cut_timestamp")
    ordered = applied.withColumns(
        {
            "next_cut": F.lead("cut_timestamp").over(per_interval),
            "cut_rank": F.row_number().over(per_interval),
        }
    )

    def piece(s: Column, e: Column, r: Column) -> Column:
        return F.struct(s.alias("s"), e.alias("e"), r.alias("r"))

    later = piece(
        F.col("cut_timestamp"),
        F.coalesce(F.col("next_cut"), F.col("ending_timestamp")),
        F.col("cut_region"),
    )
    first = piece(F.col("starting_timestamp"), F.col("cut_timestamp"), F.col("region"))
    pieces = F.when(F.col("cut_rank") == 1, F.array(first, later)).otherwise(F.array(later))
    cut = ordered.select("meter_id", F.explode(pieces).alias("p")).select(
        "meter_id",
        F.col("p.s").alias("starting_timestamp"),
        F.col("p.e").alias("ending_timestamp"),
        F.col("p.r").alias("region"),
        at.alias("update_timestamp"),
    )
    cut_keys = applied.select(*INTERVAL_KEY).distinct().alias("k")
    uncut = rows.alias("o").join(cut_keys, _key_match("o", "k"), "left_anti")
    return uncut.select(*TOPOLOGY_COLUMNS).unionByName(cut)


def meters_per_region_at(topology: DataFrame, at: datetime | str) -> DataFrame:
    """Per region (exact text), the meters and intervals holding the instant ``at``."""
    t = instant(at)
    holding = topology.select(*TOPOLOGY_COLUMNS).distinct().where(
        (F.col("starting_timestamp") <= t) & (t < F.col("ending_timestamp"))
    )
    return holding.groupBy("region").agg(
        F.count_distinct("meter_id").alias("meters"), F.count(F.lit(1)).alias("intervals")
    )


def unplaced_readings(state: DataFrame, topology: DataFrame, days: Sequence[date]) -> DataFrame:
    """Per meter and date of ``days``, state rows that fall in no interval of their meter.

    The join's keys differ from the groups', so a meter's crowded day can be split before it is counted.
    """
    s = state.select("meter_id", "reading_timestamp", "reading_date").alias("s")
    t = intervals_by_day(topology, days).select(
        "meter_id", "bin_date", "starting_timestamp", "ending_timestamp"
    ).alias("t")
    cond = (
        (F.col("s.meter_id") == F.col("t.meter_id"))
        & (F.unix_date("s.reading_date") == F.unix_date("t.bin_date"))
        & (F.col("t.starting_timestamp") <= F.col("s.reading_timestamp"))
        & (F.col("s.reading_timestamp") < F.col("t.ending_timestamp"))
    )
    return (
        s.join(t, cond, "left_anti")
        .groupBy("meter_id", "reading_date")
        .agg(F.count(F.lit(1)).alias("unplaced_rows"))
    )
