"""Keyed upsert: one row per meter and instant, each column its latest non-NULL value.

Changes are ordered within a key by ``(arrival_timestamp, reading_type,
reading_value)``, NULL lowest and text by code point. A NULL never erases a
value, and a stale change (lower order) only fills a column that no
higher-ordered change has filled.

To make any delivery order, batch split or replay give the same state, the
order is kept **per cell**, not per row: every state cell stores the order key
of the change that supplied it (the hidden ``_cell_*`` struct columns), and
merging is ``max`` per cell. ``max`` is associative, commutative and
idempotent, so merging a batch into the stored state equals recomputing the
state from all changes. A single per-row sequence would let an old value
inherit a newer row's sequence and then beat a real update.

Only narrow rows are shuffled: raw changes as they are, and stored state rows as the
few changes they consist of.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.readings import time_keys
from meterflow.schemas import KNOWN_CHANNELS, READING_COLUMNS, READING_KEY, STATE_COLUMNS

ORDER_FIELDS = ("arrival_timestamp", "reading_type", "reading_value")
VALUE_CELL = "_cell_value"
TYPE_CELL = "_cell_type"
CHANNEL_CELLS = {c: f"_cell_{c}" for c in KNOWN_CHANNELS}
CELL_COLUMNS = [VALUE_CELL, TYPE_CELL, *CHANNEL_CELLS.values()]
STORED_STATE_COLUMNS = STATE_COLUMNS + CELL_COLUMNS

CELL_TYPE = T.StructType(
    [
        T.StructField("arrival_timestamp", T.TimestampType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("reading_value", T.DoubleType()),
    ]
)


def keyable(readings: DataFrame) -> Column:
    """Rows that can be keyed: meter and instant both present."""
    return F.col("meter_id").isNotNull() & F.col("reading_timestamp").isNotNull()


def quarantine_reason() -> Column:
    """Why a row cannot be keyed; NULL when it can."""
    return (
        F.when(F.col("meter_id").isNull(), F.lit("missing_meter_id"))
        .when(F.col("reading_timestamp").isNull(), F.lit("missing_reading_timestamp"))
    )


def split_keyable(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the upsert can use, rows set aside with a ``reason``)."""
    good = readings.where(keyable(readings))
    bad = readings.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    return good, bad


def _cells(change: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Whether a change applies to a cell, for every cell."""
    value, rtype = change("reading_value"), change("reading_type")
    return {
        VALUE_CELL: value.isNotNull(),
        TYPE_CELL: rtype.isNotNull(),
        **{cell: value.isNotNull() & (rtype == F.lit(code)) for code, cell in CHANNEL_CELLS.items()},
    }


def state_from(merged: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """State rows from their keys, cells and latest arrival."""
    public = merged.select(
        *keys,
        F.col(f"{VALUE_CELL}.reading_value").alias("reading_value"),
        F.col(f"{TYPE_CELL}.reading_type").alias("reading_type"),
        "arrival_timestamp",
        *[
            F.col(f"{cell}.reading_value").alias(f"reading_type_{code}")
            for code, cell in CHANNEL_CELLS.items()
        ],
        *CELL_COLUMNS,
        *[c.alias(name) for name, c in time_keys().items() if name not in keys],
    )
    return public.select(*STORED_STATE_COLUMNS, *(k for k in keys if k not in STORED_STATE_COLUMNS))


def upsert_latest(changes: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Batch upsert of raw changes (or of ``changes_of`` stored state) into state rows (public columns plus cells).

    Rows with a NULL meter or instant are left out; see ``split_keyable``. Cells are made within
    the aggregation, so that it sorts the narrow raw rows. ``keys`` may name further columns that follow from
    the meter and the instant; rows partitioned on them aren't shuffled again, and the result keeps the columns.
    """
    rows = changes.where(keyable(changes))
    if "others" in changes.columns:
        every = F.concat(F.array(F.struct(*ORDER_FIELDS)), F.coalesce("others", F.array().cast(T.ArrayType(CELL_TYPE))))
        rows = rows.select(*keys, F.inline(every))
    order = F.struct(*ORDER_FIELDS)
    merged = rows.groupBy(*keys).agg(
        *[F.max(F.when(applies, order)).alias(name) for name, applies in _cells().items()],
        F.max("arrival_timestamp").alias("arrival_timestamp"),
    )
    return state_from(merged, keys)


def changes_of(state: DataFrame) -> DataFrame:
    """Stored state rows as the changes they consist of, one narrow row for each.

    The last change stands in the columns of a raw reading, the rest in ``others``. An arrival that
    supplied no cell counts as a change without type and value. Merging these changes gives the same row again.
    """
    nothing = F.lit(None).cast(CELL_TYPE)
    arrival = F.struct("arrival_timestamp", F.lit(None), F.lit(None)).cast(CELL_TYPE)
    last = F.array_max(F.array(*CELL_COLUMNS, arrival))
    others = F.array_except(F.array(*CELL_COLUMNS), F.array(last, nothing))
    packed = state.select(*READING_KEY, last.alias("last"), F.when(F.size(others) > 0, others).alias("others"))
    return packed.select(*READING_KEY, "last.*", "others")


def merge_changes(state: DataFrame, *changes: DataFrame) -> DataFrame:
    """Merge raw change batches into existing state rows (both may be partial)."""
    return upsert_latest(all_changes(state, *changes))


def all_changes(state: DataFrame, *changes: DataFrame) -> DataFrame:
    """The changes that stored state rows consist of and further raw ones, for ``upsert_latest``."""
    raw = [c.select(*READING_COLUMNS) for c in changes]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [changes_of(state), *raw])


def public_state(state: DataFrame) -> DataFrame:
    """The eleven public state columns."""
    return state.select(*STATE_COLUMNS)
