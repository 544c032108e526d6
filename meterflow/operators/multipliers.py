"""Daily multiplier dimension: corrections, audits and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schemas import MULTIPLIER_COLUMNS, MULTIPLIER_KEY


class ConflictingUpdates(ValueError):
    """A correction key carries two different new values."""


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Corrections with exact repeats removed."""
    return updates.select(*MULTIPLIER_COLUMNS).distinct()


def conflicting_keys(updates: DataFrame) -> DataFrame:
    """Keys given more than one distinct value; NULL counts as a value."""
    return (
        distinct_updates(updates)
        .groupBy(*MULTIPLIER_KEY)
        .agg(F.count(F.lit(1)).alias("values"))
        .where(F.col("values") > 1)
    )


def check_updates(updates: DataFrame, shown: int = 20) -> None:
    """Raise ``ConflictingUpdates`` naming up to ``shown`` conflicting keys."""
    bad = conflicting_keys(updates).limit(shown).collect()
    if bad:
        keys = ", ".join(f"({r.meter_id}, {r.reading_date})" for r in bad)
        raise ConflictingUpdates(f"multiplier corrections disagree for keys: {keys}")


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Every target row, with the corrected multiplier where its key was corrected.

    A matched NULL does overwrite. Repeated target rows are all updated;
    unmatched corrections add nothing. Corrections must be conflict-free.
    """
    u = distinct_updates(updates).select(
        *MULTIPLIER_KEY, F.col("voltage_multiplier").alias("new_multiplier"), F.lit(True).alias("hit")
    )
    joined = target.select(*MULTIPLIER_COLUMNS).join(u, MULTIPLIER_KEY, "left")
    value = F.when(F.col("hit"), F.col("new_multiplier")).otherwise(F.col("voltage_multiplier"))
    return joined.select("meter_id", value.alias("voltage_multiplier"), "reading_date")


def matched_dates(target: DataFrame, updates: DataFrame) -> list:
    """Dates holding at least one target row whose key is corrected (a short list).

    Only the partitions of the corrections' own dates are read.
    """
    keys = distinct_updates(updates).select(*MULTIPLIER_KEY).distinct()
    days = [r[0] for r in keys.select("reading_date").distinct().collect()]
    rows = (
        target.where(F.col("reading_date").isin([F.lit(d) for d in days]))
        .select(*MULTIPLIER_KEY)
        .join(keys, MULTIPLIER_KEY, "left_semi")
        .select("reading_date")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


def changed_dates(target: DataFrame, updates: DataFrame) -> list:
    """Dates holding a target row whose value a correction actually changes."""
    u = distinct_updates(updates).withColumnRenamed("voltage_multiplier", "new_multiplier")
    rows = (
        target.select(*MULTIPLIER_COLUMNS)
        .join(u, MULTIPLIER_KEY)
        .where(~F.col("voltage_multiplier").eqNullSafe(F.col("new_multiplier")))
        .select("reading_date")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


def update_audit(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Per distinct correction: target rows matched and rows whose value it changes.

    The target is pre-aggregated per (key, value) before the join, so repeated
    rows cost one joined row each.
    """
    u = distinct_updates(updates).alias("u")
    t = (
        target.groupBy(*MULTIPLIER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .alias("t")
    )
    cond = (F.col("u.meter_id") == F.col("t.meter_id")) & (
        F.col("u.reading_date") == F.col("t.reading_date")
    )
    joined = u.join(t, cond, "left")
    differs = ~F.col("t.voltage_multiplier").eqNullSafe(F.col("u.voltage_multiplier"))
    return joined.groupBy(
        F.col("u.meter_id").alias("meter_id"),
        F.col("u.reading_date").alias("reading_date"),
        F.col("u.voltage_multiplier").alias("voltage_multiplier"),
    ).agg(
        F.coalesce(F.sum("t.n"), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("t.n").isNotNull() & differs, F.col("t.n"))), F.lit(0))
        .cast("long")
        .alias("changed_rows"),
    )


def duplicate_keys(multipliers: DataFrame) -> DataFrame:
    """Meter-days with two or more rows, their distinct non-NULL values and any NULL."""
    return (
        multipliers.groupBy(*MULTIPLIER_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("voltage_multiplier").alias("distinct_values"),
            F.max(F.col("voltage_multiplier").isNull()).alias("has_null"),
        )
        .where(F.col("rows") >= 2)
    )


def missing_days(state: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Meter-days with state rows but no multiplier row (a NULL multiplier counts as present)."""
    days = state.groupBy(*MULTIPLIER_KEY).agg(F.count(F.lit(1)).alias("readings"))
    return days.join(multipliers.select(*MULTIPLIER_KEY), MULTIPLIER_KEY, "left_anti")
