"""Slot bitmaps: which expected slots hold a value, as the bits of whole numbers.

A slot is filled if any reading with a value was sent for it, so bitmaps come
straight from raw feeds: ``bit_or`` merges repeated and corrected readings in any
order, before the shuffle and after it. Missing slots are the bits that stay zero;
no grid of meters and slots is built to find them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import MICROS_PER_SECOND, instant, utc_date, utc_datetime

#: Slots in one whole number: a day of 15-minute slots takes three.
WORD = 32


def slot_number(origin: datetime | str, step_minutes: int = 15, ts: str = "reading_timestamp") -> Column:
    """Steps from ``origin`` to the instant; NULL if it lies between two steps."""
    step = step_minutes * 60 * MICROS_PER_SECOND
    since = F.unix_micros(ts) - F.unix_micros(instant(origin))
    return F.when(F.pmod(since, F.lit(step)) == 0, F.floor(since / F.lit(step)).cast("long"))


def _bit(slot: Column) -> Column:
    """The slot's bit within its word; 0 for NULL."""
    places = F.array(*(F.lit(1 << i).cast("long") for i in range(WORD)))
    return F.coalesce(F.get(places, F.pmod(slot, F.lit(WORD)).cast("int")), F.lit(0).cast("long"))


def missing_slots(readings: DataFrame, start: datetime | str, end: datetime | str, step_minutes: int = 15) -> DataFrame:
    """Slots from ``start`` to ``end``, both included, without a value, for every meter with a reading between them.

    ``readings`` are raw rows or a state. Rows without a meter or an instant don't count; a reading without a
    value fills no slot, but shows that its meter is there.
    """
    step = step_minutes * 60 * MICROS_PER_SECOND
    slots = int((utc_datetime(end) - utc_datetime(start)).total_seconds() * MICROS_PER_SECOND) // step + 1
    within = readings.where(
        F.col("meter_id").isNotNull() & F.col("reading_timestamp").between(instant(start), instant(end))
    )
    slot = F.when(F.col("reading_value").isNotNull(), slot_number(start, step_minutes))
    words = within.select("meter_id", F.floor(slot / F.lit(WORD)).cast("int").alias("word"), _bit(slot).alias("bit"))
    filled = words.groupBy("meter_id", "word").agg(F.bit_or("bit").alias("bits"))
    # one row for each meter, with as many words as the range has
    by_meter = filled.groupBy("meter_id").agg(
        F.map_from_entries(F.filter(F.collect_list(F.struct("word", "bits")), lambda w: w["word"].isNotNull())).alias("words")
    )
    every = F.sequence(F.lit(0), F.lit((slots - 1) // WORD))
    each = by_meter.select("meter_id", "words", F.explode(every).alias("word"))
    bits = F.coalesce(F.try_element_at("words", F.col("word")), F.lit(0).cast("long"))
    place = F.explode(F.sequence(F.lit(0), F.lit(WORD - 1))).alias("place")
    empty = each.select("meter_id", "word", bits.alias("bits"), place).where(F.getbit("bits", "place") == 0)
    number = F.col("word") * F.lit(WORD) + F.col("place")
    found = empty.where(number < slots)
    return found.select(
        "meter_id", F.timestamp_micros(F.unix_micros(instant(start)) + number.cast("long") * F.lit(step)).alias("reading_timestamp")
    )


def day_timeline(readings: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Per meter and UTC day with a row: the first and last instant with a value and the longest run of missing slots.

    ``readings`` are raw rows or a state. Instants off the step grid count as readings but fill no slot. Runs end at midnight.
    """
    per_day = 24 * 60 // step_minutes
    numbers = range(-(-per_day // WORD))
    valued = F.col("reading_value").isNotNull()
    slot = F.pmod(F.when(valued, slot_number("1970-01-01", step_minutes)), F.lit(per_day))
    word = F.floor(slot / F.lit(WORD))
    days = (
        readings.where(F.col("meter_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .select(
            "meter_id",
            utc_date("reading_timestamp").alias("reading_date"),
            F.when(valued, F.col("reading_timestamp")).alias("at"),
            *(F.when(word == n, _bit(slot)).otherwise(F.lit(0).cast("long")).alias(f"word_{n}") for n in numbers),
        )
        .groupBy("meter_id", "reading_date")
        .agg(
            F.min("at").alias("first_reading"),
            F.max("at").alias("last_reading"),
            *(F.bit_or(f"word_{n}").alias(f"word_{n}") for n in numbers),
        )
    )
    digits = F.concat(*(F.reverse(F.lpad(F.bin(f"word_{n}"), WORD, "0")) for n in numbers))  # 0: missing
    runs = F.split(F.substring(digits, 1, per_day), "1")
    longest = F.array_max(F.transform(runs, lambda r: F.char_length(r))).cast("int")
    return days.select("meter_id", "reading_date", "first_reading", "last_reading", longest.alias("longest_missing_run"))
