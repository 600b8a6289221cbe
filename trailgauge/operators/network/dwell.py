"""Dwell time: how long each subscriber stayed in each radio cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import MINUTE_SECONDS, checked_date, seconds_between
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.sources.signals import assign_time_slots

# A phone that sends no signal for longer than this is treated as switched off.
MAX_SILENCE_SECONDS = 60 * MINUTE_SECONDS

DWELL_KEY = ("imsi", "day", "cgi", "slot")


def signals_on_date(records: DataFrame, date: str) -> DataFrame:
    """Keep records whose ``time_text`` starts with ``date``, as a cheap filter before timestamps are parsed."""
    return records.filter(F.col("time_text").startswith(checked_date(date)))


def dedupe_signals(signals: DataFrame) -> DataFrame:
    """Deduplicate to one position per subscriber and second, keeping the maximum ``cgi`` regardless of input order.

    This also limits skew from placeholder IMSIs, as each is reduced to at most 86,400 rows per day.
    """
    # Group by ts first because this is a sort-based aggregation and IMSIs share a common prefix.
    return (
        signals.groupBy("ts", "imsi")
        .agg(F.max("cgi").alias("cgi"))
        .select("imsi", "ts", "cgi")
    )


def with_day_and_slot(
    positions: DataFrame, slots: TimeSlots = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``day`` and ``slot``, and drop the positions after the last slot."""
    return assign_time_slots(
        positions.withColumn("day", F.col("ts").cast("date")), slots
    )


def dwell_intervals(
    positions: DataFrame, slots: TimeSlots = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``day``, ``slot`` and ``gap_seconds``, the time until the subscriber's next position or the slot's end.

    If several batches contain a position for the same second, all but the one with the maximum ``cgi`` get a gap of 0.
    """
    return with_gaps(with_day_and_slot(positions, slots), slots)


def with_gaps(slotted_positions: DataFrame, slots: TimeSlots) -> DataFrame:
    """Add ``gap_seconds`` (see :func:`dwell_intervals`) to rows that already have ``day`` and ``slot``."""
    next_ts = F.lead("ts").over(
        Window.partitionBy("day", "slot", "imsi").orderBy("ts", "cgi")
    )
    return slotted_positions.withColumn(
        "gap_seconds", seconds_between("ts", F.coalesce(next_ts, slots.end("ts")))
    )


def mark_active(
    intervals: DataFrame, max_silence: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Add an ``active`` flag that is true if the phone is considered switched on for the whole interval."""
    return intervals.withColumn("active", F.col("gap_seconds").between(1, max_silence))


def active_intervals(
    intervals: DataFrame, max_silence: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Keep the intervals in which the phone was on. Gaps longer than ``max_silence`` are dropped, not truncated."""
    return mark_active(intervals, max_silence).filter("active").drop("active")


def dwell_seconds(
    positions: DataFrame,
    slots: TimeSlots = DEFAULT_SLOTS,
    max_silence: int = MAX_SILENCE_SECONDS,
) -> DataFrame:
    """Sum whole ``seconds`` per ``DWELL_KEY``. The sum reuses the window's partitioning, so they share one shuffle."""
    intervals = active_intervals(dwell_intervals(positions, slots), max_silence)
    return intervals.groupBy(*DWELL_KEY).agg(F.sum("gap_seconds").alias("seconds"))


def convert_to_minutes(dwell: DataFrame) -> DataFrame:
    """Replace ``seconds`` with ``stay_minutes``. Dividing last keeps sums and comparisons exact."""
    return dwell.withColumn("stay_minutes", F.col("seconds") / MINUTE_SECONDS).drop(
        "seconds"
    )


def dwell_time(
    signals: DataFrame,
    slots: TimeSlots = DEFAULT_SLOTS,
    max_silence: int = MAX_SILENCE_SECONDS,
) -> DataFrame:
    """Compute ``stay_minutes`` per subscriber, day, cell and slot, for all days in ``signals``."""
    return convert_to_minutes(
        dwell_seconds(dedupe_signals(signals), slots, max_silence)
    )


def dwell_changes(old_dwell: DataFrame, new_dwell: DataFrame) -> DataFrame:
    """Diff two dwell tables, labelling each row ``inserted``, ``deleted``, ``updated`` or ``unchanged``."""
    before = old_dwell.withColumnRenamed("seconds", "old")
    after = new_dwell.withColumnRenamed("seconds", "new")
    joined = before.join(after, list(DWELL_KEY), "full")
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    minute_cols = [
        (F.col(side) / MINUTE_SECONDS).alias(f"{side}_minutes")
        for side in ("old", "new")
    ]
    return joined.select(*DWELL_KEY, *minute_cols, change_type.alias("change"))
