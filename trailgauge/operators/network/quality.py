"""Data quality checks and cross-feed reconciliation for the signalling feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    DAY_SECONDS,
    checked_date,
    is_late,
    seconds_between,
)
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.operators.network.dwell import (
    DWELL_KEY,
    MAX_SILENCE_SECONDS,
    mark_active,
    with_gaps,
)
from trailgauge.operators.relational import lookup, totals_for_labels
from trailgauge.operators.sequences import overlapping_buckets
from trailgauge.session import at_least_tasks
from trailgauge.sources.signals import (
    validate_signals,
    split_signal_lines,
    with_signal_time,
)
from trailgauge.storage.scratch import materialize

# Reject counters for a dwell run. Subscribers are never skipped entirely; USERSKIP is kept for tools that expect it.
REJECT_REASONS = ("LINESKIP", "OUTOFTIMESKIP", "TIMESKIP", "USERSKIP")
# Duplicate detection holds each task's distinct lines in memory, at about 300 bytes per line.
LINES_PER_TASK = 500_000


def validate_lines(
    lines: DataFrame, date: str, slots: TimeSlots = DEFAULT_SLOTS
) -> DataFrame:
    """Parse POS and NET lines for one run date and add a reject ``reason``, which is null for valid lines.

    The first failure is reported, in this order: too few fields, wrong date, invalid time, time after the last slot.
    """
    is_on_date = F.col("time_text").startswith(checked_date(date))
    parsed = split_signal_lines(lines).withColumns(
        {
            "reason": F.when(F.col("time_text").isNull(), "LINESKIP").when(
                ~is_on_date, "OUTOFTIMESKIP"
            ),
            # Set to null for other dates to avoid parsing their timestamps.
            "time_text": F.when(is_on_date, F.col("time_text")),
        }
    )
    time_reject_reason = F.when(F.col("ts").isNull(), "TIMESKIP").when(
        slots.label("ts").isNull(), "OUTOFTIMESKIP"
    )
    return with_signal_time(parsed).withColumn(
        "reason", F.coalesce("reason", time_reject_reason)
    )


def dwell_and_rejects(
    validated_lines: DataFrame, slots: TimeSlots = DEFAULT_SLOTS
) -> DataFrame:
    """Compute dwell time per ``DWELL_KEY`` and one reject count per ``reason`` in one scan and two shuffles.

    Each row aggregates ``n`` lines; ``seconds`` is null if they contribute no dwell time. Accumulators would avoid the
    extra rows for rejected lines, but they double-count when tasks are recomputed after an executor is lost.
    """
    masked_cols = {
        name: F.when(F.col("reason").isNull(), F.col(name))
        for name in ("ts", "imsi", "cgi")
    }
    grouped = validated_lines.withColumns(masked_cols).groupBy("ts", "imsi", "reason")
    positions = grouped.agg(F.max("cgi").alias("cgi"), F.count("*").alias("n"))
    slotted_positions = positions.withColumns(
        {"day": F.col("ts").cast("date"), "slot": slots.label("ts")}
    )
    active_seconds = F.sum(F.when(F.col("active"), F.col("gap_seconds"))).alias(
        "seconds"
    )
    return (
        mark_active(with_gaps(slotted_positions, slots))
        .groupBy(*DWELL_KEY, "reason")
        .agg(active_seconds, F.sum("n").alias("n"))
    )


def reject_counts(validated_lines: DataFrame) -> DataFrame:
    """Return the number of rejected lines, ``n``, for each of ``REJECT_REASONS``."""
    rejected = validated_lines.filter(F.col("reason").isNotNull()).withColumn(
        "n", F.lit(1)
    )
    return totals_for_labels(rejected, "reason", REJECT_REASONS, ["n"])


def signal_conflicts(signals: DataFrame) -> DataFrame:
    """Deduplicate to one position per subscriber and second, counting its ``records`` and distinct ``cells``."""
    return (
        signals.groupBy("ts", "imsi", "cgi")
        .agg(F.count("*").alias("records"))
        .groupBy("ts", "imsi")
        .agg(
            F.max("cgi").alias("cgi"),
            F.sum("records").alias("records"),
            F.count("*").alias("cells"),
        )
        .select("imsi", "ts", "cgi", "records", "cells")
    )


def feed_quality(lines: DataFrame) -> DataFrame:
    """Count short, bad-timestamp, valid, late and duplicate lines per file, with the time range of the valid ones.

    Duplicates are detected on the full line text, which is nearly always unique. The lines are therefore counted first
    to choose the number of tasks, and the audit is evaluated eagerly with that parallelism.
    """
    fault = F.col("fault")
    conditions = {
        "total_lines": F.lit(True),
        "short_lines": fault == "short_line",
        "bad_times": fault == "bad_time",
        "valid_lines": fault.isNull(),
        "late_lines": is_late(),
    }
    per_distinct_line = (
        validate_signals(lines)
        .groupBy("file_name", F.coalesce("line", F.lit("")))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.min("ts").alias("ts"),
        )
    )
    per_file = per_distinct_line.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in conditions],
        (F.sum("total_lines") - F.count("*")).alias("repeated_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    with at_least_tasks(lines.sparkSession, lines.count() // LINES_PER_TASK + 1):
        return materialize(per_file)


def register_audit(signals: DataFrame, sites: DataFrame) -> DataFrame:
    """Report cells that are ``unregistered``, ``unused`` or ``incomplete`` in the registry, with their traffic."""
    usage = signals.groupBy("cgi").agg(
        F.count("*").alias("signals"), F.count_distinct("imsi").alias("subscribers")
    )
    null_count = sum(F.col(name).isNull().cast("int") for name in sites.columns)
    problem = (
        F.when(F.col("unknown_values").isNull(), "unregistered")
        .when(F.col("signals").isNull(), "unused")
        .when(F.col("unknown_values") > 0, "incomplete")
    )
    joined = usage.join(
        sites.select("cgi", null_count.alias("unknown_values")), "cgi", "full"
    )
    return (
        joined.select("cgi", problem.alias("problem"), "signals", "subscribers")
        .dropna(subset="problem")
        .fillna(0)
    )


def net_last_position(
    signals: DataFrame, max_age: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Match each internet access to the subscriber's latest position update within the previous ``max_age`` seconds.

    This as-of join runs in daily buckets on one row per subscriber and second, and is then joined back to the accesses.
    """
    # Pack both flags into one bitmask so that both consumers of reports read the same columns and reuse one shuffle.
    feed_mask = F.bit_or(F.when(F.col("feed") == "POS", 1).otherwise(2)).alias("feeds")
    is_update = F.col("feeds") != 2
    is_access = F.col("feeds") != 1
    reports = signals.groupBy("imsi", "ts", "cgi").agg(feed_mask)
    per_second = reports.groupBy("ts", "imsi").agg(
        F.max(F.when(is_update, F.col("cgi"))).alias("pos_cgi"),
        F.bool_or(is_access).alias("has_access"),
    )
    position_cols = {
        "pos_ts": F.when(F.col("pos_cgi").isNotNull(), F.col("ts")),
        "pos_cgi": F.col("pos_cgi"),
    }
    running_window = (
        Window.partitionBy("bucket", "imsi")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        overlapping_buckets(per_second, DAY_SECONDS, before=max_age)
        .withColumns(
            {
                name: F.last(value, ignorenulls=True).over(running_window)
                for name, value in position_cols.items()
            }
        )
        .filter(
            F.col("is_own")
            & F.col("has_access")
            & (seconds_between("pos_ts", "ts") <= max_age)
        )
        .select("imsi", "ts", *position_cols)
    )
    accesses = reports.filter(is_access).drop("feeds")
    return lookup(accesses, matches, ["ts", "imsi"], "left").withColumn(
        "same_cell", F.col("pos_cgi") == F.col("cgi")
    )


def visit_agreement(derived_visits: DataFrame, reported_visits: DataFrame) -> DataFrame:
    """Reconcile visits derived from signals with the visit feed, returning the agreement rate per slot start ``ts``.

    A derived visit is ``comparable`` if the feed has a visit with the same subscriber and start time, and
    ``confirmed`` if one of those also has the same location.
    """
    visit_keys = ["ts", "imsi", "loc"]
    all_visits = derived_visits.select(
        *visit_keys, F.lit(True).alias("is_derived")
    ).union(reported_visits.select(*visit_keys, F.lit(False)))
    per_visit = all_visits.groupBy(*visit_keys).agg(
        F.bool_or("is_derived").alias("is_derived"),
        F.bool_or(~F.col("is_derived")).alias("is_reported"),
    )
    per_subscriber = per_visit.groupBy("ts", "imsi").agg(
        F.bool_or("is_derived").alias("is_derived"),
        F.bool_or("is_reported").alias("is_comparable"),
        F.bool_or(F.col("is_derived") & F.col("is_reported")).alias("is_confirmed"),
    )
    count_cols = [
        F.count_if(f"is_{name}").alias(name)
        for name in ("derived", "comparable", "confirmed")
    ]
    per_slot = per_subscriber.filter("is_derived").groupBy("ts").agg(*count_cols)
    return per_slot.withColumn("agreement", F.try_divide("confirmed", "comparable"))
