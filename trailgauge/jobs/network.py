"""Batch jobs for network signalling records."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.clock import checked_date
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.operators.network import dwell, quality
from trailgauge.operators.network.subscribers import main_places
from trailgauge.sources.signals import (
    SIGNAL_SCHEMA,
    validate_signals,
    parse_signals,
    read_signal_lines,
    split_signal_lines,
    filter_valid_signals,
)
from trailgauge.storage import files, reports
from trailgauge.storage.scratch import materialize
from trailgauge.storage.tables import load_delivery, partition_names, with_outcome

logger = logging.getLogger(__name__)


class DwellRun(NamedTuple):
    rows: DataFrame
    rejected: dict[str, int]


class VisitExport(NamedTuple):
    rows: DataFrame
    quarantined: int


def _to_dwell_rows(aggregates: DataFrame) -> DataFrame:
    return dwell.convert_to_minutes(
        aggregates.filter("seconds > 0").select(*dwell.DWELL_KEY, "seconds")
    )


def run_dwell_time(
    spark: SparkSession, input_dir: str, output: str, date: str, slots: TimeSlots
) -> DwellRun:
    """Compute one date's dwell time from POS and NET files, write it to a new directory and count rejected lines."""
    checked_date(date)
    files.require_absent(spark, output)
    lines = read_signal_lines(spark, input_dir)
    aggregates = materialize(
        quality.dwell_and_rejects(quality.validate_lines(lines, date, slots), slots)
    )
    dwell_df = _to_dwell_rows(aggregates)
    reports.write_dwell(dwell_df, output)
    reason_counts = aggregates.select("reason", "n").dropna().collect()
    rejected = dict.fromkeys(quality.REJECT_REASONS, 0) | dict(reason_counts)
    logger.info("lines skipped for %s: %s", date, rejected)
    return DwellRun(dwell_df, rejected)


def backfill_dwell_time(
    lines: DataFrame, output: str, slots: TimeSlots = DEFAULT_SLOTS
) -> DataFrame:
    """Write and return the dwell time for every date in ``lines``, partitioned by day.

    Any day with a validly timestamped signal is overwritten, even if it has no dwell time. Other days are preserved.
    """
    signals = filter_valid_signals(split_signal_lines(lines)).withColumn(
        "reason", F.lit(None).cast("string")
    )
    aggregates = materialize(quality.dwell_and_rejects(signals, slots))
    dwell_df = _to_dwell_rows(aggregates)
    reports.write_dwell_by_day(dwell_df, output, partition_names(aggregates, "day"))
    return dwell_df


def export_visits(
    lines: DataFrame, sites: DataFrame, output: str, slots: TimeSlots = DEFAULT_SLOTS
) -> VisitExport:
    """Write each subscriber's primary location per slot to a new directory of visit files.

    Returns all rows and the number quarantined because they cannot be represented in the visit file format.
    """
    positions = dwell.dedupe_signals(parse_signals(lines, slots))
    visits = materialize(main_places(dwell.dwell_seconds(positions, slots), sites))
    quarantined = reports.write_visits(visits, output)
    logger.info("visits quarantined: %s", quarantined)
    return VisitExport(visits, quarantined)


def load_signals(
    lines: DataFrame, table: str, delivery_id: int = 1, slots: TimeSlots = DEFAULT_SLOTS
) -> None:
    """Load POS and NET lines into a day-partitioned signal table, quarantining short lines and invalid timestamps.

    Reloading a delivery overwrites only its own rows. Read the table with ``storage.tables.read_loaded``
    and ``read_quarantine``. Each file is sorted by subscriber, which greatly improves compression.
    """
    load_delivery(
        with_outcome(validate_signals(lines, slots), SIGNAL_SCHEMA),
        table,
        delivery_id,
        order=("imsi", "ts"),
    )
