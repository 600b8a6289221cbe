"""Metrics for late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import HOUR_SECONDS, is_future_dated, is_late


def arrival_delays(
    records: DataFrame,
    thresholds_hours: tuple[int, ...] = (1, 6, 12, 24, 48, 96, 168, 336),
) -> DataFrame:
    """Count the records a stream would accept and reject, per ``feed`` and lateness threshold.

    The input has ``feed``, ``ts`` and ``arrived_at``. A higher threshold drops fewer records but finalizes days later.
    """
    late_counts = [
        F.struct(
            F.lit(hours).alias("limit_hours"),
            F.count_if(is_late(hours * HOUR_SECONDS)).alias("late"),
        )
        for hours in thresholds_hours
    ]
    feed_counts = records.groupBy("feed").agg(
        F.count("*").alias("records"),
        F.count_if(is_future_dated()).alias("future_dated"),
        F.array(*late_counts).alias("limits"),
    )
    on_time = F.col("records") - F.col("future_dated") - F.col("late")
    return feed_counts.select("*", F.inline("limits")).select(
        "feed",
        "limit_hours",
        on_time.alias("on_time"),
        "late",
        "future_dated",
        (on_time / F.col("records")).alias("share"),
    )
