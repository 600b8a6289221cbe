"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone and shift timestamps
near a daylight-saving transition. These functions use interval arithmetic to avoid that.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgauge.functions.columns import ColumnOrName, as_column

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Allowed lateness: the maximum delay between a record's event time and its arrival.
MAX_DELAY_SECONDS = 48 * HOUR_SECONDS


def checked_date(text: str) -> str:
    """Return ``text`` if it is a complete, valid ``yyyy-MM-dd`` date; raise ``ValueError`` otherwise."""
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"the date must be written yyyy-MM-dd, not {text!r}")
    return datetime.date.fromisoformat(text).isoformat()


def shift_date(date: str, days: int) -> str:
    """Add ``days`` to a date, clamping the result to the years 1 to 9999."""
    ordinal = datetime.date.fromisoformat(date).toordinal() + days
    return datetime.date.fromordinal(
        min(max(ordinal, 1), datetime.date.max.toordinal())
    ).isoformat()


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal; a date without a time defaults to midnight."""
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(ts) + F.lit(seconds).cast("interval second")


def epoch_seconds(ts: ColumnOrName) -> Column:
    return seconds_between(timestamp_literal("1970-01-01"), ts)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return add_seconds(timestamp_literal("1970-01-01"), as_column(seconds))


def time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``, counted from the Unix epoch."""
    return F.floor(epoch_seconds(ts) / bucket_seconds)


def hour_start(ts: ColumnOrName) -> Column:
    return from_epoch_seconds(time_bucket(ts, HOUR_SECONDS) * HOUR_SECONDS)


def is_weekend(ts: ColumnOrName) -> Column:
    return F.weekday(as_column(ts).cast("date")) >= 5


def is_late(max_delay: int = MAX_DELAY_SECONDS) -> Column:
    """Return whether ``arrived_at`` is more than ``max_delay`` seconds after ``ts``."""
    return F.col("arrived_at") > add_seconds("ts", max_delay)


def is_future_dated() -> Column:
    """Return whether ``ts`` is after ``arrived_at``, which only clock skew can cause."""
    return F.col("ts") > F.col("arrived_at")


def arrival_error(max_delay: int = MAX_DELAY_SECONDS) -> Column:
    """Return ``late`` or ``future_dated`` for a record that is not on time, otherwise null."""
    return F.when(is_future_dated(), "future_dated").when(is_late(max_delay), "late")
