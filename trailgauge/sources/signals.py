"""Mobile network signalling records.

``imsi`` identifies a subscriber, ``imei`` a handset and ``cgi`` a radio cell. Fields are tab-separated, and the file
name prefix determines the record layout.
"""

from __future__ import annotations

from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.clock import DATE_PATTERN
from trailgauge.functions.columns import with_columns_evaluated_once
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.sources.lines import read_text_lines
from trailgauge.storage import files

# Field layouts for position updates (POS) and internet access records (NET).
LAYOUTS = {
    "POS": ("imsi", "imei", "update_type", "cgi", "time_text"),
    "NET": ("imsi", "imei", "cgi", "time_text", "second_cgi", "url"),
}
FEEDS = tuple(LAYOUTS)
RECORD_COLUMNS = ("feed", "imsi", "imei", "cgi", "time_text", "url")

# Collectors drop leading zeros and append fractional seconds or time zone names; both are tolerated.
TIME_PATTERN = rf"\A{DATE_PATTERN} (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?!\d)"

SIGNAL_SCHEMA = "feed string, imsi string, imei string, cgi string, url string, ts timestamp_ntz, day date, slot string"


def read_signal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the POS and NET files in ``folder``. Raise ``ValueError`` for any other non-empty file."""
    lines = read_text_lines(spark, folder)
    for path in map(unquote, lines.inputFiles()):
        if not path.rpartition("/")[2].startswith(FEEDS) and files.get_file_size(
            spark, path
        ):
            raise ValueError(
                f"{path} has no known layout: file names must start with {' or '.join(FEEDS)}"
            )
    return lines


def split_signal_lines(lines: DataFrame) -> DataFrame:
    """Add ``RECORD_COLUMNS`` to every line of a POS or NET file. A line that is too short has a null ``time_text``."""
    line = F.col("line")
    trimmed = F.when(line.endswith("\t"), F.rtrim(line, F.lit("\t"))).otherwise(line)
    known_feeds_df = lines.withColumn("feed", F.substring("file_name", 1, 3)).filter(
        F.col("feed").isin(*FEEDS)
    )
    split_df = with_columns_evaluated_once(
        known_feeds_df, fields=F.split(trimmed, "\t")
    )
    return split_df.withColumns(
        {name: _get_field(name) for name in RECORD_COLUMNS[1:]}
    ).drop("fields")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse POS and NET lines, dropping those without a time field. The timestamp is not validated yet."""
    return split_signal_lines(lines).filter(F.col("time_text").isNotNull())


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read both feeds from a folder into a single DataFrame with ``RECORD_COLUMNS``."""
    return parse_records(read_signal_lines(spark, folder)).select(*RECORD_COLUMNS)


def with_signal_time(records: DataFrame) -> DataFrame:
    """Add ``ts`` and ``day`` in the network's local time; both are null if ``time_text`` is not a valid timestamp."""
    ts = F.regexp_extract("time_text", TIME_PATTERN, 0).try_cast("timestamp_ntz")
    return with_columns_evaluated_once(records, ts=ts).withColumn(
        "day", F.col("ts").cast("date")
    )


def filter_valid_signals(records: DataFrame) -> DataFrame:
    """Add ``ts`` and ``day``, and keep only records with a valid timestamp."""
    return with_signal_time(records).filter(F.col("ts").isNotNull())


def assign_time_slots(
    signals: DataFrame, slots: TimeSlots = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and drop signals that fall after the last time slot."""
    slotted_df = signals.withColumn("slot", slots.label("ts"))
    return (
        slotted_df
        if slots.end_hours[-1] == 24
        else slotted_df.filter(F.col("slot").isNotNull())
    )


def parse_signals(lines: DataFrame, slots: TimeSlots = DEFAULT_SLOTS) -> DataFrame:
    """Parse lines into the ``SIGNAL_SCHEMA`` columns, keeping records with a valid timestamp and time slot."""
    return assign_time_slots(filter_valid_signals(split_signal_lines(lines)), slots)


def validate_signals(lines: DataFrame, slots: TimeSlots = DEFAULT_SLOTS) -> DataFrame:
    """Like :func:`parse_signals`, but keep invalid lines, with the rejection reason in ``fault`` (null if valid)."""
    rejection_reason = (
        F.when(F.col("time_text").isNull(), "short_line")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("slot").isNull(), "after_last_slot")
    )
    return (
        with_signal_time(split_signal_lines(lines))
        .withColumn("slot", slots.label("ts"))
        .withColumn("fault", rejection_reason)
    )


@cache
def _get_field(name: str) -> Column:
    pos_index, net_index = (
        LAYOUTS[feed].index(name) if name in LAYOUTS[feed] else None
        for feed in ("POS", "NET")
    )
    return F.get(
        "fields", F.when(F.col("feed") == "POS", pos_index).otherwise(net_index)
    )
