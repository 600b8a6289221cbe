"""Visit files: ``imsi|time|loc`` lines that record a subscriber's location during a time slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.clock import DATE_PATTERN
from trailgauge.functions.columns import with_columns_evaluated_once
from trailgauge.sources.lines import read_text_lines

VISIT_FIELDS = ("imsi", "time", "loc")
# Matches the date and start hour of a time slot such as "2024-03-12 09-17".
SLOT_START_PATTERN = rf"\A{DATE_PATTERN} (?:[01]\d|2[0-3])"


def split_visit_lines(lines: DataFrame) -> DataFrame:
    """Add the raw ``VISIT_FIELDS`` to every line. Missing or empty fields are null; quotes are treated as literals."""
    split_df = with_columns_evaluated_once(lines, fields=F.split("line", r"\|"))
    fields = {
        name: F.get("fields", position) for position, name in enumerate(VISIT_FIELDS)
    }
    return split_df.withColumns(
        {name: F.when(field != "", field) for name, field in fields.items()}
    ).drop("fields")


def read_visit_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of visit files and return the raw ``VISIT_FIELDS`` of every line."""
    return split_visit_lines(read_text_lines(spark, folder)).select(*VISIT_FIELDS)


def normalize_visits(raw_visits: DataFrame) -> DataFrame:
    """Replace ``time`` with the slot start ``ts``, and drop rows missing a subscriber, valid timestamp or location."""
    ts = F.regexp_extract("time", SLOT_START_PATTERN, 0).try_cast("timestamp_ntz")
    is_valid = (
        F.col("imsi").isNotNull() & F.col("ts").isNotNull() & F.col("loc").isNotNull()
    )
    return with_columns_evaluated_once(raw_visits, ts=ts).filter(is_valid).drop("time")


def parse_visits(lines: DataFrame) -> DataFrame:
    """Parse lines into visits with ``imsi``, ``ts`` and ``loc``, dropping invalid lines."""
    return normalize_visits(split_visit_lines(lines))


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_visits(read_visit_fields(spark, folder)).select(
        "imsi", "ts", "loc"
    )
