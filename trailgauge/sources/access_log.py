"""Web-server access logs in the combined log format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.clock import HOUR_SECONDS, MINUTE_SECONDS, add_seconds
from trailgauge.functions.columns import with_columns_evaluated_once
from trailgauge.functions.text import referrer_host, unquote
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.sources.lines import read_text_lines

# The nine fields of the combined log format, and the pattern that a whole line must match.
LOG_COLUMNS = (
    "ip",
    "ident",
    "auth_user",
    "time_local",
    "request",
    "status",
    "bytes",
    "referrer",
    "user_agent",
)
LOG_PATTERN = r'([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*) ([^ "]*|"[^"]*") ([^ "]*|"[^"]*")'
NUMERIC_COLUMN_TYPES = {"status": "int", "bytes": "bigint"}

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# [dd/MMM/yyyy:HH:mm:ss +hhmm], with an offset of at most 18 hours.
TIME_PATTERN = (
    rf"\A\[\d\d/(?:{'|'.join(MONTHS)})/(?!0000)\d{{4}}"
    r":(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\]\z"
)

REQUEST_SCHEMA = (
    "ip string, ts timestamp_ntz, day date, method string, path string, status int, bytes bigint, "
    "referrer_host string, user_agent string, is_robot boolean, is_page_view boolean"
)


def split_log_lines(
    lines: DataFrame, columns: Sequence[str] = LOG_COLUMNS
) -> DataFrame:
    """Add log fields and a ``well_formed`` flag to every line. Text fields keep their quotes and brackets.

    Column pruning does not apply inside a regex, so requesting fewer ``columns`` cuts the cost by up to a third.
    """
    # Extract all groups with one match. Each is terminated by a newline, which cannot occur within a line.
    replacement = "".join(f"${LOG_COLUMNS.index(name) + 1}\n" for name in columns)
    split_df = with_columns_evaluated_once(
        lines,
        fields=F.split(
            F.regexp_replace("line", rf"\A{LOG_PATTERN}\z", replacement), "\n"
        ),
    )
    return split_df.select(*lines.columns, *_log_columns(tuple(columns)))


def parse_log(lines: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Parse lines into log fields, dropping those that do not fully match the format."""
    return split_log_lines(lines, columns).filter("well_formed").drop("well_formed")


def read_log(
    spark: SparkSession, folder: str, columns: Sequence[str] = LOG_COLUMNS
) -> DataFrame:
    """Read a folder of log files and return the fields of every well-formed line."""
    return parse_log(read_text_lines(spark, folder), columns).select(*columns)


def validate_requests(
    lines: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``REQUEST_SCHEMA`` columns and ``fault`` (``malformed``, ``untimed`` or null) to every line."""
    required_columns = [
        name for name in LOG_COLUMNS if name not in ("ident", "auth_user")
    ]
    log_df = with_columns_evaluated_once(
        split_log_lines(lines, required_columns), ts=_parse_utc_timestamp()
    )
    return log_df.select(*lines.columns, *_request_columns(rules))


def parse_requests(lines: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Parse well-formed lines with a valid timestamp into typed requests, with times in UTC."""
    return validate_requests(lines, rules).filter(F.col("ts").isNotNull()).drop("fault")


@cache
def _log_columns(columns: tuple[str, ...]) -> tuple[Column, ...]:
    well_formed = F.get("fields", len(columns)).isNotNull()
    fields = [
        _cast_field(F.get("fields", position), NUMERIC_COLUMN_TYPES.get(name))
        for position, name in enumerate(columns)
    ]
    # regexp_replace leaves a non-matching line unchanged, so it ends up in the first field and must be nulled out.
    fields[0] = F.when(well_formed, fields[0])
    return *[
        field.alias(name) for field, name in zip(fields, columns)
    ], well_formed.alias("well_formed")


@cache
def _request_columns(rules: TrafficRules) -> tuple[Column | str, ...]:
    request = unquote("request")
    has_path = request.rlike(r"\A[^ ]+ [^ ]+(?: [^ ]+)?\z")
    target = F.substring_index(F.substring_index(request, " ", 2), " ", -1)
    return (
        "ip",
        "ts",
        F.col("ts").cast("date").alias("day"),
        F.when(has_path, F.substring_index(request, " ", 1)).alias("method"),
        F.when(has_path, F.substring_index(target, "?", 1)).alias("path"),
        "status",
        "bytes",
        referrer_host("referrer").alias("referrer_host"),
        unquote("user_agent").alias("user_agent"),
        rules.is_robot().alias("is_robot"),
        rules.is_page_view().alias("is_page_view"),
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("ts").isNull(), "untimed")
        .alias("fault"),
    )


def _cast_field(field: Column, numeric_type: str | None) -> Column:
    # A failed try_cast throws internally, which is expensive, and "-" placeholders are common.
    return (
        F.when(~field.isin("-", ""), field.try_cast(numeric_type))
        if numeric_type
        else field
    )


@cache
def _parse_utc_timestamp() -> Column:
    text = F.col("time_local")
    month = F.array_position(F.lit(list(MONTHS)), text.substr(5, 3))
    date = F.concat_ws("-", text.substr(9, 4), month, text.substr(2, 2))
    local_ts = F.concat_ws(" ", date, text.substr(14, 8)).try_cast("timestamp_ntz")
    offset = (
        text.substr(24, 2).try_cast("int") * HOUR_SECONDS
        + text.substr(26, 2).try_cast("int") * MINUTE_SECONDS
    )
    to_utc_sign = F.when(text.substr(23, 1) == "+", -1).otherwise(1)
    return F.when(text.rlike(TIME_PATTERN), add_seconds(local_ts, to_utc_sign * offset))
