"""Plain-text report formats for downstream tools."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.storage import files
from trailgauge.storage.tables import (
    truncate_partitions,
    rebalance_and_replace_partitions,
    partition_names,
)

# The leading underscore hides this table from readers of the enclosing visits folder.
VISIT_QUARANTINE_PATH = "_quarantine/rows"


def _publish_lines(df: DataFrame, line: Column, folder: str) -> None:
    with files.publishing(df.sparkSession, folder) as staging_path:
        df.select(line).write.text(staging_path)


def write_kpi(report: DataFrame, folder: str) -> None:
    """Write ``key<TAB>metric`` lines to a new folder, preserving the row order of ``report``.

    A single-column report is a scalar metric and is written with an empty key.
    """
    *key_columns, metric_column = report.columns
    _publish_lines(
        report, F.concat_ws("\t", *(key_columns or [F.lit("")]), metric_column), folder
    )


def read_kpi(
    spark: SparkSession, folder: str, metric_column: str, key: str | None = None
) -> DataFrame:
    """Read the output of :func:`write_kpi` using the given column names. Keys may contain tabs."""
    key_columns = (
        [F.regexp_replace("value", r"\t[0-9]+\z", "").alias(key)] if key else []
    )
    return spark.read.text(folder).select(
        *key_columns,
        F.substring_index("value", "\t", -1).cast("long").alias(metric_column),
    )


def _format_dwell_line() -> Column:
    return F.concat_ws("|", "imsi", "cgi", "slot", "stay_minutes").alias("value")


def write_dwell(dwell: DataFrame, folder: str) -> None:
    """Write one day's ``imsi|cgi|slot|minutes`` lines to a new folder."""
    _publish_lines(dwell, _format_dwell_line(), folder)


def write_dwell_by_day(
    dwell: DataFrame, folder: str, day_partitions: Iterable[str]
) -> None:
    """Write materialized rows as ``imsi|cgi|slot|minutes`` lines partitioned by day, leaving other days unchanged.

    Any of the ``day_partitions`` (e.g. ``day=2024-03-12``) with no rows in ``dwell`` are truncated.
    """
    rebalance_and_replace_partitions(
        dwell.select(_format_dwell_line(), "day"), folder, "day", file_format="text"
    )
    truncate_partitions(
        dwell.sparkSession,
        folder,
        sorted(set(day_partitions) - set(partition_names(dwell, "day"))),
        "text",
    )


def write_visits(visits: DataFrame, folder: str) -> int:
    """Write materialized rows to a new folder as ``imsi|time|loc`` lines, the input of the next-location job.

    Rows whose ``imsi`` contains the pipe delimiter could not be parsed back, so they are quarantined in a Parquet
    table at ``VISIT_QUARANTINE_PATH`` within the folder. Return the number of quarantined rows.
    """
    has_pipe = F.col("imsi").contains("|")
    with files.publishing(visits.sparkSession, folder) as staging_path:
        visits.filter(~has_pipe).select(
            F.concat_ws("|", "imsi", "time_text", "loc")
        ).write.text(staging_path)
        rejected_df = visits.filter(has_pipe).withColumn(
            "reason", F.lit("pipe_in_imsi")
        )
        rejected_df.write.parquet(f"{staging_path}/{VISIT_QUARANTINE_PATH}")
    return rejected_df.count()
