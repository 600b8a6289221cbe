"""Streaming jobs for access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailgauge.functions.clock import MAX_DELAY_SECONDS, arrival_error
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.jobs.stores import WebFigureStore, WebSessionStore
from trailgauge.operators.web import kpis
from trailgauge.sources.access_log import validate_requests, parse_log, parse_requests
from trailgauge.storage.scratch import staged
from trailgauge.storage.tables import rebalance_and_replace_partitions
from trailgauge.storage.versioned import VersionedTable
from trailgauge.streaming.runner import create_checkpointed_writer


def hourly_figures(
    lines: DataFrame,
    folder: str,
    max_delay: int = MAX_DELAY_SECONDS,
    rules: TrafficRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Incrementally update the hourly web metrics.

    Lines that fail validation or the arrival-time check are quarantined in ``set_aside`` with a rejection reason.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            rejected_df = staged_df.filter("reason IS NOT NULL")
            quarantine_df = rejected_df.select(
                "file_name", "line", "reason", F.lit(batch_id).alias("batch")
            )
            rebalance_and_replace_partitions(
                quarantine_df, f"{folder}/set_aside", "batch"
            )
            store = WebFigureStore(
                staged_df.sparkSession, folder, hourly=True, rules=rules
            )
            store.apply(batch_id, staged_df.filter("reason IS NULL"))

    validated_df = validate_requests(lines, rules).withColumn(
        "reason", F.coalesce("fault", arrival_error(max_delay))
    )
    audit_columns = [
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in ("file_name", "line")
    ]
    projected_df = validated_df.select(
        "ip", "ts", "day", "bytes", "is_robot", "is_page_view", "reason", *audit_columns
    )
    return create_checkpointed_writer(projected_df, folder).foreachBatch(merge_batch)


def read_hourly_figures(spark: SparkSession, folder: str) -> DataFrame:
    return (
        WebFigureStore(spark, folder, hourly=True)
        .read()
        .select("hour_start", *kpis.KPI_COLUMNS)
    )


def _referrer_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = "referrer_host string, hits bigint, first_arrived_at timestamp_ntz, last_arrived_at timestamp_ntz"
    arrival_aggregations = {
        "first_arrived_at": "min(first_arrived_at)",
        "last_arrived_at": "max(last_arrived_at)",
    }
    return VersionedTable(
        spark,
        f"{folder}/referrers",
        schema,
        {"hits": "max(hits)", **arrival_aggregations},
    )


def referrer_counts(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert hit counts and first and last arrival times per referrer host. The streaming state holds one row per host."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _referrer_table(lines.sparkSession, folder).commit(batch_id, batch_df)

    requests_df = kpis.with_referrer_host(
        kpis.exclude_requests(parse_log(lines, ["request", "referrer"]))
    )
    host_stats_df = requests_df.groupBy("referrer_host").agg(
        F.count("*").alias("hits"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return (
        create_checkpointed_writer(host_stats_df, folder)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def read_referrer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _referrer_table(spark, folder).read()


def visitor_sessions(
    lines: DataFrame,
    folder: str,
    max_delay: int = MAX_DELAY_SECONDS,
    rules: TrafficRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Incrementally sessionize on-time page views.

    Avoids ``session_window``, which would not emit a session until the watermark had passed it, two days later, and
    would cause skew by sending all of a proxy's requests to one task.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        WebSessionStore(batch_df.sparkSession, folder, rules=rules).apply(
            batch_id, batch_df
        )

    on_time_df = parse_requests(lines, rules).filter(arrival_error(max_delay).isNull())
    return create_checkpointed_writer(
        on_time_df.select("ip", "user_agent", "ts", "is_page_view"), folder
    ).foreachBatch(merge_batch)


def read_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return WebSessionStore(spark, folder).read().drop("day")
