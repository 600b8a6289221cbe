"""Access log jobs. Each ``run_`` job reads a log directory and writes text to a directory that must not yet exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.operators.web import kpis, sketches
from trailgauge.sources.access_log import REQUEST_SCHEMA, validate_requests, read_log
from trailgauge.storage import files
from trailgauge.storage.reports import write_kpi
from trailgauge.storage.scratch import materialize
from trailgauge.storage.tables import (
    rebalance_and_replace_partitions,
    load_delivery,
    with_outcome,
)


def run_page_views(
    spark: SparkSession, logs: str, output: str, rules: TrafficRules = DEFAULT_RULES
) -> None:
    """Count the page views."""
    write_kpi(
        kpis.page_views(
            read_log(spark, logs, ["request", "status", "user_agent"]), rules
        ),
        output,
    )


def run_unique_ips(
    spark: SparkSession, logs: str, output: str, rules: TrafficRules = DEFAULT_RULES
) -> None:
    """Count the distinct IP addresses, excluding robots."""
    write_kpi(
        kpis.unique_ips(read_log(spark, logs, ["ip", "user_agent"]), rules), output
    )


def run_bytes_served(spark: SparkSession, logs: str, output: str) -> None:
    """Sum the bytes served."""
    write_kpi(kpis.bytes_served(read_log(spark, logs, ["bytes"])), output)


def run_referrers(
    spark: SparkSession,
    logs: str,
    output: str,
    rules: TrafficRules = DEFAULT_RULES,
    legacy_trim: bool = False,
) -> None:
    """Count the requests per referring host, sorted by host."""
    log_df = read_log(spark, logs, ["request", "referrer"])
    write_kpi(
        kpis.referrer_report(kpis.referrer_counts(log_df, rules, legacy_trim)), output
    )


def run_web_report(
    spark: SparkSession,
    logs: str,
    output: str,
    rules: TrafficRules = DEFAULT_RULES,
    legacy_trim: bool = False,
) -> None:
    """Compute the four reports above in a single scan of the logs and write each to a subdirectory."""
    with files.publishing(spark, output) as staging_dir:
        log_df = read_log(
            spark, logs, ["ip", "request", "status", "bytes", "referrer", "user_agent"]
        )
        kpi_counts = materialize(kpis.aggregate_kpi_counts(log_df, rules, legacy_trim))
        for name, report in kpis.build_kpi_reports(kpi_counts).items():
            write_kpi(report, f"{staging_dir}/{name}")


def run_audience_metrics(
    spark: SparkSession, logs: str, output: str, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Write the page view, unique IP and robot request counts to separate subdirectories and return them."""
    with files.publishing(spark, output) as staging_dir:
        log_df = read_log(spark, logs, ["ip", "request", "status", "user_agent"])
        metrics = materialize(kpis.audience_metrics(log_df, rules))
        for name in metrics.columns:
            write_kpi(metrics.select(name), f"{staging_dir}/{name}")
    return metrics


def load_requests(
    lines: DataFrame,
    table: str,
    delivery_id: int = 1,
    rules: TrafficRules = DEFAULT_RULES,
) -> None:
    """Load logs into a request table partitioned by UTC day, quarantining malformed lines and invalid timestamps.

    Reloading a delivery overwrites only its own rows. Read the table with ``storage.tables.read_loaded``
    and ``read_quarantine``.
    """
    load_delivery(
        with_outcome(validate_requests(lines, rules), REQUEST_SCHEMA),
        table,
        delivery_id,
    )


def estimate_unique_ips(
    requests: DataFrame, table: str, delivery_id: int = 1
) -> DataFrame:
    """Store a delivery's daily IP sketches and return the cardinality estimates from all stored sketches."""
    daily_sketches = sketches.daily_address_sketches(requests).withColumn(
        "delivery", F.lit(delivery_id).cast("long")
    )
    rebalance_and_replace_partitions(daily_sketches, table, "delivery")
    return sketches.estimate_unique_ips(
        requests.sparkSession.read.schema(daily_sketches.schema).parquet(table)
    )
