"""Queries on the access logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.jobs import web as jobs
from trailgauge.jobs.stores import WebFigureStore
from trailgauge.operators.web import (
    audience,
    clients,
    content,
    kpis,
    sessions,
    sketches,
)
from trailgauge.plans import defaults
from trailgauge.sources.access_log import (
    REQUEST_SCHEMA,
    parse_requests,
    read_log,
    split_log_lines,
)
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.lines import split_by_arrival
from trailgauge.storage.reports import read_kpi, write_kpi
from trailgauge.storage.tables import read_loaded


def _run_report_job(
    job: Callable[..., None], spark: SparkSession, data_dir: str, **options: bool
) -> str:
    """Run a report job on the log files and return its output directory."""
    data = DataFolder(spark, data_dir)
    output_dir = data.new_output("report")
    with data.borrowed_text_files("access_lines") as input_dir:
        job(spark, input_dir, output_dir, **options)
    return output_dir


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page-view job on the log files and return its KPI."""
    return read_kpi(
        spark, _run_report_job(jobs.run_page_views, spark, data_dir), "page_views"
    )


def unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unique-IP job on the log files and return its KPI."""
    return read_kpi(
        spark, _run_report_job(jobs.run_unique_ips, spark, data_dir), "unique_ips"
    )


def bytes_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bytes-served job on the log files and return its KPI."""
    return read_kpi(
        spark, _run_report_job(jobs.run_bytes_served, spark, data_dir), "bytes_served"
    )


def referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the referrer job on the log files and return its report."""
    return read_kpi(
        spark,
        _run_report_job(jobs.run_referrers, spark, data_dir),
        "hits",
        key="referrer_host",
    )


def referrer_counts_legacy_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer report with legacy trimming, which drops the referrer's last character."""
    output_dir = _run_report_job(jobs.run_referrers, spark, data_dir, legacy_trim=True)
    return read_kpi(spark, output_dir, "hits", key="referrer_host")


def web_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined report job, which scans the log files once, and return the lines of all four KPI reports."""
    lines = spark.read.text(
        f"{_run_report_job(jobs.run_web_report, spark, data_dir)}/*"
    )
    return lines.select(
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)), "value"
    ).toDF("report", "line")


def signature_web_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, unique IPs and robot requests in the log files, detecting robots by user-agent signature."""
    data = DataFolder(spark, data_dir)
    rules = clients.signature_rules(data.agent_rules())
    with data.borrowed_text_files("access_lines") as input_dir:
        return jobs.run_audience_metrics(
            spark, input_dir, data.new_output("report"), rules
        )


def referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per referrer host, sorted by host."""
    return kpis.referrer_report(
        kpis.referrer_counts(DataFolder(spark, data_dir).log(["request", "referrer"]))
    )


def kpi_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the referrer report and return its raw text lines."""
    output_dir = DataFolder(spark, data_dir).new_output("report")
    write_kpi(referrer_report(spark, data_dir), output_dir)
    return spark.read.text(output_dir).toDF("line")


def access_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line in the log files into its nine fields."""
    return read_log(spark, DataFolder(spark, data_dir).text_files("access_lines"))


def exclude_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests for the hit counter and the pop-up script."""
    return kpis.exclude_requests(DataFolder(spark, data_dir).log())


def successful_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests with an HTTP status other than 200."""
    return kpis.filter_successful_requests(DataFolder(spark, data_dir).log())


def exclude_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests from self-identified robots."""
    return kpis.exclude_robots(DataFolder(spark, data_dir).log())


def page_view_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and bytes removed by each page-view filter."""
    return kpis.page_view_funnel(
        split_log_lines(DataFolder(spark, data_dir).access_lines())
    )


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw referrer to the host it is attributed to."""
    return kpis.referrer_breakdown(DataFolder(spark, data_dir).log(["referrer"]))


def access_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access logs and return the resulting request table."""
    data = DataFolder(spark, data_dir)
    table_path = data.new_output("requests")
    jobs.load_requests(data.access_lines(), table_path)
    return read_loaded(spark, table_path, REQUEST_SCHEMA)


def web_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up web KPIs per hour, per day and overall."""
    return kpis.kpi_rollup(DataFolder(spark, data_dir).requests())


def web_kpis_upsert(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = defaults.LOG_DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert each log delivery in order and return the stored daily KPIs."""
    data = DataFolder(spark, data_dir)
    store = WebFigureStore(spark, data.new_output("daily_figures"))
    for delivery_id, lines in enumerate(
        split_by_arrival(data.access_lines(), cuts), start=1
    ):
        store.apply(delivery_id, parse_requests(lines))
    daily_kpis = store.read()
    return daily_kpis.select(
        "day",
        "page_views",
        "unique_ips",
        "bytes_served",
        daily_kpis.last_delivery.cast("int"),
    )


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed paths per day."""
    return content.top_pages_daily(DataFolder(spark, data_dir).requests())


def bytes_by_content(
    spark: SparkSession, data_dir: str, own_host: str = defaults.OWN_HOST
) -> DataFrame:
    """Aggregate bandwidth by file type, including the portion hotlinked from other sites."""
    return content.bytes_by_content(DataFolder(spark, data_dir).requests(), own_host)


def bandwidth_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean and peak bandwidth, and the 95th percentile used for carrier billing."""
    return content.bandwidth_peaks(DataFolder(spark, data_dir).requests())


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths that returned HTTP 404."""
    return content.broken_links(DataFolder(spark, data_dir).requests())


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the search terms that referred visitors to the site."""
    return content.search_terms(
        DataFolder(spark, data_dir).log(["ip", "request", "referrer"])
    )


def rolling_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day and first-seen unique IPs for each day."""
    return audience.rolling_unique_ips(DataFolder(spark, data_dir).requests())


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of IPs grouped by first-seen day."""
    return audience.visitor_retention(DataFolder(spark, data_dir).requests())


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that sent at least thirty requests within a minute."""
    return audience.request_bursts(DataFolder(spark, data_dir).requests())


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views and flag outages and spikes."""
    return audience.traffic_anomalies(DataFolder(spark, data_dir).requests())


def traffic_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate web KPIs by the area in which the client IP is registered."""
    data = DataFolder(spark, data_dir)
    return clients.traffic_by_area(data.log(), data.ip_blocks())


def traffic_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by user-agent type and family."""
    data = DataFolder(spark, data_dir)
    return clients.traffic_by_agent(
        data.log(["ip", "bytes", "user_agent"]), data.agent_rules()
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views with a 30-minute inactivity timeout."""
    return sessions.web_sessions(DataFolder(spark, data_dir).requests())


def session_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session engagement metrics per referrer host."""
    return sessions.session_sources(DataFolder(spark, data_dir).requests())


def landing_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session landing and exit pages."""
    return sessions.landing_exit_pages(DataFolder(spark, data_dir).requests())


def top_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next pages for each page."""
    return sessions.top_next_pages(DataFolder(spark, data_dir).requests())


def time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent on each page before the next page view."""
    return sessions.time_on_page(DataFolder(spark, data_dir).requests())


def conversion_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = defaults.FUNNEL_STEPS
) -> DataFrame:
    """Count daily visitors who progress through ``steps`` (default: board, thread, post) within 30 minutes."""
    return sessions.conversion_funnel(DataFolder(spark, data_dir).requests(), steps)


def approx_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique IPs per day, per week and overall from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    return jobs.estimate_unique_ips(
        data.requests(), data.new_output("address_sketches")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of IPs shared by each pair of days."""
    return sketches.audience_overlap(DataFolder(spark, data_dir).requests())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs, paths and referrer hosts estimated to account for at least 0.5% of requests."""
    return sketches.heavy_hitters(DataFolder(spark, data_dir).requests())
