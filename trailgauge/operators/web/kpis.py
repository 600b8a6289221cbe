"""Site KPIs: page views, unique IPs, bytes served and referrer hosts.

Each KPI applies different filters, so they cannot share one pre-filtered log:

================  ==================  ============  ======
KPI               excluded requests   other status  robots
================  ==================  ============  ======
page views        dropped             dropped       dropped
unique IPs        kept                kept          dropped
bytes served      kept                kept          kept
referrer hosts    dropped             kept          kept
================  ==================  ============  ======
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import hour_start
from trailgauge.functions.columns import with_columns_evaluated_once, sum_or_zero
from trailgauge.functions.text import referrer_host
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.operators.relational import totals_for_labels

FUNNEL_OUTCOMES = (
    "malformed",
    "excluded_request",
    "other_status",
    "robot",
    "page_view",
)
KPI_COLUMNS = ("requests", "page_views", "unique_ips", "bytes_served")


def exclude_requests(log: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    return log.filter(~rules.is_excluded())


def filter_successful_requests(
    log: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    return log.filter(rules.is_successful())


def exclude_robots(log: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    return log.filter(~rules.is_robot())


def with_referrer_host(log: DataFrame, legacy_trim: bool = False) -> DataFrame:
    return log.withColumn("referrer_host", referrer_host("referrer", legacy_trim))


def page_views(log: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the count of successful non-robot requests, including images and scripts."""
    return log.agg(F.count_if(rules.is_page_view()).alias("page_views"))


def unique_ips(log: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the exact count of distinct IPs that sent non-robot traffic."""
    return exclude_robots(log, rules).agg(F.count_distinct("ip").alias("unique_ips"))


def bytes_served(log: DataFrame) -> DataFrame:
    """Return one row with the total size of all responses."""
    return log.agg(sum_or_zero("bytes").alias("bytes_served"))


def referrer_counts(
    log: DataFrame, rules: TrafficRules = DEFAULT_RULES, legacy_trim: bool = False
) -> DataFrame:
    """Count ``hits`` per referrer host, including the site's own host and direct traffic (the empty string)."""
    attributed = with_referrer_host(exclude_requests(log, rules), legacy_trim)
    return attributed.groupBy("referrer_host").agg(F.count("*").alias("hits"))


def referrer_report(counts: DataFrame) -> DataFrame:
    """Sort the counts by host in byte order. The sort range-partitions, so large reports are ordered across files."""
    return counts.orderBy("referrer_host")


def aggregate_kpi_counts(
    log: DataFrame, rules: TrafficRules = DEFAULT_RULES, legacy_trim: bool = False
) -> DataFrame:
    """Pre-aggregate the inputs to all four KPIs in one scan, with a row per ``ip`` and a row per ``referrer_host``."""
    flags = {
        "is_robot": rules.is_robot(),
        "is_excluded": rules.is_excluded(),
        "is_successful": rules.is_successful(),
    }
    flagged = with_referrer_host(log, legacy_trim).withColumns(flags)
    return flagged.groupingSets([["ip"], ["referrer_host"]], "ip", "referrer_host").agg(
        F.count_if(
            ~F.col("is_excluded") & F.col("is_successful") & ~F.col("is_robot")
        ).alias("page_views"),
        F.bool_or(~F.col("is_robot")).alias("is_person"),
        F.sum("bytes").alias("bytes_served"),
        F.count_if(~F.col("is_excluded")).alias("hits"),
    )


def build_kpi_reports(kpi_counts: DataFrame) -> dict[str, DataFrame]:
    """Build the four KPI reports, keyed by name, from the materialized output of :func:`aggregate_kpi_counts`."""
    ip_metrics = kpi_counts.filter("ip IS NOT NULL")
    return {
        "page_views": ip_metrics.agg(sum_or_zero("page_views").alias("page_views")),
        "unique_ips": ip_metrics.agg(F.count_if("is_person").alias("unique_ips")),
        "bytes_served": ip_metrics.agg(
            sum_or_zero("bytes_served").alias("bytes_served")
        ),
        "referrers": referrer_report(
            kpi_counts.filter("ip IS NULL AND hits > 0").select("referrer_host", "hits")
        ),
    }


def audience_metrics(log: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with ``page_views``, ``unique_ips`` and the ``robot_requests`` excluded from both.

    Robot detection runs once per client rather than per request, which is faster with a long list of robot patterns.
    """
    candidate_views = F.count_if(~rules.is_excluded() & rules.is_successful())
    clients = log.groupBy("ip", "user_agent").agg(
        F.count("*").alias("requests"), candidate_views.alias("views")
    )
    is_robot = F.col("is_robot")
    return with_columns_evaluated_once(clients, is_robot=rules.is_robot()).agg(
        sum_or_zero(F.when(~is_robot, F.col("views"))).alias("page_views"),
        F.count_distinct(F.when(~is_robot, F.col("ip"))).alias("unique_ips"),
        sum_or_zero(F.when(is_robot, F.col("requests"))).alias("robot_requests"),
    )


def referrer_breakdown(log: DataFrame) -> DataFrame:
    """Return each raw referrer with its host and request count."""
    counts = log.groupBy("referrer").agg(F.count("*").alias("requests"))
    return with_referrer_host(counts).select("referrer", "referrer_host", "requests")


def page_view_funnel(
    split_lines: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Count lines and bytes by the first page-view filter that rejects them. Expects ``split_log_lines`` output."""
    outcome = (
        F.when(~F.col("well_formed"), "malformed")
        .when(rules.is_excluded(), "excluded_request")
        .when(~rules.is_successful(), "other_status")
        .when(rules.is_robot(), "robot")
        .otherwise("page_view")
    )
    labelled = split_lines.select(
        outcome.alias("outcome"),
        F.lit(1).alias("n"),
        F.col("bytes").alias("bytes_served"),
    )
    return totals_for_labels(
        labelled, "outcome", FUNNEL_OUTCOMES, ["n", "bytes_served"]
    )


def metrics_by_ip(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate metrics by ``keys`` and IP, the grain needed to recompute unique IP counts."""
    return requests.groupBy(*keys, "ip").agg(
        F.count("*").alias("requests"),
        F.count_if("is_page_view").alias("page_views"),
        sum_or_zero("bytes").alias("bytes_served"),
        F.bool_or(~F.col("is_robot")).alias("is_person"),
    )


def merge_ip_metrics(
    ip_metrics: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Re-aggregate :func:`metrics_by_ip` output to one row per ``keys`` and IP."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("requests", "page_views", "bytes_served")
    ]
    return ip_metrics.groupBy(*keys, "ip").agg(
        *sum_exprs, F.bool_or("is_person").alias("is_person"), *extra_aggs
    )


def total_metrics(
    ip_metrics: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``KPI_COLUMNS`` by ``keys``. The input must have one row per ``keys`` and IP."""
    return ip_metrics.groupBy(*keys).agg(
        sum_or_zero("requests").alias("requests"),
        sum_or_zero("page_views").alias("page_views"),
        F.count_if("is_person").alias("unique_ips"),
        sum_or_zero("bytes_served").alias("bytes_served"),
        *extra_aggs,
    )


def rollup_period(grain: str, label: Column | None = None) -> Column:
    """Build a rollup's ``grain`` and ``period`` struct. The label defaults to the grain, as for the grand total."""
    return F.struct(
        F.lit(grain).alias("grain"),
        (F.lit(grain) if label is None else label).alias("period"),
    )


def with_grand_total(rollup: DataFrame) -> DataFrame:
    """Append a row with null measures for the ``all`` period, so an empty rollup still has a grand total."""
    total_row = rollup.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(rollup_period("all")))
    )
    return rollup.unionByName(total_row, allowMissingColumns=True)


def kpi_rollup(requests: DataFrame) -> DataFrame:
    """Roll up ``KPI_COLUMNS`` by UTC hour, by day and overall. Requests are pre-aggregated by hour and IP."""
    hourly = metrics_by_ip(
        requests.withColumn("hour_start", hour_start("ts")), ["hour_start"]
    )
    hour = F.col("hour_start").cast("string")
    periods = F.array(
        rollup_period("hour", F.substring_index(hour, ":", 1)),
        rollup_period("day", F.substring_index(hour, " ", 1)),
        rollup_period("all"),
    )
    keys = ["grain", "period"]
    return total_metrics(
        with_grand_total(merge_ip_metrics(hourly.select("*", F.inline(periods)), keys)),
        keys,
    )
