"""Audience metrics: unique visitors, retention, request bursts and traffic anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import HOUR_SECONDS, add_seconds, epoch_seconds
from trailgauge.functions.columns import max_by_weight, sum_or_zero
from trailgauge.operators.sequences import overlapping_buckets

# With this many windows per bucket, a tenth of each bucket's rows are replicated to the adjacent bucket.
WINDOWS_PER_BUCKET = 10


def _active_days(requests: DataFrame) -> DataFrame:
    """Return distinct non-robot IP and day pairs, so a window partitioned by IP has at most one row per day."""
    return requests.filter(~F.col("is_robot")).select("ip", "day").distinct()


def rolling_unique_ips(requests: DataFrame, window_days: int = 7) -> DataFrame:
    """Return exact counts of daily, rolling and new unique IPs for each day with non-robot traffic.

    An active day adds its IP to the next ``window_days`` rolling counts, except those already covered by the IP's
    previous active day. The rolling count is therefore a plain sum, and no IP is replicated ``window_days`` times.
    """
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("ip").orderBy("day"))
    )
    ip_counts = (
        _active_days(requests)
        .select(
            "day",
            gap_days.isNull().alias("is_new"),
            F.least(gap_days, F.lit(window_days)).alias("uncovered"),
        )
        .groupBy("day", "is_new", "uncovered")
        .agg(F.count("*").alias("ips"))
    )
    exploded = ip_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_same_day = F.col("ahead") == 0
    return (
        exploded.groupBy(F.date_add("day", F.col("ahead")).alias("day"))
        .agg(
            sum_or_zero(F.when(is_same_day, F.col("ips"))).alias("daily_ips"),
            sum_or_zero(
                F.when(F.col("ahead") >= window_days - F.col("uncovered"), F.col("ips"))
            ).alias("weekly_ips"),
            sum_or_zero(F.when(is_same_day & F.col("is_new"), F.col("ips"))).alias(
                "new_ips"
            ),
        )
        .filter(F.col("daily_ips") > 0)
    )


def visitor_retention(requests: DataFrame) -> DataFrame:
    """Compute cohort retention: the count and share of IPs first seen on ``cohort_day`` and active ``days_later``."""
    cohorts = (
        _active_days(requests)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("ip")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("ips"))
    )
    return cohorts.withColumn(
        "retention", F.col("ips") / F.max("ips").over(Window.partitionBy("cohort_day"))
    )


def request_bursts(
    requests: DataFrame, window_seconds: int = 60, min_requests: int = 30
) -> DataFrame:
    """Return IPs with at least ``min_requests`` in any sliding window, each with its earliest peak window."""
    per_second = requests.groupBy("ip", "ts").agg(
        F.count("*").alias("requests"), F.count_if("is_robot").alias("robot_requests")
    )
    sliding_window = (
        Window.partitionBy("bucket", "ip")
        .orderBy(epoch_seconds("ts"))
        .rangeBetween(0, window_seconds - 1)
    )
    return (
        overlapping_buckets(
            per_second, WINDOWS_PER_BUCKET * window_seconds, after=window_seconds - 1
        )
        .withColumn("in_window", F.sum("requests").over(sliding_window))
        .filter("is_own")
        .groupBy("ip")
        .agg(
            max_by_weight("ts", "in_window").alias("peak_start"),
            F.max("in_window").alias("peak_requests"),
            F.sum("requests").alias("requests"),
            F.sum("robot_requests").alias("robot_requests"),
        )
        .filter(F.col("peak_requests") >= min_requests)
    )


def traffic_anomalies(requests: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return page views for all 24 hours of each active day, flagging outliers against the hour-of-day baseline.

    ``usual`` is the median and ``spread`` the median absolute deviation, so the baseline is robust to outliers.
    Hours without page views are zero-filled so that outages are visible.
    """
    hourly = (
        requests.filter("is_page_view")
        .groupBy("day", F.hour("ts").alias("hour"))
        .agg(F.count("*").alias("views"))
    )
    views_by_hour = F.array(
        *[
            sum_or_zero(F.when(F.col("hour") == hour, F.col("views")))
            for hour in range(24)
        ]
    )
    daily = hourly.groupBy("day").agg(views_by_hour.alias("by_hour"))
    hour_window = Window.partitionBy("hour")
    deviation = F.abs(F.col("page_views") - F.col("usual"))
    return (
        daily.select("day", F.posexplode("by_hour").alias("hour", "page_views"))
        .withColumn("usual", F.median("page_views").over(hour_window))
        .withColumn("spread", F.median(deviation).over(hour_window))
        .select(
            add_seconds(
                F.col("day").cast("timestamp_ntz"), F.col("hour") * HOUR_SECONDS
            ).alias("hour_start"),
            "page_views",
            "usual",
            "spread",
            (deviation > threshold * F.greatest("spread", F.lit(1.0))).alias("anomaly"),
        )
    )
