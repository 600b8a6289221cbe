"""Content reports: top pages, bandwidth usage, broken links and search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    from_epoch_seconds,
    time_bucket,
)
from trailgauge.functions.columns import (
    with_columns_evaluated_once,
    max_by_weight,
    sum_or_zero,
)
from trailgauge.functions.text import (
    ascii_lower,
    file_extension,
    form_decode,
    query_parameter,
    unquote,
)
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.operators.relational import top_k
from trailgauge.operators.web.kpis import exclude_requests, with_referrer_host
from trailgauge.storage.scratch import materialize

# Carriers meter bandwidth in intervals of this length.
METERING_INTERVAL_SECONDS = 5 * MINUTE_SECONDS


def top_pages_daily(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed paths per day, with page view and unique IP counts."""
    views = requests.filter(F.col("is_page_view") & F.col("path").isNotNull())
    page_counts = views.groupBy("day", "path").agg(
        F.count("*").alias("page_views"), F.count_distinct("ip").alias("unique_ips")
    )
    ranked = top_k(page_counts, ["day"], [F.desc("page_views"), "path"], k, "page_rank")
    return ranked.select("day", "page_rank", "path", "page_views", "unique_ips")


def bytes_by_content(requests: DataFrame, site_host: str) -> DataFrame:
    """Aggregate bandwidth by file extension and referrer origin: ``direct``, ``own`` site or ``foreign`` site."""
    per_host = requests.groupBy(
        file_extension("path").alias("extension"), "referrer_host"
    ).agg(F.count("*").alias("requests"), sum_or_zero("bytes").alias("bytes_served"))
    origin = (
        F.when(F.col("referrer_host") == "", "direct")
        .when(ascii_lower("referrer_host") == ascii_lower(F.lit(site_host)), "own")
        .otherwise("foreign")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "bytes_served")]
    usage = materialize(
        per_host.groupBy("extension", origin.alias("origin")).agg(*sum_exprs)
    )
    return usage.withColumn(
        "byte_share",
        F.try_divide("bytes_served", usage.agg(F.sum("bytes_served")).scalar()),
    )


def bandwidth_peaks(requests: DataFrame, billed_percentile: int = 95) -> DataFrame:
    """Return daily mean, billed and peak bandwidth in bits per second, and the start of the earliest peak interval.

    Under burstable billing, carriers discard the day's intervals above ``billed_percentile`` and bill for the highest
    remaining one. Intervals without requests count as 0. ``peak_start`` is null on days with no bytes served.
    """
    num_discarded = (
        DAY_SECONDS // METERING_INTERVAL_SECONDS * (100 - billed_percentile) // 100
    )
    interval_start = from_epoch_seconds(
        time_bucket("ts", METERING_INTERVAL_SECONDS) * METERING_INTERVAL_SECONDS
    ).alias("start")
    intervals = requests.groupBy("day", interval_start).agg(
        (sum_or_zero("bytes") * 8.0).alias("bits")
    )
    billed_bits = F.get(F.sort_array(F.collect_list("bits"), asc=False), num_discarded)
    return intervals.groupBy("day").agg(
        (F.sum("bits") / DAY_SECONDS).alias("mean_bps"),
        (F.coalesce(billed_bits, F.lit(0.0)) / METERING_INTERVAL_SECONDS).alias(
            "billed_bps"
        ),
        (F.max("bits") / METERING_INTERVAL_SECONDS).alias("peak_bps"),
        max_by_weight("start", "bits").alias("peak_start"),
    )


def broken_links(requests: DataFrame) -> DataFrame:
    """Summarize 404s by path: count, first and last occurrence, top referrer host, and whether a 200 followed."""
    is_error = F.col("status") == 404
    per_host = (
        requests.filter(F.col("status").isin(200, 404) & F.col("path").isNotNull())
        .groupBy("path", F.when(is_error, F.col("referrer_host")).alias("host"))
        .agg(
            F.count_if(is_error).alias("errors"),
            F.min(F.when(is_error, F.col("ts"))).alias("first_error_ts"),
            F.max(F.when(is_error, F.col("ts"))).alias("last_error_ts"),
            F.max(F.when(~is_error, F.col("ts"))).alias("last_success_ts"),
        )
    )
    return (
        per_host.groupBy("path")
        .agg(
            F.sum("errors").alias("errors"),
            F.min("first_error_ts").alias("first_error_ts"),
            F.max("last_error_ts").alias("last_error_ts"),
            max_by_weight("host", F.when(F.col("host") != "", F.col("errors"))).alias(
                "top_referrer_host"
            ),
            F.coalesce(
                F.max("last_success_ts") > F.max("last_error_ts"), F.lit(False)
            ).alias("recovered"),
        )
        .filter(F.col("errors") > 0)
    )


def search_terms(
    log: DataFrame, query_param: str = "q", rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Decode and normalize search terms from referrer URLs, and count hits and unique IPs per host and term."""
    searches = exclude_requests(
        log.filter(F.col("referrer").contains(f"{query_param}=")), rules
    )
    encoded = with_columns_evaluated_once(
        searches, encoded=query_parameter(unquote("referrer"), query_param)
    )
    decoded = with_columns_evaluated_once(encoded, decoded=form_decode("encoded"))
    terms = decoded.withColumn(
        "term", F.trim(F.regexp_replace(ascii_lower("decoded"), " +", " "))
    )
    return (
        with_referrer_host(terms.filter(F.col("term") != ""))
        .groupBy("referrer_host", "term")
        .agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("ips"))
    )
