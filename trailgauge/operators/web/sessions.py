"""Sessionization and clickstream analysis. A visitor is identified by IP and user agent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    seconds_between,
    time_bucket,
)
from trailgauge.functions.columns import sum_or_zero
from trailgauge.operators import markov
from trailgauge.operators.relational import lookup
from trailgauge.operators.sequences import as_spans, merge_spans, overlapping_buckets
from trailgauge.storage.scratch import materialize

VISITOR = ("ip", "user_agent")
IDLE_SECONDS = 30 * MINUTE_SECONDS
# Static assets load automatically with a page, so they do not count as navigation.
ASSET_PATTERN = r"(?i)\.(?:css|js|png|jpg|gif|ico)\z"
# A proxy or scanner can request any number of distinct pages at once, so time buckets are also split by row count.
CLICK_BUCKETING = {"bucket_seconds": HOUR_SECONDS, "crowd_rows": 20_000}


def _pre_aggregate_spans(
    spans: DataFrame, idle_seconds: int, *keys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate a visitor's spans that start in the same ``idle_seconds`` bucket, as they always share a session."""
    return spans.groupBy(
        time_bucket("start_ts", idle_seconds).alias("period"), *VISITOR, *keys
    ).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )


def sessionize(
    spans: DataFrame, idle_seconds: int = IDLE_SECONDS, **aggregates: Column
) -> DataFrame:
    """Merge each visitor's spans (single page views or existing sessions) into sessions.

    ``aggregates`` must support re-aggregation, like sum and min. They are applied first per time bucket, which leaves
    at most one row per ``idle_seconds`` for even the busiest visitor, and then per session.
    """
    return merge_spans(
        _pre_aggregate_spans(spans, idle_seconds, **aggregates),
        VISITOR,
        aggregates,
        max_gap=idle_seconds,
    )


def page_view_spans(requests: DataFrame) -> DataFrame:
    """Convert each page view to a single-view session span."""
    return as_spans(requests.filter("is_page_view")).withColumn("page_views", F.lit(1))


def web_sessions(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return one row per session, with its page views, distinct path count and bytes served."""
    measures = {"page_views": F.sum("page_views"), "bytes": F.sum("bytes")}
    path_spans = materialize(
        _pre_aggregate_spans(
            page_view_spans(requests), idle_seconds, "path", **measures
        )
    )
    # A proxy's session can be unbounded, so count distinct paths with a join and shuffle instead of collecting a set.
    buckets = F.sequence(
        time_bucket("start_ts", idle_seconds), time_bucket("end_ts", idle_seconds)
    )
    sessions = sessionize(path_spans, idle_seconds).withColumn(
        "period", F.explode(buckets)
    )
    return (
        lookup(path_spans.drop("start_ts", "end_ts"), sessions, ["period", *VISITOR])
        .groupBy(*VISITOR, "start_ts", "end_ts")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.count_distinct("path").alias("paths"),
            sum_or_zero("bytes").alias("bytes_served"),
        )
    )


def session_sources(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Aggregate sessions, bounces, mean page depth and mean duration by the first page view's referrer host."""
    views = page_view_spans(requests).withColumn(
        "landing", F.struct("ts", "referrer_host")
    )
    sessions = sessionize(
        views, idle_seconds, page_views=F.sum("page_views"), landing=F.min("landing")
    )
    return sessions.groupBy("landing.referrer_host").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("page_views") == 1).alias("bounces"),
        F.avg("page_views").alias("mean_page_views"),
        F.avg(seconds_between("start_ts", "end_ts")).alias("mean_seconds"),
    )


def _is_page() -> Column:
    return ~F.col("path").rlike(ASSET_PATTERN)


def landing_exit_pages(
    requests: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Count landings, exits and single-page sessions (``lone_views``) per page."""
    pages = page_view_spans(requests).withColumns(
        {
            "pages": F.when(_is_page(), 1),
            **dict.fromkeys(
                ["landing", "exit"], F.when(_is_page(), F.struct("ts", "path"))
            ),
        }
    )
    sessions = sessionize(
        pages,
        idle_seconds,
        pages=F.sum("pages"),
        landing=F.min("landing"),
        exit=F.max("exit"),
    )
    landing_exit_paths = F.posexplode(F.array("landing.path", "exit.path")).alias(
        "end", "path"
    )
    is_landing = F.col("end") == 0
    return (
        sessions.filter("pages > 0")
        .select("pages", landing_exit_paths)
        .groupBy("path")
        .agg(
            F.count_if(is_landing).alias("landings"),
            F.count_if(~is_landing).alias("exits"),
            F.count_if(is_landing & (F.col("pages") == 1)).alias("lone_views"),
        )
    )


def _page_transitions(requests: DataFrame, idle_seconds: int) -> DataFrame:
    """Return in-session transitions from ``path`` to ``next_path``, with ``weight`` and duration in ``seconds``."""
    pages = requests.filter(F.col("is_page_view") & _is_page())
    event_counts = markov.count_duplicates(pages, VISITOR, "path")
    pairs = markov.pair_consecutive_events(
        event_counts, VISITOR, "path", **CLICK_BUCKETING
    )
    return pairs.withColumn("seconds", seconds_between("ts", "next_ts")).filter(
        F.col("seconds") <= idle_seconds
    )


def top_next_pages(
    requests: DataFrame, k: int = 3, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return each page's ``k`` most frequent next pages within a session."""
    counts = markov.count_transitions(
        _page_transitions(requests, idle_seconds), ["path"], "next_path"
    )
    return markov.top_transitions(counts, ["path"], "next_path", k)


def time_on_page(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Compute dwell time per page, measured until the visitor's next page view.

    The last page of a session has no measurable duration and is excluded. The median is exact, and cheap even for the
    busiest page because durations are whole seconds bounded by ``idle_seconds``.
    """
    duration_counts = markov.count_transitions(
        _page_transitions(requests, idle_seconds), ["path"], "seconds"
    )
    return duration_counts.groupBy("path").agg(
        F.sum("cnt").alias("timed_views"),
        F.sum(F.col("seconds") * F.col("cnt")).alias("total_seconds"),
        F.percentile("seconds", 0.5, F.col("cnt")).alias("median_seconds"),
    )


def conversion_funnel(
    requests: DataFrame, steps: Sequence[str], max_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Count the ``visitors`` reaching each ``step`` per ``day``, and their ``share`` of those who entered the funnel.

    A step is a successful non-robot request whose path starts with the corresponding prefix in ``steps``. Every first
    step starts an attempt, attributed to that day. Each subsequent step must occur strictly after the previous one and
    within ``max_seconds`` of the start. The latest start always leaves the most time, so one running maximum per step
    tracks all of a visitor's attempts at once, over at most one row per step and second of a day.
    """
    step_numbers = range(1, len(steps) + 1)
    matched_steps = F.array(
        *[
            F.when(F.col("path").startswith(prefix), step)
            for step, prefix in zip(step_numbers, steps)
        ]
    )
    valid_requests = requests.filter(
        ~F.col("is_robot") & (F.coalesce("status", F.lit(200)) < 400)
    )
    events = valid_requests.select(
        *VISITOR, "ts", F.explode(F.array_compact(matched_steps)).alias("step")
    ).distinct()

    cumulative_window = Window.partitionBy("bucket", *VISITOR).orderBy(
        "ts", F.desc("step")
    )
    attempt_start = F.when(F.col("is_own") & (F.col("step") == 1), F.col("ts"))
    attempts = overlapping_buckets(events, DAY_SECONDS, after=max_seconds).withColumn(
        "began", attempt_start
    )
    for step in step_numbers[1:]:
        latest_start = F.max(F.when(F.col("step") == step - 1, F.col("began"))).over(
            cumulative_window
        )
        attempts = attempts.withColumn(
            "began",
            F.when(F.col("step") == step, latest_start).otherwise(F.col("began")),
        )

    qualifying_events = attempts.filter(seconds_between("began", "ts") <= max_seconds)
    furthest_steps = qualifying_events.groupBy("bucket", *VISITOR).agg(
        F.max("step").alias("step")
    )
    step_counts = F.array(
        *[F.count_if(F.col("step") >= step) for step in step_numbers]
    ).alias("counts")
    daily = furthest_steps.groupBy(
        F.date_from_unix_date(F.col("bucket").cast("int")).alias("day")
    ).agg(step_counts)
    exploded = daily.select("*", F.posexplode("counts").alias("position", "visitors"))
    return exploded.selectExpr(
        "day", "position + 1 AS step", "visitors", "visitors / counts[0] AS share"
    )
