"""Approximate traffic metrics from fixed-size, mergeable sketches. Only sketches are shuffled, never raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.columns import sum_or_zero
from trailgauge.operators.web.kpis import rollup_period, with_grand_total
from trailgauge.storage.scratch import materialize

# 2^15 registers or samples per sketch: a standard error of about 0.6%.
SKETCH_LG_K = 15
# Counters per potential heavy hitter. Limits the frequent-items sketch error to a tenth of the threshold.
COUNTERS_PER_ITEM = 30
# Spark's upper limit on the size of a frequent-items sketch.
MAX_COUNTERS = 1_000_000
# Number of per-partition frequent-items sketches combined in each intermediate merge before the final merge.
MERGE_FAN_IN = 512


def daily_address_sketches(requests: DataFrame) -> DataFrame:
    """Return the daily ``requests`` count and a HyperLogLog ``sketch`` of client IPs, excluding robots."""
    # Sketches skip empty strings, so IPs are hashed first.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), SKETCH_LG_K)
    return (
        requests.filter(~F.col("is_robot"))
        .groupBy("day")
        .agg(F.count("*").alias("requests"), sketch.alias("sketch"))
    )


def estimate_unique_ips(sketches: DataFrame) -> DataFrame:
    """Estimate unique IPs per day, per week (starting Monday) and overall, using only :func:`daily_address_sketches`."""
    week_start = F.date_sub("day", F.weekday("day"))
    periods = F.array(
        rollup_period("day", F.col("day").cast("string")),
        rollup_period("week", week_start.cast("string")),
        rollup_period("all"),
    )
    return (
        with_grand_total(sketches.select("requests", "sketch", F.inline(periods)))
        .groupBy("grain", "period")
        .agg(
            sum_or_zero("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_ips"),
        )
    )


def audience_overlap(requests: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of client IPs for each pair of days, using theta sketches.

    The output has one row per pair of days, so its size depends on the date range, not on traffic volume. The self-join
    uses month as the join key: each sketch is shuffled once per later month and paired with its days within the task.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("ip"), SKETCH_LG_K)
    sketches = materialize(
        requests.filter(~F.col("is_robot")).groupBy("day").agg(sketch.alias("sketch"))
    )
    daily_sketches = sketches.withColumn("month", F.trunc("day", "month"))
    month_lookup = daily_sketches.agg(F.collect_set("month").alias("months")).select(
        F.explode("months").alias("month"), "months"
    )
    left_sketches = daily_sketches.join(month_lookup, "month").select(
        F.col("day").alias("day_a"),
        F.col("sketch").alias("sketch_a"),
        F.explode(
            F.filter("months", lambda other_month: other_month >= F.col("month"))
        ).alias("month_b"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    day_pairs = left_sketches.join(
        daily_sketches.toDF("day_b", "sketch_b", "month_b"), "month_b"
    ).filter("day_a < day_b")
    return day_pairs.select(
        "day_a",
        "day_b",
        union_size.alias("either_ips"),
        F.least(intersection_size, union_size).alias("both_ips"),
    )


def heavy_hitters(
    requests: DataFrame,
    dimensions: Sequence[str] = ("ip", "path", "referrer_host"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return each dimension's values that account for at least ``min_share`` of requests, with estimated ``hits``.

    Counts are never underestimated, so there are no false negatives, but values just below the threshold may be included.
    Sketch size grows as ``min_share`` decreases. Raises ``ValueError`` if ``min_share`` is outside the supported range.
    """
    if not COUNTERS_PER_ITEM / MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {COUNTERS_PER_ITEM / MAX_COUNTERS} and 1"
        )
    num_counters = round(COUNTERS_PER_ITEM / min_share)
    dimension_values = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(name).alias("item"))
            for name in dimensions
        ]
    )
    partial_sketches = (
        requests.select(
            F.floor(F.spark_partition_id() / MERGE_FAN_IN).alias("merge_group"),
            F.inline(dimension_values),
        )
        .groupBy("dimension", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("summary"),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
    )
    max_candidates = 2 * math.ceil(1 / min_share)
    return (
        merged_sketches.select(
            "dimension",
            "n",
            F.inline(F.expr(f"approx_top_k_estimate(summary, {max_candidates})")),
        )
        .filter(F.col("item").isNotNull() & (F.col("count") / F.col("n") >= min_share))
        .select("dimension", "item", F.col("count").alias("hits"))
    )
