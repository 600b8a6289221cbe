"""Skew-safe operations on per-key time series that avoid processing a key's full history in one task.

A window partitioned only by subscriber or IP would send a placeholder ID or a proxy, which can account for a third
of all rows, through a single sort. These operators partition by time bucket as well and differ in how they handle
bucket boundaries. Callers pre-aggregate duplicate rows, so bucket size does not depend on traffic volume.
All operators expect the event time in a ``ts`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    DAY_SECONDS,
    epoch_seconds,
    seconds_between,
    time_bucket,
)
from trailgauge.operators.relational import lookup, with_range_shards
from trailgauge.storage.scratch import materialize

# Hot keys are detected by sampling; a key at the threshold contributes about this many rows to the sample.
SAMPLES_PER_HOT_KEY = 32


def overlapping_buckets(
    rows: DataFrame, bucket_seconds: int, *, before: int = 0, after: int = 0
) -> DataFrame:
    """Add ``bucket`` and ``is_own``, padding each bucket with rows up to ``before`` and ``after`` seconds outside it.

    A window partitioned by bucket then has that much lookback and lookahead for the bucket's own rows. Filter on
    ``is_own`` afterwards to drop the replicated rows.
    """
    ts_seconds = epoch_seconds("ts")
    buckets = F.sequence(
        F.floor((ts_seconds - after) / bucket_seconds),
        F.floor((ts_seconds + before) / bucket_seconds),
    )
    replicated = rows.withColumn("bucket", F.explode(buckets))
    return replicated.withColumn(
        "is_own", F.col("bucket") == time_bucket("ts", bucket_seconds)
    )


def with_following(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    names: Sequence[str] = ("next",),
    *,
    reach: int | None = None,
    bucket_seconds: int = DAY_SECONDS,
    crowd_rows: int | None = None,
) -> DataFrame:
    """Add one struct of ``columns`` per name in ``names``: the key's lead at offset 1, 2 and so on, or null.

    ``order`` must start with ``ts`` and be unique within a key. Limiting the lookahead to ``reach`` seconds needs only
    one shuffle, but rows further ahead may be returned as null. Without ``reach``, the first and last rows of each
    bucket go through a second, much smaller window that resolves leads across bucket boundaries.

    Pass ``crowd_rows`` as a hot-key threshold if a key's row count per timestamp is unbounded. Buckets with roughly
    that many rows or more are then range-partitioned by ``order`` across all tasks, at the cost of a scratch table.
    The threshold does not affect the result.
    """

    def add_leads(df: DataFrame, *partition_cols: str) -> DataFrame:
        # Apply lead per field: a struct passed to lead would be built before the shuffle, shuffling each row twice.
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        leads, structs = {}, {}
        for offset, name in enumerate(names, start=1):
            leads |= {
                f"_{name}_{field}": F.lead(field, offset).over(window)
                for field in ("ts", *columns)
            }
            fields = [F.col(f"_{name}_{field}").alias(field) for field in columns]
            structs[name] = F.when(F.col(f"_{name}_ts").isNotNull(), F.struct(*fields))
        return df.withColumns(leads).withColumns(structs).drop(*leads)

    bucket = time_bucket("ts", bucket_seconds)
    partition_keys = ["_bucket", *keys]
    hot_keys = None
    if crowd_rows:
        rows = materialize(rows)
        hot_keys = _find_hot_keys(
            rows.withColumn("_bucket", bucket), partition_keys, order, crowd_rows
        )
    if reach is not None and hot_keys is None:
        replicated = overlapping_buckets(rows, bucket_seconds, after=reach)
        return (
            add_leads(replicated, "bucket", *keys)
            .filter("is_own")
            .drop("bucket", "is_own")
        )

    bucketed = rows.withColumn("_bucket", bucket)
    if hot_keys is not None:
        flagged = lookup(
            bucketed, hot_keys.withColumn("_shard", F.lit(0)), partition_keys, "left"
        )
        sharded = with_range_shards(
            flagged.filter("_shard IS NOT NULL"), [*keys, *order]
        )
        bucketed = flagged.filter("_shard IS NULL").unionByName(sharded)
        partition_keys = [*partition_keys, "_shard"]
    numbered = bucketed.withColumn(
        "_number",
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order)),
    )
    local_leads = (
        add_leads(numbered, *partition_keys)
        .withColumn("_is_tail", F.col(names[-1]).isNull())
        .drop("_bucket", "_shard")
    )
    boundary_leads = add_leads(
        local_leads.filter(f"_number <= {len(names)} OR _is_tail"), *keys
    ).filter("_is_tail")
    return (
        local_leads.filter("NOT _is_tail")
        .unionByName(boundary_leads)
        .drop("_number", "_is_tail")
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], crowd_rows: int
) -> DataFrame | None:
    """Return the ``keys`` estimated to have at least ``crowd_rows`` rows, or ``None`` if there are none."""
    sample_interval = max(crowd_rows // SAMPLES_PER_HOT_KEY, 1)
    sample_counts = (
        rows.filter(F.pmod(F.xxhash64(*keys, *order), sample_interval) == 0)
        .groupBy(*keys)
        .count()
    )
    hot_keys = sample_counts.filter(
        F.col("count") * sample_interval >= crowd_rows
    ).drop("count")
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def as_spans(rows: DataFrame) -> DataFrame:
    """Convert each row to a zero-length span with ``start_ts`` and ``end_ts`` set to ``ts``."""
    return rows.withColumns({"start_ts": F.col("ts"), "end_ts": F.col("ts")})


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    max_gap: int,
) -> DataFrame:
    """Merge spans (``start_ts``, ``end_ts``) at most ``max_gap`` seconds apart, and compute ``aggregates`` for each.

    Spans may overlap. All spans of a key are processed in one task, so ``keys`` or an upstream aggregation must bound
    their number.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = prev_max_end.isNull() | (
        seconds_between(prev_max_end, "start_ts") > max_gap
    )
    return (
        spans.withColumn("_opens_at", F.when(is_new_span, F.col("start_ts")))
        .withColumn("_opened_at", F.max("_opens_at").over(window))
        .groupBy(*keys, "_opened_at")
        .agg(
            F.max("end_ts").alias("end_ts"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .withColumnRenamed("_opened_at", "start_ts")
    )


def collapse_runs(
    spans: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    max_gap: int | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge consecutive spans with the same ``value_col`` unless they are more than ``max_gap`` seconds apart.

    Spans must not overlap. The result has ``keys``, ``start_ts``, ``end_ts``, ``value_col``, the totals of the count
    columns in ``sums``, and ``next_start_ts``, the start of the key's next run. Runs are computed per day first. Only
    a day's first and last run can cross a day boundary, so only those are compared across days.
    """
    bucketed = spans.withColumns(
        {
            "_bucket": time_bucket("start_ts", DAY_SECONDS),
            "_may_continue": F.lit(True),
            "next_start_ts": F.lit(None),
        }
    )
    daily_runs = _compute_runs(
        bucketed, ["_bucket", *keys], value_col, max_gap, sums
    ).drop("_bucket")
    is_boundary = F.col("_may_continue") | F.col("next_start_ts").isNull()
    boundary_runs = _compute_runs(
        daily_runs.filter(is_boundary), keys, value_col, max_gap, sums
    )
    return (
        daily_runs.filter(~is_boundary).unionByName(boundary_runs).drop("_may_continue")
    )


def _compute_runs(
    spans: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap: int | None,
    sums: Sequence[str],
) -> DataFrame:
    """Collapse spans into runs within ``keys``.

    A span can merge with the previous one only if ``_may_continue`` is set. In the output, that flag marks each key's
    first run. A run is represented by its last span, and its totals are differences of running totals, which needs
    one sort and no aggregation.
    """
    window = Window.partitionBy(*keys).orderBy("end_ts")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    next_start = F.lead("start_ts").over(window)
    run_continues = F.lead("_may_continue").over(window) & F.lead(value_col).over(
        window
    ).eqNullSafe(F.col(value_col))
    if max_gap is not None:
        run_continues &= seconds_between("end_ts", next_start) <= max_gap
    run_ends = spans.withColumns(
        {
            "_goes_on": run_continues,
            "_following_start": next_start,
            "_first_start": F.first("start_ts").over(cumulative_window),
            **{name: F.sum(name).over(cumulative_window) for name in sums},
        }
    ).filter("_goes_on IS NOT TRUE")

    run_start = F.lag("_following_start").over(window)
    return run_ends.select(
        *keys,
        F.coalesce(run_start, "_first_start").alias("start_ts"),
        "end_ts",
        value_col,
        *[(F.col(name) - F.lag(name, 1, 0).over(window)).alias(name) for name in sums],
        F.coalesce("next_start_ts", "_following_start").alias("next_start_ts"),
        run_start.isNull().alias("_may_continue"),
    )
