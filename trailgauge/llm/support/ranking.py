"""Row numbering for groups of any size, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 16


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def with_position(
    rows: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``group_size`` and each row's zero-based ``position`` within its group, ordered by ``fraction_col``.

    ``group_cols`` must be non-null and ``fraction_col`` uniformly distributed over [0, 1]. Equal-width ranges then hold
    equal shares of a group, so each range is numbered in its own task and offset by the sizes of the preceding ranges.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    range_keys = [*group_cols, "_range"]
    binned = rows.withColumn("_range", F.floor(F.col(fraction_col) * num_ranges))
    running_window = Window.partitionBy(*group_cols).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes = binned.groupBy(*range_keys).agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        *range_keys,
        (F.sum("_size").over(running_window) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(*range_keys).orderBy(fraction_col, *ties)
        )
        - 1
    )
    return (
        binned.join(offsets, range_keys)
        .withColumn("position", F.col("_offset") + row_index)
        .drop("_range", "_offset")
    )
