"""Generic relational operations that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.columns import ColumnOrName, sum_or_zero
from trailgauge.session import get_shuffle_partitions
from trailgauge.storage.scratch import materialize

COPIES_PER_CHUNK = 10_000
# Shards are hash-partitioned downstream, so several shards per task balance the load better.
SHARDS_PER_TASK = 4


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys`` (``inner`` or ``left``), allowing for skewed join keys in ``rows``.

    There is no broadcast hint: Spark broadcasts ``table`` only if its size is under the session's threshold, and
    otherwise shuffles and splits the skewed partitions. Skew join optimization requires that both sides come directly
    from a shuffle and that no downstream step relies on the join's partitioning, which a table just aggregated by
    ``keys`` would prevent. Null-safe join keys are hashed differently, so both conditions always hold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def repeat_rows_with_index(
    rows: DataFrame, count_col: str, index_col: str
) -> DataFrame:
    """Explode each row into ``count_col`` (at least 1) copies, with a 1-based index in ``index_col``.

    Large counts are split into chunks and repartitioned across tasks before they are exploded.
    """
    chunks = rows.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(COPIES_PER_CHUNK))),
    )
    last_index = F.least(F.col(count_col), F.col("_first") + (COPIES_PER_CHUNK - 1))
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn(
        index_col, F.explode(F.sequence("_first", last_index))
    ).drop(count_col, "_first")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat rows like :func:`repeat_rows_with_index`, without the index column."""
    return repeat_rows_with_index(rows, count_col, "_copy").drop("_copy")


def totals_for_labels(
    rows: DataFrame, label_col: str, labels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by ``label_col``, zero-filling any of ``labels`` missing from the input."""
    expected_labels = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    padded = rows.select(label_col, *measures).unionByName(
        expected_labels, allowMissingColumns=True
    )
    return padded.groupBy(label_col).agg(
        *[sum_or_zero(measure).alias(measure) for measure in measures]
    )


def with_range_shards(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows into equal shards regardless of skew, adding a ``_shard`` ID non-decreasing in ``order``.

    Range boundaries are sampled, so the result is materialized to keep them consistent for all downstream steps.
    """
    partitioned = rows.repartitionByRange(
        SHARDS_PER_TASK * get_shuffle_partitions(rows.sparkSession), *order
    )
    return materialize(partitioned.withColumn("_shard", F.spark_partition_id()))


def rank_all(
    rows: DataFrame,
    keys: Sequence[str],
    count_col: str,
    tiebreak_col: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank all rows per key from 1, by descending ``count_col`` and then ``tiebreak_col``.

    To avoid sorting a whole key in one task, each range shard is ranked independently and offset by the row counts
    of the preceding shards.
    """
    shard_keys = [*keys, "_shard"]
    order = [F.desc(count_col), tiebreak_col]
    sharded = with_range_shards(rows, [*keys, *order])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_sizes = sharded.groupBy(*shard_keys).agg(F.count("*").alias("_size"))
    offsets = shard_sizes.select(
        *shard_keys,
        F.coalesce(F.sum("_size").over(preceding_window), F.lit(0)).alias("_offset"),
    )
    ranked = sharded.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*shard_keys).orderBy(*order))
    )
    return (
        lookup(ranked, offsets, shard_keys)
        .withColumn(rank_col, F.col("_offset") + F.col(rank_col))
        .drop("_shard", "_offset")
    )
