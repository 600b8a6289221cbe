"""Shuffle a corpus into shards stratified by source, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support.ranking import uniform, with_position
from trailgauge.llm.support.steps import materialize_step
from trailgauge.operators.relational import lookup
from trailgauge.storage import files


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, both zero-based and contiguous, by stratified interleaving.

    Rows are ranked within each ``source_col`` value by a seeded hash of ``key_col``. A global sort on rank divided by
    source size interleaves the sources evenly, and the result is split into ``num_shards`` ranges whose sizes differ
    by at most one. Each shard and each slot range therefore matches the source mix. No source is sorted in one task.

    Every row is assigned once, including duplicates, regardless of its other columns. A null source is its own stratum.
    Rows with duplicate or null keys within a source are distributed like any others; the seed determines their
    positions, but not which row gets which. With fewer rows than shards, some shards stay empty. Existing ``shard`` and
    ``slot`` columns are replaced and all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = df.select(
        F.xxhash64(F.lit(seed), source_col).alias("stratum"),
        uniform(F.lit(seed), key_col).alias("draw"),
        F.struct("*").alias("row"),
    )
    # Give each source its own offset; otherwise all small sources would cluster on the same few fractional ranks.
    fractional_rank = (F.col("position") + uniform("stratum")) / F.col("group_size")
    numbered_df = with_position(_rehash_duplicates(hashed_df), ["stratum"], "draw")
    ranked_df = numbered_df.select("stratum", fractional_rank.alias("fraction"), "row")
    # Materialize the ranks so that tie-breaking stays stable if a downstream task is retried.
    interleaved_df = with_position(
        materialize_step(ranked_df), [], "fraction", ties=["stratum"]
    )
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"position * {num_shards} div group_size")
    )
    slot = F.col("position") - F.expr(
        f"(shard * group_size + {num_shards - 1}) div {num_shards}"
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Atomically write the result of :func:`assign_shards` as Parquet to a new ``output_dir``.

    Each ``shard=S/part=P`` partition holds the next ``rows_per_file`` slots in order, parallelizing large shard writes.
    """
    partitioned_df = sharded_df.withColumn(
        "part", F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    with files.publishing(sharded_df.sparkSession, output_dir) as staging_dir:
        partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
            "shard", "part"
        ).parquet(staging_dir)


def _rehash_duplicates(hashed_df: DataFrame) -> DataFrame:
    """Salt duplicate ``draw`` values with their row number in the group, so they are not all ranked in one task."""
    key_cols = ["stratum", "draw"]
    duplicates_df = materialize_step(
        hashed_df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    if duplicates_df.isEmpty():
        return hashed_df
    tiebreaker = uniform(F.monotonically_increasing_id())
    flagged_df = materialize_step(
        lookup(hashed_df, duplicates_df, key_cols, "left").withColumn("lot", tiebreaker)
    )
    rehashed_df = with_position(
        flagged_df.filter("copies > 1"), key_cols, "lot"
    ).withColumn("draw", uniform("draw", "position"))
    return (
        flagged_df.filter("copies IS NULL")
        .select(hashed_df.columns)
        .union(rehashed_df.select(hashed_df.columns))
    )
