"""Partition n-grams by shard key so that each Spark task processes one trie at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support.arrays import to_list_array, run_bounds, start_offsets
from trailgauge.llm.support.tasks import Batches, Columns, map_groups

_NGRAM_BATCH_SIZE = 2**18


def partition_by_shard(columns: Sequence[np.ndarray], num_shards: int) -> Columns:
    """Return one row per non-empty shard with its id and its slice of each column. The first column holds cell ids."""
    shard_ids = columns[0] % num_shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    bounds = run_bounds(shard_ids[order])
    return [
        shard_ids[order[bounds[:-1]]],
        *[to_list_array(column[order], np.diff(bounds)) for column in columns],
    ]


def salted_shard(num_shards: int, num_blocks: int, ngrams_per_task: int) -> Column:
    """Salt ``shard`` with a multiple of ``num_shards`` to spread skewed shards across several tasks.

    Each row estimates the skew from its own size, assuming every block has that many n-grams for the shard.
    """
    num_tasks = F.floor(F.size("cell").cast("long") * num_blocks / ngrams_per_task) + 1
    return F.col("shard") + F.pmod(F.xxhash64("block", "shard"), num_tasks) * num_shards


def map_shards(
    df: DataFrame,
    num_shards: int,
    func: Callable[[int, Iterator[np.ndarray]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``shard`` and call ``func`` with the unsalted shard id and the group's n-grams in bounded-size batches.

    Each batch is a 2-D array with one row per remaining column of ``df``. Scalar columns are repeated for each n-gram.
    """

    def process_shard(batches: Batches) -> Iterable[Columns]:
        first_batch = next(batches)
        return func(
            first_batch["shard"][0].as_py() % num_shards,
            _iter_ngram_batches(chain([first_batch], batches)),
        )

    return map_groups(df, "shard", process_shard, schema)


def _iter_ngram_batches(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        sizes = batch["cell"].value_lengths().fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(start_offsets(sizes) // _NGRAM_BATCH_SIZE)
        ):
            arrays = [
                (
                    column.flatten().to_numpy()
                    if column.type.num_fields
                    else column.to_numpy().repeat(sizes[start:end])
                )
                for column in batch.drop_columns("shard")
                .slice(start, end - start)
                .columns
            ]
            yield np.array(arrays, np.int64)
