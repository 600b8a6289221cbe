"""Compare nodes that share a bucket when bucket sizes are skewed: most hold one node and a few are very large.

Candidate pairs are never materialized as rows. Buckets are split into tiles of bounded size, and each task compares
the nodes of a tile in memory and emits only a spanning forest of the links it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support.arrays import run_bounds, mix64, split_by
from trailgauge.llm.support.steps import materialize_step
from trailgauge.llm.support.tasks import Batches, Columns, map_tasks
from trailgauge.llm.support.union_find import LINK_SCHEMA, find_roots, spanning_links
from trailgauge.operators.relational import lookup

# Maps a batch of nodes to the bucket, node and weight of every membership.
AssignFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Takes complete tiles and their bounds, and yields pairs of linked row indices in any number of chunks.
CompareFn = Callable[
    [pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

_MEMBERSHIP_DTYPES = {"bucket": "<i8", "node": "<i8", "weight": "<i4"}
_MEMBERSHIPS_PER_BATCH = 2**19


def find_shared_buckets(
    nodes: DataFrame, assign: AssignFn, nodes_per_shard: int = 2**15
) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``weight`` of memberships in buckets with more than one node.

    A node has many memberships, nearly all in singleton buckets, so a row per membership would cost more than the
    comparisons. Instead, memberships are packed into arrays and sharded by bucket, with one task per shard. There is
    one shard per ``nodes_per_shard`` nodes, so task memory does not grow with the table.

    Two members are enough to show that a bucket is shared, so each chunk sends at most two to the bucket's shard.
    The rest are flagged as ``surplus`` and partitioned by node.
    """
    num_shards = nodes.count() // nodes_per_shard + 1

    def group_by_shard(batches: Batches) -> Iterator[Columns]:
        for buckets, members, weights in _iter_sorted_chunks(map(assign, batches)):
            surplus = np.flatnonzero(buckets[2:] == buckets[:-2]) + 2
            targets = mix64(buckets) % num_shards
            targets[surplus] = num_shards + mix64(members[surplus]) % num_shards
            rows = [
                (
                    target % num_shards,
                    target >= num_shards,
                    *[column.tobytes() for column in columns],
                )
                for target, columns in split_by(targets, [buckets, members, weights])
            ]
            yield list(zip(*rows))

    def drop_singleton_buckets(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            is_surplus = batch["surplus"].to_numpy(zero_copy_only=False)
            buffer.append(_decode_memberships(batch, ~is_surplus))
            yield _decode_memberships(batch, is_surplus)
        if buffer:
            buckets, members, weights = map(np.concatenate, zip(*buffer))
            order = np.argsort(buckets)
            same_as_previous = np.concatenate(
                [[False], np.diff(buckets[order]) == 0, [False]]
            )
            shared = order[np.flatnonzero(same_as_previous[:-1] | same_as_previous[1:])]
            yield buckets[shared], members[shared], weights[shared]

    grouped = map_tasks(
        nodes,
        group_by_shard,
        "shard int, surplus boolean, bucket binary, node binary, weight binary",
    )
    partitioned = grouped.repartitionById(num_shards, F.col("shard"))
    return materialize_step(
        map_tasks(
            partitioned, drop_singleton_buckets, "bucket long, node long, weight int"
        )
    )


def link_buckets(
    members: DataFrame,
    compare: CompareFn,
    block_weight: int,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return the connected components, as ``LINK_SCHEMA``, of the links ``compare`` finds within buckets.

    ``details`` supplies any extra columns that ``compare`` needs, keyed by ``node``. A large bucket is first hashed
    into blocks of about ``block_weight``, and nodes are compared within each block. This takes linear time, and because
    each bucket assigns blocks differently, it connects large clusters of near-duplicates. Only the nodes outside the
    bucket's largest component are then compared against all other blocks.
    """

    def find_links(tiles: DataFrame) -> DataFrame:
        return _link_tiles(
            tiles if details is None else tiles.join(details.hint("merge"), "node"),
            compare,
        )

    deduped = materialize_step(_deduplicate_buckets(members, block_weight))
    roots = find_roots(
        find_links(
            deduped.select(
                F.xxhash64("bucket", _block_id("blocks")).alias("tile"), "node"
            )
        )
    )
    large = deduped.filter("blocks > 1")
    return (
        roots
        if large.isEmpty()
        else find_roots(
            roots.union(find_links(assign_comparison_tiles(large, roots, block_weight)))
        )
    )


def assign_comparison_tiles(
    members: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Return ``tile`` and ``node`` rows covering every pair in a bucket, except pairs within its largest component.

    The largest component by weight and the remaining (loose) nodes are hashed into blocks separately. Each tile pairs
    a loose block with any other block.
    """
    labelled = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    weights = labelled.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"))
    largest = F.max(F.struct("weight", "root"))
    block_counts = weights.groupBy("bucket").agg(
        largest["root"].alias("main"),
        F.ceil(largest["weight"] / block_weight).alias("settled"),
        F.ceil((F.sum("weight") - largest["weight"]) / block_weight).alias("loose"),
    )
    is_loose = F.col("root") != F.col("main")
    num_loose = F.col("loose")
    block_id = F.when(is_loose, _block_id("loose")).otherwise(
        num_loose + _block_id("settled")
    )
    other_ids = F.sequence(
        F.lit(0),
        F.when(is_loose, num_loose + F.col("settled")).otherwise(num_loose) - 1,
    )
    paired = lookup(
        labelled, block_counts.filter(num_loose > 0), ["bucket"]
    ).withColumn("other", F.explode(other_ids))
    tile = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return paired.filter(block_id != F.col("other")).select(tile.alias("tile"), "node")


def _iter_sorted_chunks(memberships: Iterator[Columns]) -> Iterator[list[np.ndarray]]:
    buffer, size = [], 0
    for columns in memberships:
        buffer.append(columns)
        size += len(columns[0])
        if size >= _MEMBERSHIPS_PER_BATCH:
            yield _sort_by_bucket(buffer)
            buffer, size = [], 0
    if size:
        yield _sort_by_bucket(buffer)


def _sort_by_bucket(memberships: Sequence[Columns]) -> list[np.ndarray]:
    columns = [
        np.concatenate(parts, dtype=dt)
        for parts, dt in zip(zip(*memberships), _MEMBERSHIP_DTYPES.values())
    ]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _decode_memberships(batch: pa.RecordBatch, rows: np.ndarray) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(batch[name].to_numpy(zero_copy_only=False)[rows]), dtype)
        for name, dtype in _MEMBERSHIP_DTYPES.items()
    ]


def _deduplicate_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Keep one bucket per distinct set of members, and add its block count as ``blocks``."""
    fingerprints = members.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"members_{seed}")
            for seed in (0, 1)
        ],
    )
    unique_buckets = fingerprints.groupBy("blocks", "members_0", "members_1").agg(
        F.min("bucket").alias("bucket")
    )
    return lookup(members, unique_buckets.select("bucket", "blocks"), ["bucket"])


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks_col)


def _link_tiles(tiles: DataFrame, compare: CompareFn) -> DataFrame:
    def link_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _iter_complete_tiles(batches):
            nodes = batch["node"].to_numpy()
            bounds = run_bounds(batch["tile"].to_numpy())
            links = [np.zeros((2, 0), np.int64)]
            num_new_links = 0
            for left, right in compare(batch, bounds):
                links.append((nodes[left], nodes[right]))
                num_new_links += len(left)
                if num_new_links > len(nodes):
                    links = [spanning_links(*np.hstack(links))]
                    num_new_links = 0
            yield spanning_links(*np.hstack(links))

    return map_tasks(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        link_partition,
        LINK_SCHEMA,
    )


def _iter_complete_tiles(batches: Batches) -> Batches:
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_start = run_bounds(batch["tile"].to_numpy())[-2]
        if last_start:
            yield batch[:last_start]
        remainder = batch[last_start:]
    if remainder is not None:
        yield remainder
