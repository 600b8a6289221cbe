"""Tests for the shared helpers against pure-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import brute_force_components
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm.support import arrays, buckets, text
from trailgauge.llm.support.ranking import uniform, with_position
from trailgauge.llm.support.union_find import LINK_SCHEMA, find_roots, spanning_links

many_examples = settings(max_examples=100)


def expected_roots(edges):
    components = brute_force_components(
        [node for edge in edges for node in edge],
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@many_examples
@given(st.lists(st.lists(st.integers(1, 9), max_size=20), min_size=1))
def test_windows_cover_each_sequence_without_crossing_boundaries(sequences):
    flat_values = np.array(sum(sequences, []), int)
    lengths = np.array([len(values) for values in sequences])
    windows, counts, offsets = arrays.covering_windows(flat_values, lengths, 5, 3, 0)
    covered = defaultdict(set)
    for window, seq_index, offset in zip(
        windows.tolist(), arrays.sequence_indices(counts), offsets
    ):
        assert window == (sequences[seq_index] + [0] * 5)[offset : offset + 5]
        covered[seq_index].update(range(offset, offset + 5))
    assert all(
        covered[seq_index] >= set(range(length))
        for seq_index, length in enumerate(lengths)
    )


@many_examples
@given(st.lists(st.text("ab é𠀋\t\x1c\0", max_size=9), min_size=1))
def test_words_and_shingles_match_per_text_reference(texts):
    words, counts = text.split_words(
        *text.text_bytes(pa.array(["sliced off", *texts])[1:])
    )
    assert arrays.to_list_array(words, counts).to_pylist() == [
        value.encode().split() for value in texts
    ]

    hashes, counts = text.character_shingles(texts, 3)
    shingles = [
        value[start : start + 3]
        for value in texts
        for start in range(max(len(value) - 2, 1))
    ]
    assert counts.sum() == len(shingles)
    assert (
        len(set(hashes))
        == len(set(shingles))
        == len(set(zip(hashes, shingles, strict=True)))
    )


@many_examples
@given(st.lists(st.text("ab é𠀋\0", max_size=20), min_size=1), st.integers(1, 13))
def test_shingle_hashes_match_polynomial_hash_for_any_width(texts, width):
    padded = [value.ljust(width, "\n") for value in texts]
    shingles = [
        value[start : start + width]
        for value in padded
        for start in range(len(value) - width + 1)
    ]
    base = int(arrays.GOLDEN_GAMMA)
    polynomial_hashes = [
        sum(ord(char) * base**power for power, char in enumerate(shingle[::-1])) % 2**64
        for shingle in shingles
    ]
    assert (
        text.character_shingles(texts, width)[0].tolist()
        == arrays.mix64(np.array(polynomial_hashes, np.uint64)).tolist()
    )


@many_examples
@given(st.sets(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_spanning_links_point_to_smallest_node_in_component(edges):
    nodes, roots = spanning_links(*np.array(list(edges), int).reshape(-1, 2).T)
    assert_rows_equal(zip(nodes.tolist(), roots.tolist()), expected_roots(edges))


def test_merges_components_across_partitions(spark, rng, tiny_batches):
    chain = rng.sample(range(-100, 100), 120)
    edges = {
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(501, 560)],
        (900, 901),
        (950, 950),
    }
    assert_rows_equal(
        find_roots(
            create_df(spark, edges, LINK_SCHEMA).repartition(4), links_per_task=20
        ),
        expected_roots(edges),
    )


def test_splits_skewed_bucket_into_small_tiles_without_losing_pairs(
    spark, tiny_batches
):
    def assign_buckets(batch):
        nodes = batch["id"].to_numpy()
        return (
            np.where(nodes < 100, -1, np.where(nodes < 120, nodes // 2, nodes)),
            nodes,
            np.ones_like(nodes),
        )

    members_df = buckets.find_shared_buckets(spark.range(300), assign_buckets)
    assert sorted(node for _, node, _ in collect_sorted_rows(members_df)) == list(
        range(120)
    )
    tiles = defaultdict(list)
    roots_df = create_df(spark, [(node, 30) for node in range(31, 100)], LINK_SCHEMA)
    for tile, node in collect_sorted_rows(
        buckets.assign_comparison_tiles(members_df, roots_df, block_weight=10)
    ):
        tiles[tile].append(node)
    assert max(map(len, tiles.values())) < 40
    candidate_pairs = {
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    }
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(range(100), 2) if a < 30
    } | {(n, n + 1) for n in range(100, 120, 2)}

    single_component_df = create_df(
        spark, [(node, 0) for node in range(1, 120)], LINK_SCHEMA
    )
    assert_rows_equal(
        buckets.assign_comparison_tiles(
            members_df, single_component_df, block_weight=10
        ),
        [],
    )


def test_finds_shared_buckets_without_exploding_memberships(spark, monkeypatch):
    keys = np.random.default_rng(7).integers(
        -(10**5), 10**5, (25_000, 16)
    ) * 16 + np.arange(16)
    keys[::3, 0] = 0

    def assign_buckets(batch):
        nodes = batch["id"].to_numpy()
        return keys[nodes].ravel(), nodes.repeat(16), nodes.repeat(16) % 9

    def map_tasks_spy(*args):
        intermediate_dfs.append(original_map_tasks(*args))
        return intermediate_dfs[-1]

    intermediate_dfs = []
    original_map_tasks = buckets.map_tasks
    monkeypatch.setattr(buckets, "map_tasks", map_tasks_spy)
    bucket_sizes = Counter(keys.ravel().tolist())
    nodes_df = spark.range(len(keys), numPartitions=2)
    expected = [
        (key, node, node % 9)
        for node, row in enumerate(keys.tolist())
        for key in row
        if bucket_sizes[key] > 1
    ]
    assert_rows_equal(buckets.find_shared_buckets(nodes_df, assign_buckets), expected)
    assert intermediate_dfs[0].count() < 100
    assert_rows_equal(
        buckets.find_shared_buckets(nodes_df, assign_buckets, nodes_per_shard=3000),
        expected,
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(intermediate_dfs[-1].select(F.spark_partition_id()))
            ).values()
        )
        < len(expected) / 8
    )


def test_distributes_row_numbering_of_single_group_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    single_group_df = spark.range(20_000).select(
        F.lit(1).alias("group"), uniform("id").alias("draw")
    )
    rows = sorted(
        collect_sorted_rows(
            with_position(single_group_df, ["group"], "draw").select(
                "draw", "position", F.spark_partition_id()
            )
        )
    )
    assert [position for _, position, _ in rows] == list(range(20_000))
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 3000
