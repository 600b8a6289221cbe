"""Tests that shards are balanced in size and source mixture, and deterministic for the same rows and seed."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm.sharding import assign_shards, write_shards
from trailgauge.llm.support.ranking import with_position

SCHEMA = "doc_id long, source string"


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_shards_and_their_prefixes_match_source_mixture(spark, audited):
    source_sizes = {
        "hot": 3001,
        "web": 1500,
        None: 400,
        "rare": 9,
        **{f"single {n}": 1 for n in range(3)},
    }
    rows = list(enumerate(Counter(source_sizes).elements()))
    sharded_rows = collect_sorted_rows(assign_shards(create_df(spark, rows, SCHEMA), 8))
    assert_rows_equal([row[:2] for row in sharded_rows], rows)
    assert_balanced_and_contiguous([row[2:] for row in sharded_rows], 8)
    for shard in range(8):
        for prefix_length in (50, len(rows)):
            mixture = Counter(
                source
                for _, source, row_shard, slot in sharded_rows
                if row_shard == shard and slot < prefix_length
            )
            assert all(
                abs(mixture[name] - size * mixture.total() / len(rows)) < 3
                for name, size in source_sizes.items()
            )


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    rows = [(doc_id, "ab"[doc_id % 2]) for doc_id in range(200)]
    baseline = collect_sorted_rows(assign_shards(create_df(spark, rows, SCHEMA), 3))
    configure({"spark.sql.shuffle.partitions": "7"})
    assert (
        collect_sorted_rows(
            assign_shards(create_df(spark, rows[::-1], SCHEMA).repartition(5), 3)
        )
        == baseline
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    assign_shards(create_df(spark, rows, SCHEMA), 3, seed=1)
                )
            )
            & set(baseline)
        )
        < 20
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_distributes_hot_key_across_partitions_and_shards(
    spark, configure, monkeypatch, hot_key
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [(n if n % 2 else hot_key, "web") for n in range(8000)]
    reordered_result = collect_sorted_rows(
        assign_shards(create_df(spark, rows[::-1], SCHEMA).repartition(3), 8)
    )
    partition_sizes = []

    def record_partition_sizes(*args, **kwargs):
        ranked_df = with_position(*args, **kwargs)
        counts_by_partition = (
            ranked_df.groupBy(F.spark_partition_id()).agg(F.count("position")).collect()
        )
        partition_sizes.extend(size for _, size in counts_by_partition)
        return ranked_df

    monkeypatch.setattr("trailgauge.llm.sharding.with_position", record_partition_sizes)
    sharded_rows = collect_sorted_rows(assign_shards(create_df(spark, rows, SCHEMA), 8))
    assert max(partition_sizes) < len(rows) / 4
    assert (
        max(
            Counter(
                shard for key, _, shard, _ in sharded_rows if key == hot_key
            ).values()
        )
        < 600
    )
    assert_balanced_and_contiguous([row[2:] for row in sharded_rows], 8)
    assert sharded_rows == reordered_result


@pytest.mark.parametrize("shards", [2, 8])
def test_assigns_each_edge_case_row_exactly_once(spark, shards):
    rows = [
        (None, None, None),
        (None, None, ""),
        (1, "a", "x" * 2_000_000),
        (2, "a", "y"),
        (2, "a", "y"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, f"{SCHEMA}, text string"))
    sharded_rows = collect_sorted_rows(
        assign_shards(
            docs_df.selectExpr("*", "'old' AS shard", "map(1, 2) AS slot"), shards
        )
    )
    assert_rows_equal(
        [row[:-2] for row in sharded_rows],
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )
    assert_balanced_and_contiguous([row[-2:] for row in sharded_rows], shards)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert_rows_equal(assign_shards(create_df(spark, [], SCHEMA), 8), [])
    with pytest.raises(ValueError):
        assign_shards(create_df(spark, [], SCHEMA), 0)


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        create_df(spark, [(doc_id, "a") for doc_id in range(50)], SCHEMA), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=10)
    for shard in range(2):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*/*.parquet"))
        assert [
            pq.ParquetFile(part_file).read()["slot"].to_pylist()
            for part_file in part_files
        ] == [list(range(start, min(start + 10, 25))) for start in (0, 10, 20)]
