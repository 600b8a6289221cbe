"""Tests for multi-probe LSH nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import queries
from trailgauge.llm.neighbours import HashTable, SearchSettings, find_nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def check_against_brute_force(result, vectors, query_ids, k):
    """Assert that the returned neighbours have exact ranks and scores, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        neighbours = sorted(row[1:] for row in result if row[0] == query_id)
        ids = [vec_id for _, vec_id, _ in neighbours]
        assert [rank for rank, *_ in neighbours] == list(range(1, k + 1))
        assert ids == sorted(
            set(ids) - {query_id},
            key=lambda vec_id: (-round(scores[vec_id], 9), vec_id),
        )
        assert [score for *_, score in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        hits += (scores[ids] >= np.sort(np.delete(scores, query_id))[-k] - 1e-12).sum()
    return hits / len(result)


def test_probes_are_ordered_by_estimated_success_probability():
    np_rng = np.random.default_rng(0)
    hash_table = HashTable.draw(8, 1.0, 5, np_rng)
    query = np_rng.normal(size=(1, 8))
    projection = (
        query[0] / np.linalg.norm(query) @ hash_table.projections[:-1]
        + hash_table.shifts
    )
    bucket_offsets = projection % 1

    def score_perturbation(deltas):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(deltas, bucket_offsets)
        )

    best_perturbations = sorted(product((-1, 0, 1), repeat=5), key=score_perturbation)[
        :40
    ]
    expected = (
        np.floor(projection).astype(int) + best_perturbations
    ) @ hash_table.multipliers
    assert hash_table.probes(query, 40)[0].tolist() == expected.tolist()


def test_recall_with_varying_norms_duplicate_vectors_and_many_cells(spark):
    np_rng = np.random.default_rng(1)
    vectors = (
        np_rng.normal(size=(3000, 16)) * np_rng.uniform(0.5, 2, (3000, 1))
    ).astype(np.float32)
    vectors[1::3] = vectors[1]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        10,
        SearchSettings(cell_components=16 * 300),
    )
    assert (
        check_against_brute_force(
            collect_sorted_rows(result_df),
            vectors.astype(float),
            range(0, 3000, 10),
            10,
        )
        >= 0.9
    )


def test_falls_back_to_brute_force_when_probes_find_too_few_candidates(
    spark, tiny_batches
):
    vectors = np.random.default_rng(2).normal(size=(400, 8)).astype(np.float32)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    low_recall_settings = SearchSettings(
        recall=0.01, tables=1, max_probes=1, cell_components=800
    )
    result = collect_sorted_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 5"), 300, low_recall_settings
        )
    )
    assert check_against_brute_force(result, vectors.astype(float), range(5), 300) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (2, [1, 1]),
        (1, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
        [9, 9, 9],
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
            SCHEMA,
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_rows_equal(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert_rows_equal(
        find_nearest_neighbours(
            create_df(spark, rows, SCHEMA), create_df(spark, rows, SCHEMA), 5
        ),
        [],
    )


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    rows = sorted(
        collect_sorted_rows(
            queries.load_table(spark, sample_dir, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    vectors = np.array([vector for _, vector in rows])
    result = collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir))
    assert (
        check_against_brute_force(result, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
