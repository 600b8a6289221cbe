"""Tests that the set similarity join finds every qualifying pair without a candidate explosion on frequent items."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import create_df, collect_sorted_rows
from trailgauge.operators.movement.patterns import similar_subscribers
from trailgauge.operators.overlap import find_shared_items


def search(spark, sets, **thresholds):
    members = create_df(
        spark,
        [(owner, item) for owner, items in sets.items() for item in items],
        "owner int, item int",
    )
    shared_items = defaultdict(list)
    for a, b, size_sum, item in collect_sorted_rows(
        find_shared_items(members, **thresholds)
    ):
        assert size_sum == len(sets[a]) + len(sets[b])
        shared_items[a, b].append(item)
    return shared_items


@pytest.mark.parametrize("crowd", [2, 12, 1000])
@pytest.mark.parametrize(
    ("min_overlap", "min_jaccard", "min_size"), [(3, 0.0, 1), (2, 0.5, 5), (2, 0.3, 1)]
)
def test_finds_every_qualifying_pair_with_all_shared_items(
    spark, crowd, min_overlap, min_jaccard, min_size
):
    rng = random.Random(crowd)
    popularity = [1 / rank for rank in range(1, 61)]
    sets = {
        owner: set(
            rng.choices(range(60), popularity, k=rng.choice([1, 3, 6, 9, 14, 90]))
        )
        for owner in range(120)
    }
    shared_items = search(
        spark,
        sets,
        min_overlap=min_overlap,
        min_jaccard=min_jaccard,
        min_size=min_size,
        crowd=crowd,
    )

    expected_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if len(x & y) >= min_overlap
        and len(x & y) / len(x | y) >= min_jaccard
        and min(len(x), len(y)) >= min_size
    }
    assert expected_pairs and expected_pairs <= shared_items.keys()
    assert all(
        sorted(items) == sorted(sets[a] & sets[b])
        for (a, b), items in shared_items.items()
    )


def test_frequent_items_and_oversized_set_add_no_extra_candidates(spark):
    sets = {owner: {-1, -2, owner // 2} for owner in range(20_000)}
    sets[20_000] = set(range(10_000))
    assert search(spark, sets, min_overlap=3).keys() == {
        (owner, owner + 1) for owner in range(0, 20_000, 2)
    }


@pytest.mark.parametrize(("hubs", "sizes"), [(3, (5, 6)), (4, (7, 8))])
def test_small_sets_sharing_only_frequent_items_are_not_paired(spark, hubs, sizes):
    def build_items(owner):
        return {
            *range(-hubs, 0),
            *range(10 * owner, 10 * owner + sizes[owner % 2] - hubs),
        }

    sets = {owner: build_items(owner) for owner in range(600)} | {600: build_items(0)}
    assert search(spark, sets, min_jaccard=0.5, min_size=5).keys() == {(0, 600)}


def test_identical_sets_are_paired_across_blocks(spark):
    sets = {owner: {1, 2, 3} for owner in range(40)}
    assert search(spark, sets, min_jaccard=1.0, crowd=3).keys() == set(
        combinations(sets, 2)
    )


def test_rejects_thresholds_met_by_single_shared_location(spark):
    with pytest.raises(ValueError, match="one shared place"):
        similar_subscribers(
            create_df(spark, [], "imsi string, loc string"),
            min_similarity=1 / 9,
            min_places=5,
        )
