"""Tests for the iterative graph algorithms against reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from trailgauge.jobs.learning import learn_zones
from trailgauge.operators.graph.components import connected_components
from trailgauge.operators.movement import places
from trailgauge.plans.movement import queries as movement
from trailgauge.sources.datasets import DataFolder
from trailgauge.storage.files import read_json

COUNT_SCHEMA = "loc string, next_loc string, cnt bigint"
# Long cycles are the worst case for both extrapolation and edge relaxation.
RING_EDGES = [(f"r{i}", f"r{(i + 1) % 11}", 3) for i in range(11)] + [
    ("in", "r0", 9),
    ("r5", "out", 1),
    ("far", "far", 2),
]


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = list(range(700))
    random.Random(3).shuffle(nodes)
    chain, star = nodes[:300], nodes[300:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, [901, 902])
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_place_rank_matches_stationary_distribution(spark):
    nodes = sorted({node for edge in RING_EDGES for node in edge[:2]})
    counts = np.zeros((len(nodes), len(nodes)))
    for loc, next_loc, cnt in RING_EDGES:
        counts[nodes.index(loc), nodes.index(next_loc)] = cnt
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    assert_rows_equal(
        places.place_rank(create_df(spark, RING_EDGES, COUNT_SCHEMA)),
        zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]),
    )


def assert_most_likely_routes(result, counts):
    outgoing_totals = Counter()
    adjacency = defaultdict(dict)
    for loc, next_loc, cnt in counts:
        outgoing_totals[loc] += cnt
        adjacency[loc][next_loc] = cnt
    source = min(outgoing_totals, key=lambda loc: (-outgoing_totals[loc], loc))
    max_probabilities, queue = {}, [(-1.0, source)]
    while queue:
        cost, loc = heapq.heappop(queue)
        if loc not in max_probabilities:
            max_probabilities[loc] = -cost
            for next_loc, cnt in adjacency[loc].items():
                heapq.heappush(queue, (cost * (cnt / outgoing_totals[loc]), next_loc))

    routes = {loc: route for loc, *route in collect_sorted_rows(result)}
    assert {loc: route[0] for loc, route in routes.items()} == max_probabilities
    assert routes[source] == [1.0, None, 0]
    for loc, (probability, predecessor, hops) in routes.items():
        if loc != source:
            assert probability == routes[predecessor][0] * (
                adjacency[predecessor][loc] / outgoing_totals[predecessor]
            )
            assert hops == routes[predecessor][2] + 1


def test_most_likely_routes_traverse_entire_ring(spark):
    assert_most_likely_routes(
        places.routes_from_busiest(create_df(spark, RING_EDGES, COUNT_SCHEMA)),
        RING_EDGES,
    )


@pytest.mark.usefixtures("audited")
def test_most_likely_routes_match_dijkstra(spark, data_dir):
    counts = fetch_sql_rows(data_dir, "FROM counts", counts="transition_counts")
    assert_most_likely_routes(movement.likeliest_routes(spark, data_dir), counts)


def test_zones_recover_communities_that_share_a_hub(spark):
    communities = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    counts = [
        (a, b, 5) for community in communities for a, b in combinations(community, 2)
    ]
    counts += [
        (place, "station", 1) for community in communities for place in community
    ]
    counts += [("a0", "station", 4), ("alone", "alone", 9)]
    zones = places.mobility_zones(
        places.build_traffic_graph(create_df(spark, counts, COUNT_SCHEMA))
    )
    communities[0].append("station")
    assert_rows_equal(
        zones,
        [
            (place, community[0], len(community))
            for community in communities
            for place in community
        ],
    )


@pytest.mark.usefixtures("audited")
def test_zone_modularity_is_comparable_to_district_modularity(
    spark, data_dir, tmp_path
):
    edges = fetch_sql_rows(
        data_dir, "FROM counts WHERE loc <> next_loc", counts="transition_counts"
    )
    districts = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT loc, min(district) FROM cell_sites WHERE district NOT NULL GROUP BY 1",
        )
    )

    def compute_modularity(get_zone):
        total_weight = sum(cnt for *_, cnt in edges)
        intra_zone_weight = 0
        degrees = Counter()
        for a, b, cnt in edges:
            intra_zone_weight += cnt * (get_zone(a) == get_zone(b))
            degrees[get_zone(a)] += cnt
            degrees[get_zone(b)] += cnt
        return intra_zone_weight / total_weight - sum(
            (degree / 2 / total_weight) ** 2 for degree in degrees.values()
        )

    datasets = DataFolder(spark, data_dir)
    result = learn_zones(
        datasets.visits(), datasets.cell_sites(), str(tmp_path / "out")
    )
    zones = {loc: zone for loc, zone, _ in collect_sorted_rows(result)}
    zone_modularity = compute_modularity(zones.get)
    district_modularity = compute_modularity(lambda loc: districts.get(loc, (loc,)))
    assert zones.keys() == {loc for edge in edges for loc in edge[:2]}
    assert zone_modularity >= max(0.9 * district_modularity, 0) - 1e-12
    metrics = read_json(spark, str(tmp_path / "out" / "metrics.json"))
    assert metrics == pytest.approx(
        {"zone_modularity": zone_modularity, "district_modularity": district_modularity}
    )
