"""Graph analytics on the movement model, with locations as nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.operators import markov
from trailgauge.operators.graph import communities, walks
from trailgauge.operators.movement.model import (
    count_visits,
    latest_locations,
    moves_from_visit_counts,
    transition_counts,
    transition_probabilities,
)
from trailgauge.operators.relational import lookup
from trailgauge.storage.scratch import materialize


def place_rank(counts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank per location. The walk follows the model with probability ``damping`` and otherwise teleports."""
    return walks.compute_pagerank(
        transition_probabilities(materialize(counts)), damping
    )


def crowd_forecast(visits: DataFrame, steps: int = 6) -> DataFrame:
    """Forecast the expected number of subscribers per location after each of the next ``steps`` moves."""
    visit_counts = materialize(count_visits(visits))
    counts = materialize(transition_counts(moves_from_visit_counts(visit_counts)))
    return walks.project_occupancy(
        transition_probabilities(counts), latest_locations(visit_counts), steps
    )


def routes_from_busiest(counts: DataFrame) -> DataFrame:
    """Find the most likely route to every reachable location from the one with the most outgoing moves."""
    counts = materialize(counts)
    busiest = (
        markov.context_totals(counts, ["loc"]).orderBy(F.desc("total"), "loc").limit(1)
    )
    return walks.most_likely_routes(transition_probabilities(counts), busiest)


def build_traffic_graph(counts: DataFrame) -> DataFrame:
    """Build the undirected graph of moves between different locations and materialize it for reuse."""
    return materialize(
        communities.to_undirected(counts.select("loc", "next_loc", "cnt"))
    )


def mobility_zones(graph: DataFrame) -> DataFrame:
    """Assign each location in a :func:`build_traffic_graph` graph to a zone using community detection.

    ``zone_loc`` identifies the zone by its minimum ``loc``, and ``zone_places`` is its size.
    """
    members = communities.find_communities(graph).toDF("loc", "zone")
    zones = members.groupBy("zone").agg(
        F.min("loc").alias("zone_loc"), F.count("*").alias("zone_places")
    )
    return lookup(members, zones, ["zone"]).drop("zone")


def place_districts(sites: DataFrame) -> DataFrame:
    """Map each registered ``loc`` to the minimum ``district`` of its cells, or null if none has a district."""
    return sites.groupBy("loc").agg(F.min("district").alias("district"))


def zone_quality(
    graph: DataFrame, zones: DataFrame, sites: DataFrame
) -> dict[str, float]:
    """Compute the modularity of the zones and, as a baseline, of the registered districts."""
    # Location names never contain a pipe, so prefixed district labels cannot collide with unlabelled locations.
    districts = place_districts(sites).select("loc", F.concat(F.lit("|"), "district"))
    return {
        "zone_modularity": communities.modularity(
            communities.relabel(graph, zones.select("loc", "zone_loc"))
        ),
        "district_modularity": communities.modularity(
            communities.relabel(graph, districts)
        ),
    }
