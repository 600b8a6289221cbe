"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations is logarithmic in a chain's length, and the edge count never grows. Each step needs only
the minimum neighbour of every node, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.operators.relational import lookup
from trailgauge.storage.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum node. Roots have no row."""
    a, b = (F.col(name) for name in edges.columns)
    oriented = edges.filter(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    checkpointer = IterationCheckpointer()
    current_edges = checkpointer.materialize(oriented.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.materialize(
            _small_star(_large_star(current_edges))
        )
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node of its neighbourhood."""
    with_min = lookup(
        edges, _min_neighbours(edges).toDF("low", "least"), ["low"], "left"
    )
    return with_min.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum node of its neighbourhood."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        lookup(edges, _min_neighbours(edges), ["high"])
        .select(high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").isEmpty()
