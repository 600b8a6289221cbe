"""Community detection on a weighted graph by greedy modularity optimisation, with many merges per iteration.

Merge targets are ranked by edge significance (Noack and Rotta 2009), which prevents hubs from absorbing their
neighbours too early. Each iteration contracts the graph, so later iterations are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.operators.relational import lookup
from trailgauge.storage.scratch import IterationCheckpointer


def to_undirected(edges: DataFrame) -> DataFrame:
    """Convert (source, target, weight) edges to a symmetric edge list with columns ``a``, ``b`` and ``weight``.

    Weights are summed over both directions, and self-loops are dropped.
    """
    directed = edges.toDF("a", "b", "weight").filter(F.col("a") != F.col("b"))
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return (
        directed.select(F.inline(directions), "weight")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )


def relabel(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel a graph's nodes using a (node, label) mapping. Nodes without a label are left unchanged."""
    for endpoint in ("a", "b"):
        labelled = lookup(graph, labels.toDF(endpoint, "label"), [endpoint], "left")
        graph = labelled.withColumn(endpoint, F.coalesce("label", endpoint)).drop(
            "label"
        )
    return graph


def modularity(graph: DataFrame) -> float:
    """Compute the modularity of a :func:`to_undirected` graph whose nodes are relabelled by community."""
    internal_weight = F.sum(
        F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)
    )
    communities = graph.groupBy("a").agg(
        internal_weight.alias("inner"),
        F.sum("weight").cast("decimal(18)").alias("degree"),
    )
    degree = F.col("degree")
    internal, total, sum_squares = communities.agg(
        F.sum("inner"), F.sum(degree), F.sum(degree * degree)
    ).first()
    return float(internal / total - sum_squares / total**2) if total else 0.0


def find_communities(graph: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign each ``node`` of a materialized :func:`to_undirected` graph to a ``community``, deterministically.

    Merging stops after the first iteration that improves modularity by less than ``min_gain``.
    """
    (total_weight,) = graph.agg(F.sum("weight")).first()
    # Add a zero-weight self-loop per node, so contracting the graph also tracks community membership.
    self_loops = graph.select(
        "a", F.col("a").alias("b"), F.lit(0).alias("weight"), F.col("a").alias("node")
    ).distinct()
    best_graph = graph.unionByName(self_loops, allowMissingColumns=True)
    best_modularity = modularity(graph)
    gain = min_gain
    checkpointer = IterationCheckpointer(keep=2)
    while total_weight and gain >= min_gain:
        merged = relabel(
            best_graph,
            _choose_merges(best_graph.filter(F.col("weight") > 0), total_weight),
        )
        contracted = checkpointer.materialize(
            merged.groupBy("a", "b", "node").agg(F.sum("weight").alias("weight"))
        )
        gain = modularity(contracted) - best_modularity
        if gain > 0:
            best_graph = contracted
            best_modularity = best_modularity + gain
    return best_graph.filter(F.col("node").isNotNull()).select(
        "node", F.col("a").alias("community")
    )


def _choose_merges(graph: DataFrame, total_weight: int) -> DataFrame:
    """Pair each community ``a`` with its best merge target ``b``, if ``b`` has higher priority and is not moving."""

    def priority(endpoint: str) -> Column:
        # Order similar degrees by hash, so that a long chain merges at many points in one iteration.
        return F.array(F.floor(F.log2(f"degree_{endpoint}")), F.xxhash64(endpoint))

    degrees = graph.groupBy("a").agg(F.sum("weight").cast("double"))
    edges = graph.filter(F.col("a") != F.col("b"))
    for endpoint in ("a", "b"):
        edges = lookup(edges, degrees.toDF(endpoint, f"degree_{endpoint}"), [endpoint])
    expected = F.col("degree_a") * F.col("degree_b") / total_weight
    candidate = F.struct(
        ((F.col("weight") - expected) / F.sqrt(expected)).alias("significance"),
        F.xxhash64(F.least("a", "b"), F.greatest("a", "b")).alias("tie_break"),
        "b",
        (priority("a") < priority("b")).alias("is_senior"),
    )
    best_candidates = (
        edges.filter(F.col("weight") > expected)
        .groupBy("a")
        .agg(F.max(candidate).alias("choice"))
    )
    proposals = best_candidates.filter("choice.is_senior").select("a", "choice.b")
    with_target_merges = lookup(
        proposals, proposals.toDF("b", "partner_joins"), ["b"], "left"
    )
    return with_target_merges.filter(F.col("partner_joins").isNull()).select("a", "b")
