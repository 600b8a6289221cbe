"""Random-walk and path algorithms on a movement model with columns ``loc``, ``next_loc`` and ``probability``."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.operators.relational import lookup
from trailgauge.storage.scratch import IterationCheckpointer, materialize

# Number of steps batched into one job and one scratch table.
RANK_STEPS_PER_PASS = 8
ROUTE_STEPS_PER_PASS = 6


def _edges_with_self_loops(model: DataFrame, dead_end_stays: bool = False) -> DataFrame:
    """Return the model's edges plus a self-loop per location, flagged ``carrier``, that preserves state across a step.

    Self-loops let each step read the previous state only once, so several steps form one linear query plan.
    """
    endpoints = model.select(
        F.posexplode(F.array("loc", "next_loc")).alias("is_target", "loc")
    )
    self_loops = endpoints.groupBy("loc").agg(
        (F.min("is_target") * float(dead_end_stays)).alias("probability")
    )
    edges = model.select(
        "loc", "next_loc", "probability", F.lit(False).alias("carrier")
    )
    return materialize(
        edges.unionByName(
            self_loops.withColumns({"next_loc": F.col("loc"), "carrier": F.lit(True)})
        )
    )


def _self_loop_value(name: str) -> Column:
    return F.max(F.when(F.col("carrier"), F.col(name)))


def _send_messages(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Start a step by joining each edge to the state of its source location.

    The state has one row per location, so its partitions are balanced and suit a shuffle hash join. A sort-merge
    join would re-sort all edges in every step.
    """
    return lookup(edges, state.hint("shuffle_hash"), ["loc"])


def _aggregate_messages(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Finish a step by aggregating the messages for each destination."""
    return messages.groupBy(F.col("next_loc").alias("loc")).agg(*aggregates)


def _propagate(
    state: DataFrame, edges: DataFrame, step_cols: list[str], damping: float = 1.0
) -> DataFrame:
    """Add each of ``step_cols`` after the first by propagating the previous column one step, scaled by ``damping``."""
    preserved = [
        _self_loop_value(name).alias(name) for name in state.columns if name != "loc"
    ]
    for prev_col, next_col in pairwise(step_cols):
        propagated = damping * F.sum(F.col(prev_col) * F.col("probability"))
        state = _aggregate_messages(
            _send_messages(state, edges), *preserved, propagated.alias(next_col)
        )
        preserved.append(_self_loop_value(next_col).alias(next_col))
    return state


def project_occupancy(
    model: DataFrame, start_locations: DataFrame, steps: int = 6
) -> DataFrame:
    """Compute each location's ``expected`` occupancy after 0 to ``steps`` moves, given one ``loc`` row per person.

    Locations with no outgoing transitions are treated as absorbing states.
    """
    step_cols = [f"after_{step}" for step in range(steps + 1)]
    occupancy = start_locations.groupBy("loc").agg(
        F.count("*").cast("double").alias(step_cols[0])
    )
    # Add edges with a null source so that locations missing from the model also get a self-loop.
    seed_edges = occupancy.select(F.col("loc").alias("next_loc"))
    edges = _edges_with_self_loops(
        model.unionByName(seed_edges, allowMissingColumns=True), dead_end_stays=True
    )
    by_step = F.posexplode(F.array(*step_cols)).alias("step", "expected")
    return (
        _propagate(occupancy, edges, step_cols)
        .select("loc", by_step)
        .filter("expected > 0")
        .select("step", "loc", "expected")
    )


def compute_pagerank(
    model: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each location's PageRank ``score``, with a relative error of at most about ``tolerance``.

    The scores are proportional to the solution of ``visits = 1 + damping * step(visits)``, with or without dangling
    nodes. Each location stores its estimate and the ``residual`` of that equation, and the largest residual bounds
    every relative error. Each pass propagates the residuals a few steps and updates the estimate with the linear
    combination of those steps that minimises the residual (restarted GMRES). This converges in far fewer steps than
    an unweighted sum. If a pass misses the convergence bound of the unweighted sum, later passes fall back to that sum.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and less than 1, not {damping}")
    edges = _edges_with_self_loops(model)
    state = edges.filter("carrier").select(
        "loc", F.lit(0.0).alias("visits"), F.lit(1.0).alias("residual")
    )
    residual_cols = [
        "residual",
        *[f"moved_{step + 1}" for step in range(RANK_STEPS_PER_PASS)],
    ]
    extrapolate = True
    error_bound = math.inf
    checkpointer = IterationCheckpointer()
    while True:
        error = F.abs("residual")
        max_error, total_error, total_visits = state.agg(
            F.max(error), F.sum(error), F.sum("visits")
        ).first()
        if max_error is None or max_error <= tolerance:
            return state.select(
                "loc", (F.col("visits") / F.lit(total_visits)).alias("score")
            )
        extrapolate = extrapolate and total_error <= error_bound
        error_bound = total_error * damping**RANK_STEPS_PER_PASS
        propagated = checkpointer.materialize(
            _propagate(state, edges, residual_cols, damping)
        )
        weights = (
            _solve_mixing_weights(propagated, residual_cols)
            if extrapolate
            else [1.0] * RANK_STEPS_PER_PASS
        )
        state = _apply_residuals(propagated, residual_cols, weights)


def _residual_reductions(residual_cols: list[str]) -> list[Column]:
    """Return the reduction in the residual from adding each propagated residual to the estimate."""
    return [
        F.col(prev_col) - F.col(next_col)
        for prev_col, next_col in pairwise(residual_cols)
    ]


def _apply_residuals(
    propagated: DataFrame, residual_cols: list[str], weights: list[float]
) -> DataFrame:
    correction = sum(
        weight * F.col(name) for weight, name in zip(weights, residual_cols)
    )
    total_reduction = sum(
        weight * reduction
        for weight, reduction in zip(weights, _residual_reductions(residual_cols))
    )
    return propagated.select(
        "loc",
        (F.col("visits") + correction).alias("visits"),
        (F.col("residual") - total_reduction).alias("residual"),
    )


def _solve_mixing_weights(
    propagated: DataFrame, residual_cols: list[str]
) -> list[float]:
    """Solve for the coefficients that minimise the squared residual, weighting each location by its inverse visits.

    Only the small Gram matrix of the columns is collected to the driver.
    """
    norm = F.sqrt(
        F.greatest(sum(map(F.col, residual_cols), F.col("visits")), F.lit(1.0))
    )
    columns = [*_residual_reductions(residual_cols), F.col("residual")]
    weighted = propagated.select(
        *[(column / norm).alias(f"c{i}") for i, column in enumerate(columns)]
    )
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(
        index_pairs,
        weighted.selectExpr(*[f"sum(c{i} * c{j})" for i, j in index_pairs]).first(),
    ):
        gram[i, j] = gram[j, i] = value
    return np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-13)[0].tolist()


def most_likely_routes(model: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the most likely route to each location reachable from a ``loc`` in ``sources``.

    Returns ``loc`` with the route's ``probability``, ``previous_loc`` and ``hops``.

    Uses Bellman-Ford relaxation, breaking ties by fewest hops. Within a pass, only routes that changed in the previous
    step are extended. The last step of each pass recomputes every route from all edges, and the search ends when
    that changes nothing, so each route is exactly the route to ``previous_loc`` plus one hop.
    """

    def build_route(
        negated_probability: Column, hops: Column, previous_loc: Column
    ) -> Column:
        return F.struct(
            negated_probability.alias("cost"),
            hops.alias("hops"),
            previous_loc.alias("previous_loc"),
        )

    edges = _edges_with_self_loops(model)
    is_self_loop = F.col("carrier")
    best = F.col("best")
    extended = build_route(
        best["cost"] * F.col("probability"), best["hops"] + 1, F.col("loc")
    )
    from_changed = F.when(is_self_loop, best).when(F.col("changed"), extended)
    from_all = F.when(~is_self_loop, extended).when(best["hops"] == 0, best)

    def relax(state: DataFrame, candidate: Column) -> DataFrame:
        messages = (
            _send_messages(state, edges)
            .withColumn("offer", candidate)
            .filter("carrier OR offer IS NOT NULL")
        )
        new_best = F.min("offer")
        return _aggregate_messages(
            messages,
            new_best.alias("best"),
            (~new_best.eqNullSafe(_self_loop_value("best"))).alias("changed"),
        )

    initial_route = build_route(F.lit(-1.0), F.lit(0), F.lit(None).cast("string"))
    state = sources.select(
        "loc", initial_route.alias("best"), F.lit(True).alias("changed")
    )
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(ROUTE_STEPS_PER_PASS - 1):
            state = relax(state, from_changed)
        state = checkpointer.materialize(relax(state, from_all))
        if state.filter("changed").isEmpty():
            return state.select(
                "loc",
                (-best["cost"]).alias("probability"),
                "best.previous_loc",
                "best.hops",
            )
