"""Recommend unvisited locations to each subscriber, based on co-occurrence with their base location.

A subscriber's base is their most visited location. Two locations are scored by the number of subscribers who are based
at one and also visit the other. Pairing locations only with the base, rather than generating all pairs per subscriber,
keeps the model size linear in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import timestamp_literal
from trailgauge.functions.columns import max_by_weight
from trailgauge.operators.relational import (
    lookup,
    repeat_rows_with_index,
    rank_all,
    top_k,
)


def build_visit_history(visits: DataFrame, split: str) -> DataFrame:
    """Count visits before ``split`` per ``imsi`` and ``loc`` as ``known``; 0 means the first visit came later."""
    return visits.groupBy("imsi", "loc").agg(
        F.count_if(F.col("ts") < timestamp_literal(split)).alias("known")
    )


def get_base_locations(history: DataFrame) -> DataFrame:
    """Return each subscriber's ``base`` and distinct location count (``places``) in the training period."""
    training_history = history.filter("known > 0")
    return training_history.groupBy("imsi").agg(
        max_by_weight("loc", "known").alias("base"), F.count("*").alias("places")
    )


def train(history: DataFrame, bases: DataFrame) -> DataFrame:
    """Rank the co-occurring locations for each ``base``. The null base ranks all locations by visitor count."""

    def make_pair(base: Column, loc: Column) -> Column:
        return F.struct(base.alias("base"), loc.alias("loc"))

    base, loc = F.col("base"), F.col("loc")
    pairs = F.array(
        make_pair(base, loc),
        make_pair(loc, base),
        make_pair(F.lit(None).cast("string"), loc),
    )
    cooccurrences = (
        lookup(history.filter("known > 0"), bases, ["imsi"])
        .select(F.inline(pairs))
        .filter(~base.eqNullSafe(loc))
    )
    return rank_all(
        cooccurrences.groupBy("base", "loc").agg(F.count("*").alias("people")),
        ["base"],
        "people",
        "loc",
    )


def _get_unvisited_candidates(
    bases: DataFrame, model: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return the top-ranked locations for each subscriber's base, excluding those already visited.

    With n visited locations, the top ``k`` unvisited ones fall within the first n + ``k`` ranks, so this is exact.
    """
    lookup_keys = repeat_rows_with_index(
        bases.select("imsi", "base", (F.col("places") + k).alias("depth")),
        "depth",
        "rank",
    )
    # Size estimates ignore the explode, so without the hint Spark might broadcast the entire exploded side.
    ranked = lookup(lookup_keys, model.hint("merge"), ["base", "rank"])
    return ranked.join(history.filter("known > 0"), ["imsi", "loc"], "left_anti")


def recommend(
    model: DataFrame, history: DataFrame, bases: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` unvisited locations per subscriber, best first, padding with popular locations if needed."""
    with_fallback = bases.withColumn("base", F.explode(F.array("base", F.lit(None))))
    candidates = _get_unvisited_candidates(with_fallback, model, history, k)
    deduplicated = candidates.groupBy("imsi", "loc").agg(
        F.min(F.when(F.col("base").isNotNull(), F.col("rank"))).alias("local_rank"),
        F.min("rank").alias("rank"),
    )
    recommendations = top_k(
        deduplicated, ["imsi"], [F.asc_nulls_last("local_rank"), "rank"], k, "choice"
    )
    return recommendations.select("imsi", "choice", "loc")


def recommend_most_popular(
    model: DataFrame, history: DataFrame, bases: DataFrame, k: int = 5
) -> DataFrame:
    """Return the popularity baseline: each subscriber's top ``k`` unvisited locations by visitor count."""
    candidates = _get_unvisited_candidates(
        bases.withColumn("base", F.lit(None).cast("string")), model, history, k
    )
    return top_k(candidates, ["imsi"], ["rank"], k, "choice").select(
        "imsi", "choice", "loc"
    )


def count_hits(recommendations: DataFrame, history: DataFrame) -> int:
    """Count the recommended locations that the subscriber first visited in the holdout period."""
    return recommendations.join(
        history.filter("known = 0"), ["imsi", "loc"], "left_semi"
    ).count()
