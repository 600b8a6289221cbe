"""First-order Markov chains over any sequence of states, such as locations or pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.operators.relational import lookup, top_k
from trailgauge.operators.sequences import with_following


def count_duplicates(events: DataFrame, keys: Sequence[str], state: str) -> DataFrame:
    """Deduplicate events by key, ``ts`` and state, keeping the count in ``copies`` to avoid shuffling duplicates."""
    return events.groupBy(*keys, "ts", state).agg(F.count("*").alias("copies"))


def pair_consecutive_events(
    event_counts: DataFrame, keys: Sequence[str], state: str, **bucketing: int
) -> DataFrame:
    """Pair each event from :func:`count_duplicates` with the next event for its key, ordered by time and then state.

    The result has ``keys``, ``ts``, ``state``, ``next_ts``, ``next_<state>`` and ``weight``, the number of identical
    pairs the row represents: n copies of an event produce n - 1 self-transitions. ``bucketing`` is passed to
    :func:`with_following`; if it sets ``reach``, pairs further apart than that may be missing.
    """
    with_next = with_following(
        event_counts, keys, ["ts", state], ["ts", state], **bucketing
    )

    def build_pair(next_ts: str, next_state: str, weight: Column) -> Column:
        successor = F.col(next_ts).alias("next_ts"), F.col(next_state).alias(
            f"next_{state}"
        )
        return F.struct(*successor, weight.alias("weight"))

    pairs = F.array(
        build_pair("ts", state, F.col("copies") - 1),
        build_pair("next.ts", f"next.{state}", F.lit(1).cast("long")),
    )
    return with_next.select(*keys, "ts", state, F.inline(pairs)).filter(
        "weight > 0 AND next_ts IS NOT NULL"
    )


def count_transitions(
    pairs: DataFrame, context: Sequence[str], target: str
) -> DataFrame:
    """Count how often ``target`` follows ``context``, as ``cnt``."""
    return pairs.groupBy(*context, target).agg(F.sum("weight").alias("cnt"))


def context_totals(counts: DataFrame, context: Sequence[str]) -> DataFrame:
    return counts.groupBy(*context).agg(F.sum("cnt").alias("total"))


def with_probabilities(counts: DataFrame, context: Sequence[str]) -> DataFrame:
    """Add each context's ``total`` and the unsmoothed ``probability`` of each of its transitions."""
    with_totals = lookup(counts, context_totals(counts, context), context)
    return with_totals.withColumn("probability", F.col("cnt") / F.col("total"))


def top_transitions(
    counts: DataFrame, context: Sequence[str], target: str, k: int
) -> DataFrame:
    """Return the ``k`` most frequent targets per context, with ``cnt`` and ``probability``.

    Ties are broken by ascending target. Probabilities are relative to all of the context's transitions and are not
    renormalised. Both ranking and totals are reduced map-side before their shuffles, so a context with high fan-out
    costs no more than any other.
    """
    top_targets = top_k(counts, context, [F.desc("cnt"), target], k)
    probability = F.col("cnt") / F.col("total")
    with_totals = top_targets.join(context_totals(counts, context), list(context))
    return with_totals.select(*context, target, "cnt", probability.alias("probability"))
