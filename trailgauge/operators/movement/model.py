"""The movement model: a first-order Markov chain over locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    is_weekend,
    seconds_between,
)
from trailgauge.operators import markov
from trailgauge.operators.relational import repeat_rows
from trailgauge.operators.sequences import with_following

# Visits at least this far apart are not evidence of a direct move between them.
MAX_MOVE_GAP_SECONDS = 12 * HOUR_SECONDS
# A placeholder IMSI appears at every location at once and causes skew, so bucket by row count as well as by time.
VISIT_BUCKETING = {"bucket_seconds": 2 * DAY_SECONDS, "crowd_rows": 20_000}


def count_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits, keeping the number of occurrences in ``copies``."""
    return markov.count_duplicates(visits, ["imsi"], "loc")


def is_continuous(
    ts: str = "ts", next_ts: str = "next_ts", break_seconds: int = MAX_MOVE_GAP_SECONDS
) -> Column:
    return seconds_between(ts, next_ts) < break_seconds


def visit_pairs(
    visits: DataFrame, break_seconds: int = MAX_MOVE_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit that has a successor, flagged ``continuous`` if the gap is under ``break_seconds``."""
    weighted_pairs = markov.pair_consecutive_events(
        count_visits(visits), ["imsi"], "loc", **VISIT_BUCKETING
    )
    continuous = is_continuous(break_seconds=break_seconds).alias("continuous")
    return repeat_rows(weighted_pairs, "weight").select(
        "imsi", "ts", "next_ts", "loc", "next_loc", continuous
    )


def continuous_pairs(
    pairs: DataFrame, break_seconds: int = MAX_MOVE_GAP_SECONDS
) -> DataFrame:
    """Filter to moves: pairs less than ``break_seconds`` apart, including those at the same location."""
    return pairs.filter(is_continuous(break_seconds=break_seconds))


def moves_from_visit_counts(
    visit_counts: DataFrame,
    break_seconds: int = MAX_MOVE_GAP_SECONDS,
    keys: tuple[str, ...] = ("imsi",),
) -> DataFrame:
    """Derive moves from the output of :func:`count_visits`."""
    pairs = markov.pair_consecutive_events(
        visit_counts, keys, "loc", reach=break_seconds, **VISIT_BUCKETING
    )
    return continuous_pairs(pairs, break_seconds)


def find_moves(
    visits: DataFrame, break_seconds: int = MAX_MOVE_GAP_SECONDS
) -> DataFrame:
    return moves_from_visit_counts(count_visits(visits), break_seconds)


def transition_counts(moves: DataFrame) -> DataFrame:
    return markov.count_transitions(moves, ["loc"], "next_loc")


def origin_totals(moves: DataFrame) -> DataFrame:
    """Count outgoing moves per location. This is not the same as the location's visit count."""
    return moves.groupBy("loc").agg(F.sum("weight").alias("total"))


def transition_probabilities(counts: DataFrame) -> DataFrame:
    """Build the movement model by adding ``total`` and ``probability`` to the transition counts."""
    return markov.with_probabilities(counts, ["loc"])


def model_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every transition in either model with ``old_cnt``, ``new_cnt`` and the new ``probability``, if any."""
    join_keys = ["loc", "next_loc"]
    old_counts = old.select(*join_keys, F.col("cnt").alias("old_cnt"))
    new_counts = new.select(*join_keys, F.col("cnt").alias("new_cnt"), "probability")
    return old_counts.join(new_counts, join_keys, "full").fillna(
        0, ["old_cnt", "new_cnt"]
    )


def top_next_locations(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most likely next locations per origin, with ``cnt`` and ``probability``."""
    return markov.top_transitions(
        counts.select("loc", "next_loc", "cnt"), ["loc"], "next_loc", k
    )


def next_locations_by_hour(moves: DataFrame, k: int = 3) -> DataFrame:
    """Like :func:`top_next_locations`, but also grouped by departure hour and day type (weekday or weekend)."""
    with_time = moves.withColumns(
        {"weekend": is_weekend("ts"), "start_hour": F.hour("ts")}
    )
    context = ["loc", "weekend", "start_hour"]
    return markov.top_transitions(
        markov.count_transitions(with_time, context, "next_loc"), context, "next_loc", k
    )


def second_order_next_locations(
    visits: DataFrame, k: int = 3, break_seconds: int = MAX_MOVE_GAP_SECONDS
) -> DataFrame:
    """Return the ``k`` most likely next locations given the previous and current location."""
    with_next = with_following(
        count_visits(visits),
        ["imsi"],
        ["ts", "loc"],
        ["ts", "loc", "copies"],
        ["next", "then"],
        reach=2 * break_seconds,
        **VISIT_BUCKETING,
    )
    has_first_move = is_continuous("ts", "next.ts", break_seconds)
    has_both_moves = has_first_move & is_continuous("next.ts", "then.ts", break_seconds)

    def build_suffix(loc: str, next_loc: str, weight: Column) -> Column:
        return F.struct(
            F.col(loc).alias("loc"),
            F.col(next_loc).alias("next_loc"),
            weight.cast("long").alias("weight"),
        )

    # The last two locations of each triple that starts at this visit or one of its duplicates.
    suffixes = F.array(
        build_suffix("loc", "loc", F.col("copies") - 2),
        build_suffix("loc", "next.loc", has_first_move & (F.col("copies") > 1)),
        build_suffix(
            "next.loc", "next.loc", has_first_move & (F.col("next.copies") > 1)
        ),
        build_suffix(
            "next.loc", "then.loc", has_both_moves & (F.col("next.copies") == 1)
        ),
    )
    triples = with_next.select(
        F.col("loc").alias("prev_loc"), F.inline(suffixes)
    ).filter(F.col("weight") > 0)
    context = ["prev_loc", "loc"]
    return markov.top_transitions(
        markov.count_transitions(triples, context, "next_loc"), context, "next_loc", k
    )


def latest_locations(visits: DataFrame) -> DataFrame:
    """Return each subscriber's latest location, breaking ties by the greatest ``loc``."""
    return visits.groupBy("imsi").agg(F.max(F.struct("ts", "loc"))["loc"].alias("loc"))
