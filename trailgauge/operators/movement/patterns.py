"""Frequent route mining and subscriber similarity by visited locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.operators.movement.model import (
    MAX_MOVE_GAP_SECONDS,
    VISIT_BUCKETING,
    is_continuous,
)
from trailgauge.operators.overlap import find_shared_items
from trailgauge.operators.sequences import with_following


def frequent_routes(
    visits: DataFrame,
    min_subscribers: int = 3,
    min_places: int = 3,
    max_places: int = 5,
    break_seconds: int = MAX_MOVE_GAP_SECONDS,
) -> DataFrame:
    """Find continuous routes travelled by at least ``min_subscribers`` subscribers.

    Routes have ``min_places`` to ``max_places`` (at least 3) locations. Consecutive visits to the same location
    count once.
    """
    order_cols = ["ts", "loc"]
    distinct_visits = visits.select("imsi", *order_cols).distinct()
    with_next = with_following(
        distinct_visits,
        ["imsi"],
        order_cols,
        order_cols,
        reach=break_seconds,
        **VISIT_BUCKETING,
    )
    # Keep the last visit of each stay with its destination, which is null at a gap or at the end of the history.
    destination = F.when(
        is_continuous("ts", "next.ts", break_seconds), F.col("next.loc")
    )
    with_destination = with_next.select("imsi", *order_cols, destination.alias("to"))
    departures = with_destination.filter(~F.col("to").eqNullSafe(F.col("loc")))

    lead_cols = [f"later_{offset}" for offset in range(1, max_places - 1)]
    stop_cols = ["loc", "to", *[f"{name}.to" for name in lead_cols]]
    routes = F.array(
        *[F.array(*stop_cols[:length]) for length in range(min_places, max_places + 1)]
    )
    return (
        with_following(
            departures, ["imsi"], order_cols, ["to"], lead_cols, **VISIT_BUCKETING
        )
        .select("imsi", F.explode(routes).alias("stops"))
        .filter(F.forall("stops", lambda stop: stop.isNotNull()))
        .groupBy(
            F.array_join("stops", "|").alias("route"), F.size("stops").alias("places")
        )
        .agg(
            F.count_distinct("imsi").alias("subscribers"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("subscribers") >= min_subscribers)
    )


def similar_subscribers(
    visits: DataFrame, min_similarity: float = 0.5, min_places: int = 5
) -> DataFrame:
    """Find all subscriber pairs whose location sets have a Jaccard similarity of at least ``min_similarity``.

    Only subscribers with at least ``min_places`` distinct locations are compared. Raises ``ValueError`` if a single
    shared location could meet the thresholds, since that would pair everyone at a hub such as a station.
    """
    if min_similarity * (2 * min_places - 1) <= 1:
        raise ValueError(
            "one shared place would be enough: raise min_similarity or min_places"
        )
    shared = find_shared_items(
        visits.select("imsi", "loc").distinct(),
        min_size=min_places,
        min_jaccard=min_similarity,
    )
    similarity = F.count("*") / (F.col("both_sizes") - F.count("*"))
    return (
        shared.groupBy(
            F.col("a").alias("imsi_a"), F.col("b").alias("imsi_b"), "both_sizes"
        )
        .agg(F.count("*").alias("shared_places"), similarity.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .drop("both_sizes")
    )
