"""Re-identification risk metrics and anonymization of movement flows for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.columns import sum_or_zero
from trailgauge.operators.movement.places import place_districts
from trailgauge.operators.relational import lookup, top_k
from trailgauge.storage.scratch import materialize

# An aggregate over fewer subscribers than this may identify an individual.
MIN_ANONYMITY_SET_SIZE = 5

_ENDPOINT_COLUMNS = ("origin", "destination")


def reidentification_risk(
    visits: DataFrame, max_places: int = 4, min_crowd: int = MIN_ANONYMITY_SET_SIZE
) -> DataFrame:
    """Count the subscribers an attacker could re-identify from their 1 to ``max_places`` most visited locations.

    A subscriber's anonymity set is everyone with the same set of top locations (Zang and Bolot 2011), with ties broken
    by ascending ``loc``. ``singled_out`` counts subscribers in a set of size one, and ``exposed`` those in a set
    smaller than ``min_crowd``. Pseudonymizing the ``imsi`` does not protect these subscribers.
    """
    counts = visits.groupBy("imsi", "loc").agg(F.count("*").alias("visits"))
    ranked = top_k(counts, ["imsi"], [F.desc("visits"), "loc"], max_places)
    anonymity_sets = (
        ranked.withColumn(
            "known_places", F.explode(F.sequence("rank", F.lit(max_places)))
        )
        .groupBy("imsi", "known_places")
        .agg(F.sort_array(F.collect_list("loc")).alias("places"))
        .groupBy("known_places", "places")
        .agg(F.count("*").alias("size"))
    )
    size = F.col("size")
    risks = anonymity_sets.groupBy("known_places").agg(
        F.sum(size).alias("subscribers"),
        F.count_if(size == 1).alias("singled_out"),
        sum_or_zero(F.when(size < min_crowd, size)).alias("exposed"),
    )
    return risks.withColumn("exposed_share", F.col("exposed") / F.col("subscribers"))


def anonymous_flows(
    moves: DataFrame, sites: DataFrame, min_crowd: int = MIN_ANONYMITY_SET_SIZE
) -> DataFrame:
    """Aggregate moves between different locations at the finest ``grain`` with at least ``min_crowd`` subscribers.

    Flows below the threshold at ``place`` grain are rolled up to ``district``, using the empty string for unknown
    districts. Flows still below it are rolled up into one ``network`` row with no location, so every move is counted
    exactly once.
    """
    location_changes = moves.filter(F.col("loc") != F.col("next_loc"))
    subscriber_flows = materialize(
        location_changes.groupBy("imsi", "loc", "next_loc")
        .sum("weight")
        .toDF("imsi", *_ENDPOINT_COLUMNS, "moves")
    )
    by_place, remaining = _split_by_anonymity_threshold(subscriber_flows, min_crowd)

    districts = place_districts(sites)
    for endpoint in _ENDPOINT_COLUMNS:
        with_district = lookup(
            remaining, districts.toDF(endpoint, "district"), [endpoint], "left"
        )
        remaining = with_district.withColumn(
            endpoint, F.coalesce("district", F.lit(""))
        ).drop("district")
    by_district, remaining = _split_by_anonymity_threshold(
        materialize(remaining), min_crowd
    )

    by_network = _aggregate_flows(
        remaining.withColumns(dict.fromkeys(_ENDPOINT_COLUMNS, F.lit("")))
    )
    return (
        by_place.select(F.lit("place").alias("grain"), "*")
        .union(by_district.select(F.lit("district"), "*"))
        .union(by_network.select(F.lit("network"), "*"))
    )


def _aggregate_flows(subscriber_flows: DataFrame) -> DataFrame:
    return subscriber_flows.groupBy(*_ENDPOINT_COLUMNS).agg(
        F.count_distinct("imsi").alias("subscribers"), F.sum("moves").alias("moves")
    )


def _split_by_anonymity_threshold(
    subscriber_flows: DataFrame, min_crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return the aggregated flows with at least ``min_crowd`` subscribers, and the input rows they do not cover."""
    anonymous_flows = materialize(
        _aggregate_flows(subscriber_flows).filter(F.col("subscribers") >= min_crowd)
    )
    joined = lookup(
        subscriber_flows, anonymous_flows.drop("moves"), _ENDPOINT_COLUMNS, "left"
    )
    return anonymous_flows, joined.filter(F.col("subscribers").isNull()).drop(
        "subscribers"
    )
