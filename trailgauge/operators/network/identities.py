"""Identity analysis: handset changes, shared handsets, cloned SIMs and secondary SIMs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    seconds_between,
    time_bucket,
)
from trailgauge.functions.geo import distance_km
from trailgauge.operators.graph.components import connected_components
from trailgauge.operators.network.cells import with_coordinates
from trailgauge.operators.overlap import find_shared_items
from trailgauge.operators.relational import lookup
from trailgauge.operators.sequences import as_spans, collapse_runs, with_following
from trailgauge.storage.scratch import materialize


def _filter_identified_signals(signals: DataFrame) -> DataFrame:
    return signals.filter((F.col("imsi") != "") & (F.col("imei") != ""))


def handset_history(signals: DataFrame) -> DataFrame:
    """Build each subscriber's handset history (SCD Type 2). The current record has a null ``valid_to``."""
    per_second = (
        _filter_identified_signals(signals)
        .groupBy("ts", "imsi")
        .agg(F.max("imei").alias("imei"))
    )
    return collapse_runs(as_spans(per_second), ["imsi"], "imei").select(
        "imsi",
        F.col("start_ts").alias("valid_from"),
        F.col("next_start_ts").alias("valid_to"),
        F.col("end_ts").alias("last_seen_ts"),
        "imei",
    )


def device_groups(signals: DataFrame) -> DataFrame:
    """Group subscribers connected by shared handsets, labelling each with the group's minimum ``imsi`` and size."""
    imsi_imei_pairs = materialize(
        _filter_identified_signals(signals).select("imsi", "imei").distinct()
    )
    # Linking every user of a handset to its minimum IMSI connects them all without generating every pair.
    owners = imsi_imei_pairs.groupBy("imei").agg(F.min("imsi").alias("owner"))
    components = connected_components(
        lookup(imsi_imei_pairs, owners, ["imei"]).select("imsi", "owner")
    ).toDF("imsi", "group_imsi")

    owned_handsets = owners.select(
        F.col("owner").alias("imsi"), F.lit(1).alias("owned")
    )
    subscribers = (
        imsi_imei_pairs.select("imsi")
        .unionByName(owned_handsets, allowMissingColumns=True)
        .groupBy("imsi")
        .agg(F.count("owned").alias("owned"))
    )
    members = lookup(subscribers, components, ["imsi"], "left").withColumn(
        "group_imsi", F.coalesce("group_imsi", "imsi")
    )
    group_sizes = members.groupBy("group_imsi").agg(
        F.count("*").alias("group_subscribers"), F.sum("owned").alias("group_handsets")
    )
    return lookup(members.drop("owned"), group_sizes, ["group_imsi"])


def impossible_jumps(
    positions: DataFrame, sites: DataFrame, min_km: float = 10, max_kmh: float = 300
) -> DataFrame:
    """Return geolocated positions over ``min_km`` from the previous one that imply a speed above ``max_kmh``."""
    located_positions = with_coordinates(positions.filter(F.col("imsi") != ""), sites)
    km = distance_km("latitude", "longitude", "next.latitude", "next.longitude")
    return (
        with_following(
            located_positions, ["imsi"], ["ts"], ["ts", "latitude", "longitude"]
        )
        .select(
            "imsi",
            "next.ts",
            km.alias("km"),
            (seconds_between("ts", "next.ts") / HOUR_SECONDS).alias("hours"),
        )
        .withColumn("kmh", F.col("km") / F.col("hours"))
        .filter((F.col("km") > min_km) & (F.col("kmh") > max_kmh))
    )


def impossible_travel(
    positions: DataFrame, sites: DataFrame, **thresholds: float
) -> DataFrame:
    """Summarize :func:`impossible_jumps` per subscriber. Jumps suggest a cloned SIM or a shared IMSI."""
    jumps_by_imsi = impossible_jumps(positions, sites, **thresholds).groupBy("imsi")
    return jumps_by_imsi.agg(
        F.count("*").alias("jumps"),
        F.max("kmh").alias("max_kmh"),
        F.min("ts").alias("first_jump_ts"),
    )


def travel_companions(
    handovers: DataFrame,
    min_shared_handovers: int = 3,
    bucket_seconds: int = 5 * MINUTE_SECONDS,
) -> DataFrame:
    """Find subscriber pairs with the same handover in the same time bucket at least ``min_shared_handovers`` times."""
    handover_key = F.struct(
        time_bucket("ts", bucket_seconds).alias("period"), "cgi", "next_cgi"
    )
    shared_handovers = find_shared_items(
        handovers.select("imsi", handover_key).distinct(),
        min_overlap=min_shared_handovers,
    )
    day = F.floor(F.col("item.period") * bucket_seconds / DAY_SECONDS)
    return (
        shared_handovers.groupBy(F.col("a").alias("imsi_a"), F.col("b").alias("imsi_b"))
        .agg(F.count("*").alias("passages"), F.count_distinct(day).alias("days"))
        .filter(F.col("passages") >= min_shared_handovers)
    )
