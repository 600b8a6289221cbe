"""Network-level metrics: load, handovers and usage per cell, location and district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import MINUTE_SECONDS, add_seconds, seconds_between
from trailgauge.functions.columns import with_columns_evaluated_once, max_by_weight
from trailgauge.functions.geo import distance_km
from trailgauge.functions.text import ascii_lower, host_or_text
from trailgauge.operators.network.dwell import MAX_SILENCE_SECONDS, convert_to_minutes
from trailgauge.operators.relational import lookup, top_k
from trailgauge.operators.sequences import with_following

BOUNCE_SECONDS = 2 * MINUTE_SECONDS
# Weight of a bounce relative to a handover. Bounces only occur between overlapping cells, so they imply proximity.
HANDOVERS_PER_BOUNCE = 20
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_site_names(df: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Left join the given string columns from the cell registry on ``cgi``, filling nulls with the empty string."""
    return lookup(df, sites.select("cgi", *columns), ["cgi"], "left").fillna(
        "", list(columns)
    )


def with_coordinates(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each row's cell, and drop the rows for which either is unknown."""
    located_sites = sites.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return lookup(df, located_sites.select("cgi", "latitude", "longitude"), ["cgi"])


def dwell_rollup(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate distinct subscribers and minutes per day and slot at cell, place, district and network grain."""
    unit_by_grain = {
        "cell": F.col("cgi"),
        "place": F.col("loc"),
        "district": F.col("district"),
        "network": F.lit(""),
    }
    grains = F.array(
        *[
            F.struct(F.lit(grain).alias("grain"), unit.alias("unit"))
            for grain, unit in unit_by_grain.items()
        ]
    )
    group_keys = ["day", "slot", "grain", "unit"]
    return convert_to_minutes(
        with_site_names(dwell, sites, "loc", "district")
        .select("*", F.inline(grains))
        .groupBy(*group_keys, "imsi")
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("subscribers"), F.sum("seconds").alias("seconds"))
    )


def dwell_quantiles(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of stay minutes per district and slot."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_cols = [
        (quantiles[index] / MINUTE_SECONDS).alias(f"p{p}")
        for index, p in enumerate(percentiles)
    ]
    return (
        with_site_names(dwell, sites, "district")
        .groupBy("district", "slot")
        .agg(F.count("*").alias("n"), *percentile_cols)
    )


def peak_occupancy(intervals: DataFrame) -> DataFrame:
    """Compute peak concurrent subscribers per cell and day from active intervals, and when the peak first occurred.

    Arrivals and departures are pre-aggregated into a net change per second, so even for the busiest cell the running
    total covers at most one row per second of the day.
    """

    def make_event(ts: Column, delta: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(delta).alias("change"))

    events = F.array(
        make_event(F.col("ts"), 1),
        make_event(add_seconds("ts", F.col("gap_seconds")), -1),
    )
    running_window = (
        Window.partitionBy("day", "cgi")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.select("cgi", "day", F.inline(events))
        .groupBy("day", "cgi", "ts")
        .agg(F.sum("change").alias("change"))
        .withColumn("present", F.sum("change").over(running_window))
        .groupBy("day", "cgi")
        .agg(
            F.max("present").alias("peak_subscribers"),
            max_by_weight("ts", "present").alias("peak_ts"),
        )
        .select("cgi", "day", "peak_subscribers", "peak_ts")
    )


def handovers(
    positions: DataFrame,
    max_silence: int = MAX_SILENCE_SECONDS,
    bounce_seconds: int = BOUNCE_SECONDS,
) -> DataFrame:
    """Return active phones' handovers from ``cgi`` to ``next_cgi`` at ``ts``; ``is_bounce`` flags a quick return."""
    valid_positions = positions.filter((F.col("imsi") != "") & (F.col("cgi") != ""))
    lookahead_seconds = max_silence + bounce_seconds
    with_next = with_following(
        valid_positions,
        ["imsi"],
        ["ts"],
        ["ts", "cgi"],
        ["next", "then"],
        reach=lookahead_seconds,
    )
    cell_changes = with_next.filter(
        (F.col("next.cgi") != F.col("cgi"))
        & (seconds_between("ts", "next.ts") <= max_silence)
    )
    returns_quickly = (F.col("then.cgi") == F.col("cgi")) & (
        seconds_between("next.ts", "then.ts") <= bounce_seconds
    )
    is_bounce = F.coalesce(returns_quickly, F.lit(False))
    return cell_changes.select(
        "imsi",
        "next.ts",
        "cgi",
        F.col("next.cgi").alias("next_cgi"),
        is_bounce.alias("is_bounce"),
    )


def handover_counts(handover_events: DataFrame) -> DataFrame:
    """Count handovers, distinct subscribers and bounces per directed pair of cells."""
    return handover_events.groupBy("cgi", "next_cgi").agg(
        F.count("*").alias("handovers"),
        F.count_distinct("imsi").alias("subscribers"),
        F.count_if("is_bounce").alias("bounces"),
    )


def cell_links(handover_events: DataFrame) -> DataFrame:
    """Count ``handovers`` and ``bounces`` between each ``cgi`` and ``partner``, summed over both directions."""
    both_directions = F.array(F.array("cgi", "next_cgi"), F.array("next_cgi", "cgi"))
    return (
        handover_events.select(F.explode(both_directions).alias("cells"), "is_bounce")
        .groupBy(F.col("cells")[0].alias("cgi"), F.col("cells")[1].alias("partner"))
        .agg(F.count("*").alias("handovers"), F.count_if("is_bounce").alias("bounces"))
    )


def estimate_positions(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate each cell's position as the weighted centroid of its registered partners in :func:`cell_links`.

    Partners are weighted by squared link strength, so occasional handovers from distant cells have little effect. The
    cell's own registered position is never used, so the distance to it, ``offset_km``, both measures the estimation
    error and reveals suspect registry entries. It is null for cells without registered coordinates.
    """
    weight = F.pow(F.col("handovers") + HANDOVERS_PER_BOUNCE * F.col("bounces"), 2)
    centroid_cols = [
        (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    located_links = with_coordinates(links, sites)
    estimates = located_links.groupBy(F.col("partner").alias("cgi")).agg(
        F.count("*").alias("partners"), *centroid_cols
    )
    registered_positions = sites.select(
        "cgi", F.struct("latitude", "longitude").alias("entry")
    )
    offset = distance_km("latitude", "longitude", "entry.latitude", "entry.longitude")
    return (
        estimates.join(registered_positions, "cgi", "left")
        .withColumn("offset_km", offset)
        .drop("entry")
    )


def top_hosts(signals: DataFrame, sites: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` internet hosts by distinct subscribers for each district and slot."""
    accesses = with_columns_evaluated_once(
        signals.filter((F.col("feed") == "NET") & (F.col("url") != "")),
        host=host_or_text("url"),
    )
    host_counts = (
        with_site_names(accesses, sites, "district")
        .groupBy("district", "slot", ascii_lower("host").alias("host"))
        .agg(
            F.count_distinct("imsi").alias("subscribers"),
            F.count("*").alias("accesses"),
        )
    )
    ranked = top_k(
        host_counts,
        ["district", "slot"],
        [F.desc("subscribers"), F.desc("accesses"), "host"],
        k,
        "host_rank",
    )
    return ranked.select(
        "district", "slot", "host_rank", "host", "subscribers", "accesses"
    )
