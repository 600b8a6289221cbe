"""Subscriber-level metrics: stays, inactivity gaps, home and work locations, and mobility radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    MINUTE_SECONDS,
    epoch_seconds,
    is_weekend,
    seconds_between,
    time_bucket,
)
from trailgauge.functions.columns import max_by_weight
from trailgauge.functions.geo import distance_km
from trailgauge.operators.network.cells import with_coordinates
from trailgauge.operators.network.dwell import MAX_SILENCE_SECONDS, convert_to_minutes
from trailgauge.operators.relational import lookup
from trailgauge.operators.sequences import as_spans, collapse_runs
from trailgauge.storage.scratch import materialize


def cell_stays(
    positions: DataFrame, max_silence: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Sessionize positions into continuous stays in one cell, across slots and days, with a count of ``signals``."""
    spans = as_spans(positions).withColumn("signals", F.lit(1))
    stays = collapse_runs(spans, ["imsi"], "cgi", max_gap=max_silence, sums=["signals"])
    return stays.select("imsi", "start_ts", "end_ts", "cgi", "signals")


def phone_off_periods(
    signals: DataFrame, max_silence: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Find inactivity gaps longer than ``max_silence`` seconds, with the cells before and after each gap.

    Such a gap cannot fit inside a time bucket of ``max_silence`` seconds, so only the first and last position of each
    bucket are shuffled.
    """
    bucket_bounds = signals.groupBy(
        time_bucket("ts", max_silence).alias("period"), "imsi"
    ).agg(
        F.max(F.struct((-epoch_seconds("ts")).alias("earliness"), "cgi", "ts")).alias(
            "first"
        ),
        F.max(F.struct("ts", "cgi")).alias("last"),
    )
    return (
        bucket_bounds.withColumn(
            "next", F.lead("first").over(Window.partitionBy("imsi").orderBy("period"))
        )
        .select(
            "imsi",
            F.col("last.ts").alias("last_ts"),
            F.col("next.ts").alias("next_ts"),
            F.col("last.cgi").alias("last_cgi"),
            F.col("next.cgi").alias("next_cgi"),
            seconds_between("last.ts", "next.ts").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > max_silence)
    )


def main_places(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each subscriber's top location by dwell time in each slot, as visit line fields plus ``stay_minutes``."""
    serializable_sites = sites.filter(F.col("loc").rlike(r"\A[^|\r\n]+\z")).select(
        "cgi", "loc"
    )
    # Slot labels keep their boundaries as written, but visit lines require zero-padded hours.
    padded_slot = F.regexp_replace("slot", r"\b\d\b", "0$0")
    return convert_to_minutes(
        lookup(dwell.filter(F.col("imsi") != ""), serializable_sites, ["cgi"])
        .groupBy("day", "slot", "imsi", "loc")
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy("day", "slot", "imsi")
        .agg(
            max_by_weight("loc", "seconds").alias("loc"),
            F.max("seconds").alias("seconds"),
        )
        .select(
            "imsi",
            F.concat_ws(" ", "day", padded_slot).alias("time_text"),
            "loc",
            "seconds",
        )
    )


def home_work_cells(
    dwell: DataFrame, home_slot: str = "00-09", work_slot: str = "09-17"
) -> DataFrame:
    """Return each subscriber's top cell by dwell time in ``home_slot`` (any day) and ``work_slot`` (weekdays)."""
    anchor_filters = {
        "home": F.col("slot") == home_slot,
        "work": (F.col("slot") == work_slot) & ~is_weekend("day"),
    }
    per_cell = (
        dwell.filter(
            (F.col("imsi") != "")
            & (F.col("cgi") != "")
            & (anchor_filters["home"] | anchor_filters["work"])
        )
        .groupBy("imsi", "cgi")
        .agg(
            *[
                F.sum(F.when(condition, F.col("seconds"))).alias(anchor)
                for anchor, condition in anchor_filters.items()
            ]
        )
    )
    return per_cell.groupBy("imsi").agg(
        max_by_weight("cgi", "home").alias("home_cgi"),
        (F.max("home") / MINUTE_SECONDS).alias("home_minutes"),
        max_by_weight("cgi", "work").alias("work_cgi"),
        (F.max("work") / MINUTE_SECONDS).alias("work_minutes"),
    )


def commute_flows(anchors: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate :func:`home_work_cells` into subscriber count, share and mean distance per home and work district."""
    commuters = anchors.dropna(subset=["home_cgi", "work_cgi"])
    for anchor in ("home", "work"):
        prefixed_sites = sites.toDF(*[f"{anchor}_{name}" for name in sites.columns])
        commuters = lookup(commuters, prefixed_sites, [f"{anchor}_cgi"], "left").fillna(
            "", [f"{anchor}_district"]
        )
    km = distance_km(
        "home_latitude", "home_longitude", "work_latitude", "work_longitude"
    )
    flows = commuters.groupBy("home_district", "work_district").agg(
        F.count("*").alias("subscribers"), F.avg(km).alias("mean_km")
    )
    share = F.col("subscribers") / F.sum("subscribers").over(
        Window.partitionBy("home_district")
    )
    return flows.select(
        "home_district", "work_district", "subscribers", share.alias("share"), "mean_km"
    )


def place_catchment(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Break down dwell time at each registered location by role (resident, worker or visitor) and home district.

    ``share`` is the row's fraction of the total minutes at its location. An unknown home district is the empty string.
    """
    dwell = materialize(dwell.filter(F.col("imsi") != ""))
    home_sites = sites.select("cgi", "loc", "district").toDF(
        "home_cgi", "home_loc", "home_district"
    )
    anchors = lookup(home_work_cells(dwell), home_sites, ["home_cgi"], "left")
    anchors = lookup(
        anchors,
        sites.select("cgi", "loc").toDF("work_cgi", "work_loc"),
        ["work_cgi"],
        "left",
    )
    located_dwell = lookup(dwell, sites.select("cgi", "loc").dropna(), ["cgi"])
    per_location = located_dwell.groupBy("imsi", "loc").agg(
        F.sum("seconds").alias("seconds")
    )
    loc = F.col("loc")
    role = (
        F.when(loc == F.col("home_loc"), "resident")
        .when(loc == F.col("work_loc"), "worker")
        .otherwise("visitor")
    )
    catchment = (
        lookup(per_location, anchors, ["imsi"], "left")
        .groupBy(
            "loc",
            role.alias("role"),
            F.coalesce("home_district", F.lit("")).alias("home_district"),
        )
        .agg(F.count("*").alias("subscribers"), F.sum("seconds").alias("seconds"))
    )
    # Window partitions stay small: a location has at most three rows per district.
    share = F.col("seconds") / F.sum("seconds").over(Window.partitionBy("loc"))
    return catchment.withColumns(
        {"stay_minutes": F.col("seconds") / MINUTE_SECONDS, "share": share}
    ).drop("seconds")


def mobility_radius(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each subscriber's activity centroid and radius of gyration, both weighted by dwell time."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("seconds")) / F.sum("seconds")

    def compute_centroid(axis: str) -> Column:
        # Floating-point error in the mean of identical values would give a stationary phone a non-zero radius.
        mean = F.when(F.min(axis) == F.max(axis), F.min(axis)).otherwise(
            weighted_mean(F.col(axis))
        )
        return mean.alias(f"centre_{axis}")

    per_cell = (
        dwell.filter(F.col("imsi") != "")
        .groupBy("imsi", "cgi")
        .agg(F.sum("seconds").alias("seconds"))
    )
    located_dwell = with_coordinates(per_cell, sites)
    centroids = located_dwell.groupBy("imsi").agg(
        F.count("*").alias("cells"),
        compute_centroid("latitude"),
        compute_centroid("longitude"),
    )
    km = distance_km("latitude", "longitude", "centre_latitude", "centre_longitude")
    passthrough_cols = [
        F.first(name).alias(name)
        for name in ("cells", "centre_latitude", "centre_longitude")
    ]
    radius = F.sqrt(weighted_mean(F.pow(km, 2))).alias("radius_km")
    return (
        lookup(located_dwell, centroids, ["imsi"])
        .groupBy("imsi")
        .agg(*passthrough_cols, radius)
    )
