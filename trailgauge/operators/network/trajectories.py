"""Stay and trip detection from signals that oscillate between neighbouring cells.

A stationary phone is handed back and forth between the cells in range (the ping-pong effect), splitting one stay into
dozens. The noise is removed in three steps: cells are grouped into locations, brief oscillations (flickers) are
merged into the surrounding stay, and locations that are only passed through become part of a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    add_seconds,
    seconds_between,
    time_bucket,
)
from trailgauge.functions.columns import max_by_weight
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.operators.network.cells import cell_links, handovers
from trailgauge.operators.network.dwell import MAX_SILENCE_SECONDS, convert_to_minutes
from trailgauge.operators.relational import lookup
from trailgauge.operators.sequences import as_spans, collapse_runs, with_following
from trailgauge.storage.scratch import materialize


def cell_places(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Map each cell to its registered ``loc``, falling back to that of the registered cell it bounces with most."""
    registered = sites.filter(F.col("loc") != "").select("cgi", "loc")
    bounce_links = cell_links(handovers(positions).filter("is_bounce"))
    inferred = (
        lookup(bounce_links, registered.toDF("partner", "loc"), ["partner"])
        .groupBy("cgi")
        .agg(max_by_weight("loc", "bounces").alias("loc"))
    )
    return registered.unionByName(inferred.join(registered, "cgi", "left_anti"))


def smooth_flickers(runs: DataFrame, max_flicker: int) -> DataFrame:
    """Reassign the middle run of an A-B-A sequence to location A if the phone returns within ``max_flicker`` seconds.

    The run must have fewer signals than its two neighbours' average, otherwise alternating locations would swap.
    ``flickers`` counts the reassigned signals.
    """
    with_next = with_following(
        runs.withColumn("ts", F.col("start_ts")),
        ["imsi"],
        ["ts"],
        ["ts", "loc", "signals"],
        ["next", "then"],
    )
    # Break ties in signal count in favour of the location name that sorts first.
    neighbour_score = F.struct(
        F.col("signals") + F.col("then.signals"), F.col("next.loc")
    )
    middle_score = F.struct(2 * F.col("next.signals"), F.col("loc"))
    is_brief = seconds_between("next.ts", "then.ts") <= max_flicker
    flickers = with_next.filter(
        (F.col("then.loc") == F.col("loc"))
        & is_brief
        & (neighbour_score > middle_score)
    ).select("imsi", F.col("next.ts").alias("start_ts"), F.col("loc").alias("true_loc"))
    reassigned_count = F.when(
        F.col("true_loc").isNotNull(), F.col("signals")
    ).otherwise(0)
    corrected = runs.join(flickers, ["imsi", "start_ts"], "left")
    return corrected.withColumns(
        {"loc": F.coalesce("true_loc", "loc"), "flickers": reassigned_count}
    ).drop("true_loc")


def detect_stays(
    positions: DataFrame,
    sites: DataFrame,
    min_stay: int = 10 * MINUTE_SECONDS,
    max_flicker: int = 5 * MINUTE_SECONDS,
    max_silence: int = MAX_SILENCE_SECONDS,
) -> DataFrame:
    """Detect each subscriber's stays at a ``loc`` from ``start_ts`` to ``end_ts``, with the last signal at ``last_ts``.

    As with dwell time, a stay extends to the next signal unless the gap exceeds ``max_silence`` seconds. Runs shorter
    than ``min_stay`` seconds are dropped. A cell without a location uses its ``cgi`` as ``loc``.
    """
    positions = materialize(
        positions.filter((F.col("imsi") != "") & (F.col("cgi") != ""))
    )
    located_positions = lookup(
        positions, materialize(cell_places(positions, sites)), ["cgi"], "left"
    )
    spans = as_spans(located_positions).withColumns(
        {"loc": F.coalesce("loc", "cgi"), "signals": F.lit(1)}
    )
    runs = materialize(
        collapse_runs(spans, ["imsi"], "loc", max_gap=max_silence, sums=["signals"])
    )

    def merge_runs(df: DataFrame) -> DataFrame:
        return materialize(
            collapse_runs(
                df, ["imsi"], "loc", max_gap=max_silence, sums=["signals", "flickers"]
            )
        )

    is_within_max_silence = seconds_between("end_ts", "next_start_ts") <= max_silence
    stay_end = F.when(is_within_max_silence, F.col("next_start_ts")).otherwise(
        F.col("end_ts")
    )
    long_runs = merge_runs(smooth_flickers(runs, max_flicker)).filter(
        seconds_between("start_ts", stay_end) >= min_stay
    )
    end_times = long_runs.select(
        "imsi", F.col("end_ts").alias("last_ts"), stay_end.alias("end_ts")
    )
    return (
        merge_runs(long_runs)
        .withColumnRenamed("end_ts", "last_ts")
        .join(end_times, ["imsi", "last_ts"])
    )


def place_dwell_time(stays: DataFrame, slots: TimeSlots = DEFAULT_SLOTS) -> DataFrame:
    """Sum ``stay_minutes`` per subscriber, day, slot and location, splitting :func:`detect_stays` stays by slot."""
    day_offsets = F.sequence(
        F.lit(0),
        F.datediff(F.col("end_ts").cast("date"), F.col("start_ts").cast("date")),
    )
    overlap_seconds = seconds_between(
        F.greatest("start_ts", "slot_start"), F.least("end_ts", "slot_end")
    )
    return convert_to_minutes(
        stays.withColumn("days_later", F.explode(day_offsets))
        .withColumn("day", F.date_add(F.col("start_ts").cast("date"), "days_later"))
        .select("*", F.inline(slots.of_day("day")))
        .filter(overlap_seconds > 0)
        .groupBy("imsi", "day", "slot", "loc")
        .agg(F.sum(overlap_seconds).alias("seconds"))
    )


def stays_and_trips(
    stays: DataFrame,
    jumps: DataFrame,
    max_trip: int = 3 * HOUR_SECONDS,
    margin: int = HOUR_SECONDS,
) -> DataFrame:
    """Build a timeline of the stays from :func:`detect_stays` and the trips between them, labelled by ``kind``.

    A ``trip`` goes from ``loc`` to a different ``next_loc`` within ``max_trip`` seconds. The departure time is
    unknown, so a trip starts at the last signal at ``loc`` and overlaps the end of that stay. If the subscriber has
    one of the ``jumps`` (``imsi`` and ``ts``) during the trip or within ``margin`` seconds of it, the IMSI is in use at
    two locations at once and the trip is labelled ``impossible_trip``.
    """
    arrivals = stays.select(
        "imsi", F.col("start_ts").alias("next_start_ts"), F.col("loc").alias("next_loc")
    )
    trips = materialize(
        stays.join(arrivals, ["imsi", "next_start_ts"])
        .select(
            "imsi",
            F.col("last_ts").alias("start_ts"),
            F.col("next_start_ts").alias("end_ts"),
            "loc",
            "next_loc",
        )
        .filter(
            (F.col("loc") != F.col("next_loc"))
            & (seconds_between("start_ts", "end_ts") <= max_trip)
        )
    )
    range_start = add_seconds("start_ts", -margin)
    range_end = add_seconds("end_ts", margin)
    hour_buckets = F.explode(
        F.sequence(
            time_bucket(range_start, HOUR_SECONDS), time_bucket(range_end, HOUR_SECONDS)
        )
    )
    candidates = trips.withColumn("hour", hour_buckets).join(
        jumps.withColumn("hour", time_bucket("ts", HOUR_SECONDS)), ["imsi", "hour"]
    )
    impossible_trips = (
        candidates.filter(F.col("ts").between(range_start, range_end))
        .select("imsi", "start_ts")
        .distinct()
    )
    flagged_trips = trips.join(
        impossible_trips.withColumn("kind", F.lit("impossible_trip")),
        ["imsi", "start_ts"],
        "left",
    )

    timeline = stays.withColumn("kind", F.lit("stay")).unionByName(
        flagged_trips, allowMissingColumns=True
    )
    minutes = (seconds_between("start_ts", "end_ts") / MINUTE_SECONDS).alias("minutes")
    filled = timeline.fillna({"kind": "trip", "signals": 0, "flickers": 0})
    return filled.select(
        "imsi",
        "kind",
        "start_ts",
        "end_ts",
        "loc",
        "next_loc",
        minutes,
        "signals",
        "flickers",
    )


def trip_flows(timeline: DataFrame) -> DataFrame:
    """Aggregate :func:`stays_and_trips` into valid trips, subscribers and mean minutes per route and arrival hour."""
    return (
        timeline.filter(F.col("kind") == "trip")
        .groupBy("loc", "next_loc", F.hour("end_ts").alias("arrival_hour"))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("imsi").alias("subscribers"),
            F.avg("minutes").alias("mean_minutes"),
        )
    )
