"""Trajectory denoising recovers a known itinerary from signals that oscillate between cells."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise
from statistics import fmean

from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from trailgauge.functions.slots import TimeSlots
from trailgauge.operators.network import trajectories
from trailgauge.operators.network.identities import impossible_jumps
from trailgauge.plans.network import queries as network

SITES = [
    ("h1", "Home"),
    ("h2", "Home"),
    ("n1", "Next door"),
    ("r1", "Road"),
    ("w1", "Work"),
    ("w2", None),
]
START = parse_ts("2024-03-09 23:00")


def ts_at_minute(minute):
    return START + timedelta(minutes=minute)


def test_recovers_itinerary_from_noisy_signals(spark):
    # Synthetic data: one signal per minute, with every third signal from another cell in range of the phone.
    rng = random.Random(5)
    home_cells = [
        cell for _ in range(40) for cell in ("h1", rng.choice(["h2", "n1"]), "h1")
    ]
    work_cells = [*["w1", "w2", "w1"] * 10, *["w2"] * 30]
    cells = [*home_cells, "n1", "r1", "r1", "unregistered", *work_cells]
    positions = [
        ("1", ts_at_minute(minute), cell) for minute, cell in enumerate(cells)
    ] + [("1", ts_at_minute(900), "h2")]

    stays_df = trajectories.detect_stays(
        create_df(spark, positions, "imsi string, ts timestamp_ntz, cgi string"),
        create_df(spark, SITES, "cgi string, loc string"),
    )
    assert_rows_equal(
        trajectories.stays_and_trips(
            stays_df, create_df(spark, [], "imsi string, ts timestamp_ntz")
        ).drop("imsi"),
        [
            (
                "stay",
                ts_at_minute(0),
                ts_at_minute(120),
                "Home",
                None,
                120.0,
                120,
                home_cells.count("n1"),
            ),
            ("trip", ts_at_minute(119), ts_at_minute(124), "Home", "Work", 5.0, 0, 0),
            ("stay", ts_at_minute(124), ts_at_minute(183), "Work", None, 59.0, 60, 0),
        ],
    )


def test_sparse_signals_follow_dwell_time_rules_and_impossible_trips_are_flagged(spark):
    # Synthetic data: the second IMSI appears 1,000 km away in the middle of its trip.
    site_rows = [
        ("h", "Home", 0.0, 0.0),
        ("w", "Work", 0.0, 0.1),
        ("f", "Far", 0.0, 9.0),
    ]
    sites_df = create_df(
        spark, site_rows, "cgi string, loc string, latitude double, longitude double"
    )
    itinerary = [(60, "h"), (110, "w"), (170, "w"), (231, "h")]
    position_rows = [
        (imsi, ts_at_minute(minute), cgi) for imsi in "12" for minute, cgi in itinerary
    ] + [("2", ts_at_minute(105), "f")]
    positions_df = create_df(
        spark, position_rows, "imsi string, ts timestamp_ntz, cgi string"
    )
    stays_df = trajectories.detect_stays(positions_df, sites_df)
    dwell_df = trajectories.place_dwell_time(stays_df).select(
        "imsi", "loc", "stay_minutes"
    )
    assert_rows_equal(
        dwell_df,
        [
            ("1", "Home", 50.0),
            ("1", "Work", 60.0),
            ("2", "Home", 45.0),
            ("2", "Work", 60.0),
        ],
    )

    timelines_df = trajectories.stays_and_trips(
        stays_df, impossible_jumps(positions_df, sites_df)
    )
    assert_rows_equal(
        timelines_df.filter("kind != 'stay'").select("imsi", "kind"),
        [("1", "trip"), ("2", "impossible_trip")],
    )
    assert_rows_equal(
        trajectories.trip_flows(timelines_df), [("Home", "Work", 0, 1, 1, 50.0)]
    )


def test_denoised_timelines_are_consistent_and_have_fewer_stays(
    spark, data_dir, audited
):
    segments = collect_sorted_rows(
        audited(network.trajectory_denoising(spark, data_dir))
    )
    segments.sort(key=lambda row: (row[0], *row[2:4], row[1] != "stay"))
    for _, timeline in groupby(segments, key=lambda row: row[0]):
        for (_, kind, _, end, loc, next_loc, *_), (
            _,
            later_kind,
            later_start,
            later_end,
            later_loc,
            *_,
        ) in pairwise(timeline):
            if kind != "stay":
                assert (later_kind, later_start, later_loc) == ("stay", end, next_loc)
            elif later_kind != "stay":
                assert later_start <= end <= later_end and loc == later_loc
            else:
                assert end < later_start
    assert all(row[6] >= 10 for row in segments if row[1] == "stay")
    ((raw_stay_count,),) = fetch_sql_rows(
        data_dir, "SELECT count(*) FROM stays", stays="cell_stays"
    )
    assert 0 < sum(row[1] == "stay" for row in segments) < 0.6 * raw_stay_count


def test_trip_flows_match_aggregated_trips(spark, awkward_dir, audited):
    flows = defaultdict(list)
    for imsi, kind, _, end, loc, next_loc, minutes, *_ in collect_sorted_rows(
        network.trajectory_denoising(spark, awkward_dir)
    ):
        if kind == "trip":
            flows[loc, next_loc, end.hour].append((imsi, minutes))
    expected = [
        (*key, len(trips), len(dict(trips)), fmean(m for _, m in trips))
        for key, trips in flows.items()
    ]
    assert expected
    assert_rows_equal(audited(network.trip_flows(spark, awkward_dir)), expected)


def test_stay_is_split_at_slot_boundaries_and_midnight(spark):
    stays = [
        ("1", parse_ts("2024-03-09 16:30"), parse_ts("2024-03-10 09:00"), "Home"),
        ("2", START, START, "Road"),
    ]
    schema = "imsi string, start_ts timestamp_ntz, end_ts timestamp_ntz, loc string"
    assert_rows_equal(
        trajectories.place_dwell_time(
            create_df(spark, stays, schema), TimeSlots("09-17")
        ),
        [
            ("1", date(2024, 3, 9), "09-17", "Home", 30.0),
            ("1", date(2024, 3, 10), "00-09", "Home", 540.0),
        ],
    )
