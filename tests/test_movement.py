"""Tests for the next-location jobs, using text files on disk and hand-computed expected results."""

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    create_lines_df,
    write_text_files,
    read_output_text,
)
from trailgauge.jobs import movement, network
from trailgauge.operators.movement import model, patterns, prediction
from trailgauge.sources.visits import read_visits

# Synthetic data; the last four lines are intentionally malformed.
VISITS = [
    "u1|2013-09-01 00-12|A",
    "u1|2013-09-01 12-17|B",
    "u1|2013-09-01 17-24|B",
    "u1|2013-09-02 00-09|C",
    "u2|2013-09-01 09-17|D",
    "u2|2013-09-01 00-09|B",
    "u3|2013-09-01 00-09|B",
    'u3|2013-09-01 09-17|码头, "east"|ignored',
    "u3|2013-09-01 17-24|A",
    "u4|2013-09-01 00-09|A",
    "u4|2013-09-01 9-17|B",
    "u4|2013-09-01 09-17|",
    "|2013-09-01 09-17|B",
    "imsi|time|loc",
]
SIGNALS = {
    "POS_1": ["1\te\t0\tc1\t2024-03-12 08:30:00"],
    "POS_2": ["1\te\t0\tc2\t2024-03-12 16:00:00", "1\te\t0\tc3\t2024-03-12 16:20:00"],
    "NET_1": ["1\te\tc1\t2024-03-12 16:35:00", "1\te\tc1\t2024-03-12 23:59:00"],
}
SITES = [("c1", "Home"), ("c2", "Mill"), ("c3", "Mill")]


def create_visits_df(spark, tmp_path, histories):
    """Build hourly visits from one string per subscriber; each character is a location and a space starts a new day."""
    lines = [
        f"{imsi}|2024-03-{day + 1:02} {hour:02}|{loc}"
        for imsi, history in histories.items()
        for day, locs in enumerate(history.split())
        for hour, loc in enumerate(locs)
    ]
    return read_visits(spark, write_text_files(tmp_path / "visits", {"all.txt": lines}))


def test_top_three_are_not_renormalized_and_twelve_hour_gaps_are_excluded(
    spark, tmp_path
):
    result = movement.run_next_locations(
        spark, write_text_files(tmp_path / "in", {"visits.txt": VISITS})
    )
    assert_rows_equal(
        result,
        [
            ("B", "B", 1, 0.25),
            ("B", "C", 1, 0.25),
            ("B", "D", 1, 0.25),
            ('码头, "east"', "A", 1, 1.0),
        ],
    )


def test_heavily_duplicated_visit_produces_self_transitions(spark, tmp_path):
    lines = ["1|2024-03-01 00|A"] * 25_001 + ["1|2031-03-01 00|B"]
    pairs = model.visit_pairs(
        read_visits(spark, write_text_files(tmp_path / "in", {"visits.txt": lines}))
    )
    pair_counts = pairs.groupBy("loc", "next_loc", "continuous").count()
    assert_rows_equal(pair_counts, [("A", "A", True, 25_000), ("A", "B", False, 1)])


def test_routes_collapse_repeated_locations_and_split_at_gaps(spark, tmp_path):
    visits = create_visits_df(
        spark, tmp_path, {"1": "ABBBCD", "2": "AABCABC", "3": "ABC D", "4": "AB CD"}
    )
    assert_rows_equal(
        patterns.frequent_routes(visits, min_subscribers=2), [("A|B|C", 3, 3, 4)]
    )


def test_subscriber_history_outranks_global_popularity(spark, tmp_path):
    visits = create_visits_df(
        spark, tmp_path, {"crowd": "HA HA HA HB HB HC HC", "loner": "HZ H", "new": "H"}
    )
    assert_rows_equal(
        prediction.predict_next_location(visits, k=2),
        [
            ("loner", 1, "H", "Z", 9 / 16),
            ("loner", 2, "H", "A", 3 / 16),
            ("new", 1, "H", "A", 3 / 8),
            ("new", 2, "H", "B", 2 / 8),
        ],
    )


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    sites = create_df(spark, SITES, "cgi string, loc string")
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(movement, "main_places", interrupt)
        movement.run_signals_to_next_locations(
            spark, write_text_files(tmp_path / "in", SIGNALS), sites, str(output)
        )
    assert [stage.name for stage in output.iterdir()] == ["dwell"]

    result = movement.run_signals_to_next_locations(
        spark, str(tmp_path / "no longer needed"), sites, str(output)
    )
    assert_rows_equal(result, [("Home", "Mill", 1, 1.0), ("Mill", "Home", 1, 1.0)])
    assert sorted(stage.name for stage in output.iterdir()) == [
        "dwell",
        "model",
        "visits",
    ]
    with pytest.raises(ValueError, match="was built with"):
        movement.run_signals_to_next_locations(
            spark, str(tmp_path / "in"), sites, str(output), k=1
        )


def test_exported_visits_are_valid_input_for_next_location_job(spark, tmp_path):
    output = tmp_path / "visits"
    network.export_visits(
        create_lines_df(spark, SIGNALS),
        create_df(spark, SITES, "cgi string, loc string"),
        str(output),
    )
    expected_lines = [
        "1|2024-03-12 00-09|Home",
        "1|2024-03-12 09-17|Mill",
        "1|2024-03-12 17-24|Home",
    ]
    assert sorted(read_output_text(output).splitlines()) == expected_lines
    assert_rows_equal(
        movement.run_next_locations(spark, str(output)),
        [("Home", "Mill", 1, 1.0), ("Mill", "Home", 1, 1.0)],
    )
