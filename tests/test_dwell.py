"""Tests for the dwell jobs on text files, and for dwell time against a reference implementation."""

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    create_lines_df,
    write_text_files,
    read_output_text,
)
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.jobs import movement, network
from trailgauge.operators.network.dwell import dwell_time
from trailgauge.sources.signals import SIGNAL_SCHEMA, read_records
from trailgauge.sources.visits import read_visits
from trailgauge.storage.reports import VISIT_QUARANTINE_PATH
from trailgauge.storage.tables import read_loaded, read_quarantine

# Synthetic test data; the last lines of each file are intentionally malformed.
SIGNAL_FILES = {
    "POS_1.txt": [
        "001\te1\t0\tA\t2013-09-12 08:00:00",
        "001\te1\t0\tB\t2013-09-12 08:30:00",
        "001\te1\t0\tB\t2013-09-12 09:00:00",
        "001\te1\t0\tC\t2013-09-12 10:00:00",
        "001\te1\t0\tA\t2013-09-12 11:00:01",
        "002\te2\t0\tA\t2013-09-12 23:30:00",
        "002\te2\t0\tA\t2013-09-13 08:59:00",
        "002\te2\t0\tA\t2013-09-12 xx",
        "002\te2\t0",
        "002\te2\t0\tA\t",
        "002\te2\t0\tA\tgarbage",
    ],
    "NET_1.txt": [
        "001\te1\tA\t2013-09-12 8:45:30.250\tA\twww.example.com",
        "002\te2\tB\t2013-09-12 23:30:00",
        "002\te2\tB\t\tB\twww.example.com",
    ],
}
EXPECTED_MORNING_LINES = ["001|A|00-09|44.5", "001|B|00-09|15.5", "001|B|09-17|60.0"]


def read_output_lines(output_dir):
    return sorted(read_output_text(output_dir).splitlines())


@pytest.mark.parametrize(
    ("timepoints", "lines", "out_of_time"),
    [
        ("09-17-24", [*EXPECTED_MORNING_LINES, "002|B|17-24|30.0"], 3),
        ("9-17", [line.replace("09", "9") for line in EXPECTED_MORNING_LINES], 5),
    ],
)
def test_dwell_job_writes_minutes_and_counts_rejects(
    spark, tmp_path, timepoints, lines, out_of_time
):
    input_dir = write_text_files(tmp_path / "in", {**SIGNAL_FILES, "EMPTY.txt": []})
    result = network.run_dwell_time(
        spark, input_dir, str(tmp_path / "out"), "2013-09-12", TimeSlots(timepoints)
    )
    assert read_output_lines(tmp_path / "out") == lines
    assert result.rejected == {
        "LINESKIP": 2,
        "OUTOFTIMESKIP": out_of_time,
        "TIMESKIP": 1,
        "USERSKIP": 0,
    }


def test_unknown_file_layout_fails_job(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", {**SIGNAL_FILES, "pos_2.txt": ["anything"]}
    )
    with pytest.raises(ValueError, match="pos_2.txt"):
        network.run_dwell_time(
            spark, input_dir, str(tmp_path / "out"), "2013-09-12", DEFAULT_SLOTS
        )
    with pytest.raises(ValueError, match="pos_2.txt"):
        read_records(spark, input_dir)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "date", ["2013-09", "2013-9-12", "20130912", "2013-02-30", "2013-09-12 08", ""]
)
def test_rejects_invalid_date(spark, tmp_path, date):
    with pytest.raises(ValueError):
        network.run_dwell_time(
            spark,
            write_text_files(tmp_path / "in", SIGNAL_FILES),
            str(tmp_path / "out"),
            date,
            DEFAULT_SLOTS,
        )


@pytest.mark.parametrize(
    "timepoints", ["17-09-24", "09-09", "09-25", "09-", "", "nine", "9.5-24"]
)
def test_rejects_invalid_timepoints(timepoints):
    with pytest.raises(ValueError):
        TimeSlots(timepoints)


def test_backfill_overwrites_only_partitions_in_input(spark, tmp_path):
    network.backfill_dwell_time(create_lines_df(spark, SIGNAL_FILES), str(tmp_path))
    assert read_output_lines(tmp_path / "day=2013-09-13") == ["002|A|00-09|1.0"]
    network.backfill_dwell_time(
        create_lines_df(spark, {"POS_2": ["003\te\t0\tZ\t2013-09-13 16:30:00"]}),
        str(tmp_path),
    )
    assert read_output_lines(tmp_path / "day=2013-09-13") == ["003|Z|09-17|30.0"]
    assert read_output_lines(tmp_path / "day=2013-09-12") == [
        *EXPECTED_MORNING_LINES,
        "002|B|17-24|30.0",
    ]


def test_backfill_clears_partition_that_no_longer_has_dwell_time(spark, tmp_path):
    network.backfill_dwell_time(create_lines_df(spark, SIGNAL_FILES), str(tmp_path))
    network.backfill_dwell_time(
        create_lines_df(spark, {"POS_2": ["003\te\t0\tZ\t2013-09-12 10:00:00"]}),
        str(tmp_path),
    )
    assert read_output_text(tmp_path / "day=2013-09-12") == ""
    assert read_output_lines(tmp_path / "day=2013-09-13") == ["002|A|00-09|1.0"]


def test_subdirectories_are_read_and_validated(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", {"POS_1": SIGNAL_FILES["POS_1.txt"][:1]}
    )
    write_text_files(
        tmp_path / "in" / "collector 2",
        {"POS_9": ["009\te\t0\tZ\t2013-09-12 08:00:00"]},
    )
    assert_rows_equal(
        read_records(spark, input_dir).select("imsi"), [("001",), ("009",)]
    )
    write_text_files(tmp_path / "in" / "collector 2", {"junk": ["anything"]})
    with pytest.raises(ValueError, match="collector 2/junk"):
        read_records(spark, input_dir)


def test_reloading_delivery_replaces_all_its_rows(spark, tmp_path):
    for delivery in (1, 11):
        network.load_signals(
            create_lines_df(spark, SIGNAL_FILES), str(tmp_path), delivery
        )
    network.load_signals(
        create_lines_df(spark, {"POS_2": ["003\te\t0\tZ\t2013-09-14 10:00:00"]}),
        str(tmp_path),
        1,
    )
    imsi_counts = (
        read_loaded(spark, str(tmp_path), SIGNAL_SCHEMA).groupBy("imsi").count()
    )
    assert_rows_equal(imsi_counts, [("001", 6), ("002", 3), ("003", 1)])
    assert read_quarantine(spark, str(tmp_path)).count() == 5


@pytest.mark.parametrize("timepoints", ["9-17-24", "09-17-24"])
def test_exported_visits_round_trip_or_are_quarantined(spark, tmp_path, timepoints):
    signals = [("1", "A", "08"), ("1", "B", "16"), ("2|3", "A", "08")]
    files = {
        "POS_1": [
            f"{imsi}\te\t0\t{cgi}\t2024-03-12 {hour}:30:00"
            for imsi, cgi, hour in signals
        ]
    }
    sites = create_df(spark, [("A", "Park"), ("B", "Mill")], "cgi string, loc string")
    slots = TimeSlots(timepoints)
    result = network.export_visits(
        create_lines_df(spark, files), sites, str(tmp_path / "out"), slots
    )
    assert (result.rows.count(), result.quarantined) == (3, 1)
    expected_visits = [
        ("1", parse_ts("2024-03-12 00:00"), "Park"),
        ("1", parse_ts("2024-03-12 09:00"), "Mill"),
    ]
    assert_rows_equal(read_visits(spark, str(tmp_path / "out")), expected_visits)
    quarantine = spark.read.parquet(str(tmp_path / "out" / VISIT_QUARANTINE_PATH))
    assert_rows_equal(
        quarantine, [("2|3", "2024-03-12 00-09", "Park", 30.0, "pipe_in_imsi")]
    )

    input_dir = write_text_files(tmp_path / "in", files)
    next_locations = movement.run_signals_to_next_locations(
        spark, input_dir, sites, str(tmp_path / "chain"), slots
    )
    assert_rows_equal(next_locations, [("Park", "Mill", 1, 1.0)])


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    network.load_signals(
        create_lines_df(spark, SIGNAL_FILES), str(tmp_path), slots=TimeSlots("09-17")
    )
    assert read_loaded(spark, str(tmp_path), SIGNAL_SCHEMA).count() == 7
    reason_counts = read_quarantine(spark, str(tmp_path)).groupBy("reason").count()
    assert_rows_equal(
        reason_counts, [("after_last_slot", 2), ("bad_time", 3), ("short_line", 2)]
    )


TIMESTAMPS = st.builds(
    lambda half_hours, jitter_seconds: parse_ts("2024-03-09 22:00")
    + timedelta(minutes=30 * half_hours, seconds=jitter_seconds),
    st.integers(0, 12),
    st.integers(-1, 1),
)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "1"]), TIMESTAMPS, st.sampled_from(["", "A", "B"])
        ),
        min_size=10,
    )
)
def test_dwell_time_matches_reference_implementation(spark, signals):
    cgi_by_key = {(imsi, ts): cgi for imsi, ts, cgi in sorted(signals)}
    expected = Counter()
    for (imsi, ts), cgi in cgi_by_key.items():
        slot, end_hour = ("00-03", 3) if ts.hour < 3 else ("03-24", 24)
        slot_end = parse_ts(str(ts.date())) + timedelta(hours=end_hour)
        dwell_end = min(
            [
                slot_end,
                *(
                    other_ts
                    for other_imsi, other_ts in cgi_by_key
                    if other_imsi == imsi and other_ts > ts
                ),
            ]
        )
        if dwell_end - ts <= timedelta(hours=1):
            expected[imsi, ts.date(), cgi, slot] += (dwell_end - ts) / timedelta(
                minutes=1
            )
    result = dwell_time(
        create_df(spark, signals * 2, "imsi string, ts timestamp_ntz, cgi string"),
        TimeSlots("03-24"),
    )
    assert_rows_equal(result, [(*key, minutes) for key, minutes in expected.items()])
