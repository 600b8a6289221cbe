"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restart without loss or duplicates."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, parse_ts, create_df, write_text_files
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.lines import stream_text_lines
from trailgauge.sources.signals import SIGNAL_SCHEMA
from trailgauge.storage.tables import read_loaded, read_quarantine
from trailgauge.streaming import movement, network, web
from trailgauge.streaming.runner import run_available_now

# Query name -> (input feed, streaming job, output table reader).
JOBS = {
    "stream_web_kpis": (
        DataFolder.access_lines,
        web.hourly_figures,
        web.read_hourly_figures,
    ),
    "stream_referrer_counts": (
        DataFolder.access_lines,
        web.referrer_counts,
        web.read_referrer_counts,
    ),
    "stream_web_sessions": (
        DataFolder.access_lines,
        web.visitor_sessions,
        web.read_visitor_sessions,
    ),
    "stream_signal_load": (
        DataFolder.signal_lines,
        network.load_signals,
        network.read_loaded_signals,
    ),
    "stream_dwell_time": (
        DataFolder.signal_lines,
        network.dwell_time,
        network.read_dwell_time,
    ),
    "stream_last_cell": (
        DataFolder.signal_lines,
        network.last_cells,
        network.read_last_cells,
    ),
    "stream_cell_load": (
        DataFolder.signal_lines,
        network.cell_load,
        network.read_cell_load,
    ),
    "stream_next_locations": (
        DataFolder.visit_lines,
        movement.movement_model,
        movement.read_next_locations,
    ),
}
ARRIVAL_ERROR_SQL = "WHEN ts > arrived_at THEN 'future_dated' WHEN arrived_at > ts + INTERVAL 48 HOUR THEN 'late'"
SIGNAL_ERRORS_SQL = f"""
    SELECT CASE WHEN time_text IS NULL THEN 'short_line' WHEN ts IS NULL THEN 'bad_time' {ARRIVAL_ERROR_SQL} END AS fault,
           count(*)
    FROM checked WHERE fault IS NOT NULL GROUP BY fault
"""


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_inbox_file(inbox, name, arrived_utc, lines):
    write_text_files(inbox, {name: lines})
    mtime = parse_ts(f"{arrived_utc}+00:00").timestamp()
    os.utime(inbox / name, (mtime, mtime))


def test_stateful_job_recovers_from_failed_commit(spark, tmp_path, stop_before_commit):
    def run_stream():
        run_available_now(
            network.last_cells(
                stream_text_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
            )
        )

    write_inbox_file(
        tmp_path / "in",
        "POS_1",
        "2024-03-10 12:00",
        [f"{imsi}\te\t0\tA\t2024-03-10 10:00:00" for imsi in "12"],
    )
    run_stream()
    write_inbox_file(
        tmp_path / "in",
        "NET_2",
        "2024-03-10 18:00",
        ["1\te\tB\t2024-03-10 02:30:00", "1\te\tC\t2031-01-01 00:00:00"],
    )
    with stop_before_commit(), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    signal_ts = parse_ts("2024-03-10 10:00")
    expected = [
        ("1", "A", parse_ts("2024-03-10 02:30"), signal_ts),
        ("2", "A", signal_ts, signal_ts),
    ]
    assert_rows_equal(network.read_last_cells(spark, str(tmp_path / "out")), expected)


def test_signals_at_lateness_threshold_are_loaded_exactly_once(spark, tmp_path):
    old_line, unseen_line, latest_line = (
        f"1\te\t0\t{cell_and_date} 08:00:00"
        for cell_and_date in ("A\t2024-03-09", "B\t2024-03-09", "C\t2024-03-11")
    )
    # Midnight UTC is 08:00 in the network's time zone.
    for name, lines in (
        ("POS_1", [old_line, latest_line]),
        ("POS_2", [latest_line]),
        ("POS_3", [old_line, unseen_line]),
    ):
        write_inbox_file(tmp_path / "in", name, "2024-03-11 00:00", lines)
        stream_df = stream_text_lines(spark, str(tmp_path / "in"), "Asia/Shanghai")
        run_available_now(network.load_signals(stream_df, str(tmp_path / "out")))
    loaded_df = read_loaded(spark, str(tmp_path / "out" / "signals"), SIGNAL_SCHEMA)
    assert_rows_equal(loaded_df.select("cgi"), [("A",), ("B",), ("C",)])


@pytest.mark.parametrize(
    ("job", "owner", "step", "position"),
    [
        (network.load_signals, network, "load_delivery", 0),
        (network.dwell_time, network.DwellStore, "apply", 2),
        (web.hourly_figures, web.WebFigureStore, "apply", 2),
    ],
)
def test_single_task_batch_is_reread_as_multiple_partitions(
    spark, configure, tmp_path, monkeypatch, job, owner, step, position
):
    # Synthetic data: each job accepts one of the two line formats and rejects the other.
    templates = [
        "{}\te\t0\tA\t2024-03-12 10:00:00",
        '{} - - [12/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"',
    ]
    write_inbox_file(
        tmp_path / "in",
        "POS_1",
        "2024-03-12 12:00",
        [template.format(n) for n in range(2000) for template in templates],
    )
    configure({"spark.sql.files.maxRecordsPerFile": "250"})
    partition_sizes = []

    def record_partition_sizes(*args):
        partition_sizes.extend(
            size
            for _, size in args[position]
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    monkeypatch.setattr(owner, step, record_partition_sizes)
    run_available_now(
        job(stream_text_lines(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    )
    assert sum(partition_sizes) == (4000 if job is network.load_signals else 2000)
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_scoring_appends_each_visit_once(spark, tmp_path):
    counts_df = create_df(
        spark,
        [("A", "C", 2), ("A", "B", 2), ("A", "A", 1)],
        "loc string, next_loc string, cnt bigint",
    )
    counts_df.write.parquet(str(tmp_path / "model"))
    for name, lines in (
        ("first", ["1|2024-03-11 09-17|A"] * 2),
        ("second", ["2|2020-01-01 00-09|Z"]),
    ):
        write_inbox_file(tmp_path / "in", name, "2024-03-12 00:00", lines)
        lines = stream_text_lines(spark, str(tmp_path / "in"))
        run_available_now(
            movement.score_visits(lines, str(tmp_path / "out"), str(tmp_path / "model"))
        )
        remove_last_commit(tmp_path / "out")
    expected = [("1", parse_ts("2024-03-11 09:00"), "A", "B", 0.4)] * 2 + [
        ("2", parse_ts("2020-01-01"), "Z", None, None)
    ]
    assert_rows_equal(
        movement.read_scored_visits(spark, str(tmp_path / "out")), expected
    )


def test_reads_files_recursively_regardless_of_age(spark, tmp_path):
    inbox = tmp_path / "in"
    for folder, imsi, day in (
        (inbox, "1", "2024-03-12"),
        (inbox / "backlog", "2", "2024-02-11"),
    ):
        write_inbox_file(
            folder, "POS_1", f"{day} 12:00", [f"{imsi}\te\t0\tA\t{day} 10:00:00"]
        )
        run_available_now(
            network.last_cells(
                stream_text_lines(spark, str(inbox)), str(tmp_path / "out")
            )
        )
    assert_rows_equal(
        network.read_last_cells(spark, str(tmp_path / "out")).select("imsi"),
        [("1",), ("2",)],
    )


def test_on_time_signals_in_late_discovered_files_are_counted_or_quarantined(
    spark, tmp_path
):
    deliveries = [
        ("12 18:00", {"A": "12 18"}),
        ("12 18:00", {"B": "12 18"}),
        ("12 12:00", {"C": "10 14", "D": "10 18"}),
        ("12 12:00", {"E": "10 15"}),
    ]
    for delivery_id, (arrival, cells) in enumerate(deliveries):
        lines = [f"1\te\t0\t{cgi}\t2024-03-{hour}:00:00" for cgi, hour in cells.items()]
        write_inbox_file(
            tmp_path / "in", f"POS_{delivery_id}", f"2024-03-{arrival}", lines
        )
        for job in (network.load_signals, network.cell_load):
            run_available_now(
                job(
                    stream_text_lines(spark, str(tmp_path / "in")),
                    str(tmp_path / job.__name__),
                )
            )
    assert_rows_equal(
        network.read_cell_load(spark, str(tmp_path / "cell_load")).select("cgi"),
        zip("ABCDE"),
    )
    assert_rows_equal(
        network.read_loaded_signals(spark, str(tmp_path / "load_signals")).select(
            "cgi"
        ),
        zip("ABD"),
    )
    quarantine_df = read_quarantine(spark, str(tmp_path / "load_signals" / "signals"))
    assert_rows_equal(
        quarantine_df.drop("line"),
        [("POS_2", "out_of_order"), ("POS_3", "out_of_order")],
    )
