"""The command line."""

import os
from unittest import mock

import pytest

from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    write_text_files,
    read_output_text,
)
from trailgauge import cli
from trailgauge.plans import catalog
from trailgauge.sources.datasets import AGENT_RULE_SCHEMA
from trailgauge.storage.versioned import VersionedTable

# Made up for the test.
LOG_LINES = [
    '192.0.2.1 - - [12/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "http://a.example" "Robot"'
]
SIGNALS = {
    "POS_1": ["1\te\t0\tA\t2024-03-12 08:30:00", "short"],
    "NET_1": ["1\te\tB\t2024-03-12 16:45:00"],
}
VISITS = ["1|2024-03-12 00-09|A", "1|2024-03-12 09-17|B"]


def run_cli(*arguments):
    return cli.main([str(argument) for argument in arguments])


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "page-views in",
        "unique-ips in out more",
        "dwell-time in out 2024-03-12",
        "dwell-time in out 2024-03 09-17-24",
        "dwell-time in out 2024-03-12 17-09",
        "next-locations",
        "query no_such_query data out",
    ],
)
def test_wrong_arguments_give_the_usage(capsys, arguments):
    with pytest.raises(SystemExit) as stop:
        run_cli(*arguments.split())
    assert stop.value.code == 2
    assert "usage: trailgauge" in capsys.readouterr().err


def test_every_query_is_listed_with_a_description(capsys):
    assert run_cli("list") == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == catalog.list_queries().keys()
    assert all(description.endswith(".") for description in listed.values())


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "text"),
    [
        (["page-views"], "\t0\n"),
        (["unique-ips", "--robots", ""], "\t1\n"),
        (["bytes-served"], "\t5\n"),
        (["referrers", "--legacy-trim"], "a.exampl\t1\n"),
    ],
)
def test_web_reports_run_once_per_output(tmp_path, capsys, arguments, text):
    arguments = [
        *arguments,
        write_text_files(tmp_path / "in", {"a.log": LOG_LINES}),
        tmp_path / "out",
    ]
    assert run_cli(*arguments) == 0
    assert run_cli(*arguments) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_text(tmp_path / "out") == text


@pytest.mark.usefixtures("spark")
def test_a_missing_input_is_refused(tmp_path, capsys):
    assert run_cli("web-report", tmp_path / "missing", tmp_path / "out") == 1
    assert "does not exist" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("spark")
def test_the_web_report_holds_all_four_reports(tmp_path):
    logs = write_text_files(tmp_path / "in", {"a.log": LOG_LINES})
    assert (
        run_cli("web-report", logs, tmp_path / "out", "--robots", "", "--legacy-trim")
        == 0
    )
    written = {
        report.name: read_output_text(report) for report in (tmp_path / "out").iterdir()
    }
    figures = {"page_views": "\t1\n", "unique_ips": "\t1\n", "bytes_served": "\t5\n"}
    assert written == {**figures, "referrers": "a.exampl\t1\n"}


def test_a_stream_works_off_a_backlog_in_several_batches(spark, tmp_path):
    inbox = write_text_files(
        tmp_path / "in", {f"{number}.log": LOG_LINES for number in range(3)}
    )
    assert (
        run_cli(
            "stream",
            "referrers",
            inbox,
            tmp_path / "store",
            "--once",
            "--batch-bytes",
            len(LOG_LINES[0]) + 1,
        )
        == 0
    )
    table = VersionedTable.open(spark, str(tmp_path / "store" / "referrers"))
    assert table.versions() == [range(3)]
    assert_rows_equal(table.read().select("referrer_host", "hits"), [("a.example", 3)])


@pytest.mark.usefixtures("spark")
def test_next_locations_are_printed(tmp_path, capsys):
    assert (
        run_cli("next-locations", write_text_files(tmp_path / "in", {"visits": VISITS}))
        == 0
    )
    assert capsys.readouterr().out == "(A,B,1.0)\n"


def test_archived_lines_can_be_queried_restored_and_replayed(spark, tmp_path, capsys):
    archive = tmp_path / "data" / "signal_lines.parquet"
    assert run_cli("archive", write_text_files(tmp_path / "in", SIGNALS), archive) == 0

    assert (
        run_cli(
            "query",
            "assign_time_slots",
            archive.parent,
            tmp_path / "slots",
            "--set",
            "timepoints=12",
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "slots")).select("cgi", "slot"),
        [("A", "00-12")],
    )
    assert (
        run_cli(
            "query",
            "assign_time_slots",
            archive.parent,
            tmp_path / "other",
            "--set",
            "colour=red",
        )
        == 1
    )

    assert run_cli("restore", archive, tmp_path / "text", "--prefix", "POS", "NET") == 0
    assert (
        run_cli(
            "dwell-time",
            tmp_path / "text",
            tmp_path / "dwell",
            "2024-03-12",
            "09-17-24",
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "LINESKIP=1\nOUTOFTIMESKIP=0\nTIMESKIP=0\nUSERSKIP=0\n"
    )
    assert sorted(read_output_text(tmp_path / "dwell").split()) == [
        "1|A|00-09|30.0",
        "1|B|09-17|15.0",
    ]

    assert (
        run_cli("replay", "last-cells", archive, tmp_path / "cells", "--batches", "1")
        == 0
    )
    assert (
        run_cli("export", tmp_path / "cells" / "last_cells", tmp_path / "current") == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "current")).select("imsi", "cgi"),
        [("1", "B")],
    )


def test_queries_use_loaded_tables_only_when_told_to(spark, tmp_path, capsys):
    data = tmp_path / "data"
    assert (
        run_cli(
            "archive",
            write_text_files(tmp_path / "all", {"a.log": LOG_LINES * 3}),
            data / "access_lines.parquet",
        )
        == 0
    )
    assert (
        run_cli(
            "load-requests",
            write_text_files(tmp_path / "logs", {"a.log": LOG_LINES}),
            data / "requests",
            20240312100000,
        )
        == 0
    )
    assert (
        run_cli(
            "load-signals",
            write_text_files(tmp_path / "signals", SIGNALS),
            data / "signals",
            1,
        )
        == 0
    )
    for name, source, row in [
        ("bytes_by_content", "loaded", ("", "foreign", 1, 5, 1.0)),
        ("bytes_by_content", "lines", ("", "foreign", 3, 15, 1.0)),
        ("home_work_cells", "loaded", ("1", "A", 30.0, "B", 15.0)),
    ]:
        assert (
            run_cli("query", name, data, tmp_path / source / name, "--source", source)
            == 0
        )
        assert_rows_equal(spark.read.parquet(str(tmp_path / source / name)), [row])
    assert_rows_equal(
        catalog.list_queries()["bytes_by_content"](spark, str(data)),
        [("", "foreign", 3, 15, 1.0)],
    )
    assert (
        run_cli("query", "page_views", data, tmp_path / "mixed", "--source", "loaded")
        == 1
    )
    assert "needs the raw access_lines" in capsys.readouterr().err


def test_settings_reach_the_session(spark, tmp_path):
    with mock.patch.object(cli, "get_session", return_value=spark) as start:
        run_cli(
            "bytes-served",
            tmp_path / "in",
            tmp_path / "out",
            "--conf",
            "a.b=c=d",
            "--conf",
            "e=",
        )
    assert start.call_args.args[1] == {
        "spark.ui.enabled": "false",
        "a.b": "c=d",
        "e": "",
    }


def test_the_help_explains_the_counters(capsys):
    with pytest.raises(SystemExit):
        run_cli("dwell-time", "--help")
    assert {"LINESKIP", "OUTOFTIMESKIP", "TIMESKIP", "USERSKIP"} <= set(
        capsys.readouterr().out.split()
    )


def test_reports_loads_merges_and_streams_share_one_robot_rule(spark, tmp_path, capsys):
    signatures = tmp_path / "signatures"
    create_df(spark, [(1, 1, "FETCH", "robot", None)], AGENT_RULE_SCHEMA).write.parquet(
        str(signatures)
    )
    logs = write_text_files(
        tmp_path / "logs",
        {"a.log": [*LOG_LINES * 2, LOG_LINES[0].replace("Robot", "Fetcher")]},
    )
    os.utime(f"{logs}/a.log", (0, parse_ts("2024-03-12 12:00+00:00").timestamp()))
    rule = ["--signatures", signatures]

    assert run_cli("signature-figures", logs, tmp_path / "report", signatures) == 0
    written = {
        report.name: read_output_text(report)
        for report in (tmp_path / "report").iterdir()
    }
    assert written == {
        "page_views": "\t2\n",
        "unique_ips": "\t1\n",
        "robot_requests": "\t1\n",
    }
    assert run_cli("load-requests", logs, tmp_path / "loaded", 1, *rule) == 0
    assert (
        spark.read.parquet(str(tmp_path / "loaded")).filter("is_page_view").count() == 2
    )
    assert run_cli("merge-web-figures", logs, tmp_path / "daily", 1, *rule) == 0
    assert (
        run_cli("stream", "web-figures", logs, tmp_path / "hourly", "--once", *rule)
        == 0
    )
    assert (
        run_cli(
            "stream",
            "web-sessions",
            logs,
            tmp_path / "visits",
            "--once",
            "--robots",
            "Fetch",
        )
        == 0
    )
    for table in ("daily/figures", "hourly/figures", "visits/sessions"):
        assert_rows_equal(
            VersionedTable.open(spark, str(tmp_path / table))
            .read()
            .select("page_views"),
            [(2,)],
        )
    assert run_cli("merge-web-figures", logs, tmp_path / "daily", 2) == 1
    assert "was built with" in capsys.readouterr().err


def test_trained_models_score_new_data(spark, tmp_path):
    assert (
        run_cli(
            "learn-next-location",
            write_text_files(tmp_path / "old", {"v": VISITS}),
            tmp_path / "a",
            "2024-03-13",
        )
        == 0
    )
    new = write_text_files(tmp_path / "new", {"v": ["2|2024-04-01 00-09|A"]})
    assert run_cli("score-next-location", new, tmp_path / "a", tmp_path / "places") == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "places")).drop("ts"), [("2", "A", "B")]
    )

    logs = write_text_files(tmp_path / "logs", {"a.log": LOG_LINES * 3})
    assert run_cli("learn-robots", logs, tmp_path / "b", "2024-03-13") == 0
    assert run_cli("score-robots", logs, tmp_path / "b", tmp_path / "scores") == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "scores")).drop("day"),
        [("192.0.2.1", 3, True, 0.5)],
    )


@pytest.mark.usefixtures("spark")
def test_sketches_of_several_deliveries_combine(tmp_path, capsys):
    logs = write_text_files(
        tmp_path / "logs", {"a.log": [LOG_LINES[0].replace("Robot", "Glide")]}
    )
    for delivery in (1, 2, 2):
        assert (
            run_cli("estimate-unique-ips", logs, tmp_path / "sketches", delivery) == 0
        )
        printed = capsys.readouterr().out
    assert printed == "all\tall\t2\t1\nday\t2024-03-12\t2\t1\nweek\t2024-03-11\t2\t1\n"


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "job"),
    [
        ("dwell-backfill IN OUT", "jobs.network.backfill_dwell_time"),
        ("export-visits IN IN OUT", "jobs.network.export_visits"),
        (
            "signals-to-next-locations IN IN OUT",
            "jobs.movement.run_signals_to_next_locations",
        ),
        ("merge-web-figures IN OUT 1", "jobs.stores.WebFigureStore"),
        ("merge-dwell IN OUT 1", "jobs.stores.DwellStore"),
        ("merge-model IN OUT 1", "jobs.stores.MovementModelStore"),
        ("erase IN IN IN OUT 001 002", "jobs.erasure.erase_subscribers"),
        ("learn-next-location IN OUT 2024-03-11", "jobs.learning.learn_next_location"),
        ("learn-robots IN OUT 2024-03-11", "jobs.learning.learn_robots"),
        ("learn-segments IN OUT", "jobs.learning.learn_segments"),
        ("learn-forecast IN OUT 2024-03-11", "jobs.learning.learn_visit_forecast"),
        (
            "learn-recommendations IN OUT 2024-03-11",
            "jobs.learning.learn_recommendations",
        ),
        ("learn-embeddings IN OUT", "jobs.learning.learn_embeddings"),
        ("learn-zones IN IN OUT", "jobs.learning.learn_zones"),
    ],
)
def test_a_command_hands_its_output_folder_to_its_job(tmp_path, arguments, job):
    paths = {
        "IN": write_text_files(tmp_path / "in", SIGNALS),
        "OUT": str(tmp_path / "out"),
    }
    with mock.patch(f"trailgauge.{job}", autospec=True) as started:
        assert run_cli(*[paths.get(word, word) for word in arguments.split()]) == 0
    assert paths["OUT"] in started.call_args.args
