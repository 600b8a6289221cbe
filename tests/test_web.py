"""Tests for the web jobs using text files on disk and manually calculated expected results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_lines_df,
    write_text_files,
    read_output_text,
)
from trailgauge.functions.traffic import TrafficRules
from trailgauge.jobs import web
from trailgauge.operators.web import audience, content, sessions
from trailgauge.sources.access_log import (
    REQUEST_SCHEMA,
    parse_log,
    parse_requests,
    read_log,
)
from trailgauge.storage.reports import write_kpi
from trailgauge.storage.tables import read_loaded, read_quarantine


def make_log_line(
    ip="192.0.2.1",
    time="12/Mar/2024:10:00:00 +0000",
    path="/",
    status=200,
    size=1,
    referrer="-",
    agent="Glide",
):
    return f'{ip} - - [{time}] "GET {path} HTTP/1.1" {status} {size} "{referrer}" "{agent}"'


# Synthetic data; the last three lines are intentionally malformed.
LOG_LINES = [
    make_log_line(size=100, referrer="http://www.example.com/x"),
    make_log_line(size=200, referrer="http://www.example.com", status="0200"),
    make_log_line(
        "192.0.2.2", path="/ctp080113.php", size=30, referrer="http://www.example.com/x"
    ),
    make_log_line("192.0.2.3", path="/?popwin_js", size=40),
    make_log_line(
        "192.0.2.4",
        status=404,
        size=50,
        referrer="https://me@search.example.org:8443/?q=a|b",
    ),
    make_log_line("192.0.2.5", size=60, agent="NosySpider/2.1"),
    make_log_line(
        "192.0.2.6",
        status="-",
        size=3_000_000_000,
        referrer="android-app://org.example.mail/",
    ),
    make_log_line(
        "192.0.2.7", time="31/Feb/2024:10:00:00 +0000", size="-", referrer=""
    ),
    make_log_line("192.0.2.8") + ' "extra"',
    make_log_line("192.0.2.9", agent='say \\"hi\\"'),
    "",
]


@pytest.fixture
def logs(tmp_path):
    return write_text_files(
        tmp_path / "logs", {"a.log": LOG_LINES[:4], "b.log": LOG_LINES[4:]}
    )


@pytest.mark.parametrize(
    ("job", "options", "text"),
    [
        (web.run_page_views, {}, "\t4\n"),
        (web.run_page_views, {"rules": TrafficRules(robot_pattern=None)}, "\t5\n"),
        (web.run_page_views, {"rules": TrafficRules(excluded_requests=())}, "\t6\n"),
        (web.run_unique_ips, {}, "\t6\n"),
        (web.run_bytes_served, {}, "\t3000000480\n"),
        (
            web.run_referrers,
            {},
            "\t2\nandroid-app://org.example.mail/\t1\nsearch.example.org\t1\nwww.example.com\t2\n",
        ),
        (
            web.run_referrers,
            {"legacy_trim": True},
            "\t2\nandroid-app://org.example.mail\t1\nsearch.example.org\t1\nwww.example.co\t1\nwww.example.com\t1\n",
        ),
    ],
)
def test_reports_match_expected_text_exactly(spark, logs, tmp_path, job, options, text):
    job(spark, logs, str(tmp_path / "out"), **options)
    assert read_output_text(tmp_path / "out") == text
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_parsed_fields_preserve_quotes_and_brackets(spark, logs):
    fields = (
        "192.0.2.7",
        "-",
        "-",
        "[31/Feb/2024:10:00:00 +0000]",
        '"GET / HTTP/1.1"',
        200,
        None,
        '""',
        '"Glide"',
    )
    assert_rows_equal(read_log(spark, logs).filter("ip >= '192.0.2.7'"), [fields])


def test_report_is_globally_sorted_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hosts = [f"{i * 37 % 101}.example" for i in range(101)] + [
        "𠀋.example",
        "ｚ.example",
    ]
    logs = write_text_files(
        tmp_path / "logs",
        {"a.log": [make_log_line(referrer=f"http://{host}/") for host in hosts]},
    )
    web.run_referrers(spark, logs, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_text(tmp_path / "out") == "".join(
        f"{host}\t1\n" for host in sorted(hosts, key=str.encode)
    )


def test_existing_output_directory_is_not_overwritten(spark, logs, tmp_path):
    output_dir = write_text_files(tmp_path / "out", {"part-0": ["earlier"]})
    with pytest.raises(FileExistsError):
        web.run_page_views(spark, logs, output_dir)
    assert read_output_text(tmp_path / "out") == "earlier\n"


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(8, numPartitions=8).select(
        F.expr("IF(id < 7, id, raise_error('stop'))").alias("n")
    )
    with pytest.raises(PySparkException):
        write_kpi(failing_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_load_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "requests")
    late_line = make_log_line("192.0.2.10", time="13/Mar/2024:07:59:59 +0800")
    for delivery, lines in (
        (1, [*LOG_LINES, None]),
        (2, [late_line]),
        (1, [*LOG_LINES, None]),
    ):
        web.load_requests(
            create_lines_df(spark, {"a.log": lines}), table_path, delivery
        )
    assert_rows_equal(
        read_loaded(spark, table_path, REQUEST_SCHEMA).groupBy("day").count(),
        [(date(2024, 3, 12), 8)],
    )
    malformed = [("a.log", line, "malformed") for line in [*LOG_LINES[8:], None]]
    assert_rows_equal(
        read_quarantine(spark, table_path),
        [("a.log", LOG_LINES[7], "untimed"), *malformed],
    )
    assert (tmp_path / "requests" / "outcome=loaded" / "day=2024-03-12").is_dir()


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(spark):
    times = [
        "09/Mar/2024:23:45:00",
        "10/Mar/2024:00:15:00",
        "10/Mar/2024:00:15:00",
        "10/Mar/2024:00:45:01",
    ]
    lines = [
        make_log_line(time=f"{time} +0000", path=path)
        for time, path in zip(times, ["/a", "/b", "/a?x", "/a"])
    ]
    assert_rows_equal(
        sessions.web_sessions(
            parse_requests(create_lines_df(spark, {"a.log": lines}))
        ).drop("ip", "user_agent"),
        [
            (parse_ts("2024-03-09 23:45"), parse_ts("2024-03-10 00:15"), 3, 2, 3),
            (parse_ts("2024-03-10 00:45:01"), parse_ts("2024-03-10 00:45:01"), 1, 1, 1),
        ],
    )


def test_detects_burst_across_bucket_boundary(spark):
    times = ["02:09:01", "02:09:30", "02:09:30", "02:10:01", "02:10:29", "02:10:30"]
    requests_df = parse_requests(
        create_lines_df(
            spark,
            {"a.log": [make_log_line(time=f"10/Mar/2024:{t} +0000") for t in times]},
        )
    )
    assert_rows_equal(
        audience.request_bursts(requests_df, min_requests=4),
        [("192.0.2.1", parse_ts("2024-03-10 02:09:30"), 4, 6, 0)],
    )


def test_search_terms_are_decoded_once_and_normalized(spark):
    queries = [
        "q=+Caf%C3%A9++Noir",
        "faq=1&q=caf%C3%A9%20noir&q=other#top",
        "q=%2541",
        "q=%E5",
        "q=50%",
        "Q=no",
        "q=+",
    ]
    log_df = parse_log(
        create_lines_df(
            spark,
            {
                "a.log": [
                    make_log_line(referrer=f"http://s.example/?{query}")
                    for query in queries
                ]
            },
        )
    )
    assert_rows_equal(
        content.search_terms(log_df),
        [("s.example", "café noir", 2, 1), ("s.example", "%41", 1, 1)],
    )


def test_broken_link_is_recovered_only_after_a_later_200(spark):
    responses = [
        ("/same", 404, 5),
        ("/same", 200, 5),
        ("/same", "-", 6),
        ("/later", 404, 5),
        ("/later", 200, 6),
    ]
    lines = [
        make_log_line(path=path, status=status, time=f"12/Mar/2024:10:00:0{s} +0000")
        for path, status, s in responses
    ]
    links_df = content.broken_links(
        parse_requests(create_lines_df(spark, {"a.log": lines}))
    )
    expected = [("/same", None, False), ("/later", None, True)]
    assert_rows_equal(
        links_df.select("path", "top_referrer_host", "recovered"), expected
    )
