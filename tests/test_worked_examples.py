"""Small synthetic test cases with manually calculated results, independent of the SQL definitions."""

from datetime import date

import pytest

from tests.awkward import write_tables
from tests.support import assert_rows_equal, parse_ts
from trailgauge.plans import catalog


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a catalog query on only the given input lines and lookup rows."""

    def run_query(name, log=(), pos=(), net=(), visits=(), **lookups):
        def build_line_rows(file_name, lines):
            return [(file_name, parse_ts("2024-04-01"), line) for line in lines]

        feeds = {
            "access_lines": build_line_rows("log", log),
            "signal_lines": build_line_rows(
                "POS",
                [f"{imsi}\te\t0\t{cgi}\t2024-03-{time}" for imsi, cgi, time in pos],
            )
            + build_line_rows(
                "NET", [f"{imsi}\te\t{cgi}\t2024-03-{time}" for imsi, cgi, time in net]
            ),
            "visit_lines": build_line_rows(
                "visits",
                [f"{imsi}|2024-03-{hour}-24|{loc}" for imsi, hour, loc in visits],
            ),
        }
        return catalog.list_queries()[name](
            spark, write_tables(tmp_path, feeds | lookups)
        )

    return run_query


def make_log_line(
    ip="a", time="12:10:00:00", path="/", status="200", size="10", agent="Glide"
):
    return f'{ip} - - [{time[:2]}/Mar/2024{time[2:]} +0000] "GET {path} HTTP/1.1" {status} {size} "-" "{agent}"'


def test_area_lookup_prefers_narrowest_ip_block_then_lowest_id(run):
    blocks = [
        (1, 0, 2**24, "Wide"),
        (3, 10, 19, "Later"),
        (2, 15, 24, "Earlier"),
        (4, 12, 12, None),
    ]
    log = [
        make_log_line(f"0.0.0.{last_octet}")
        for last_octet in (9, 10, 12, 15, 19, 24, 25, 256)
    ]
    log += [
        make_log_line("0.0.0.010", agent="bot"),
        make_log_line("0.0.0.15", status="404", size="-"),
        make_log_line("1.0.0.1"),
    ]
    expected = [
        ("Wide", 2, 2, 2, 20),
        ("Later", 2, 1, 1, 20),
        ("Earlier", 4, 3, 3, 30),
        ("", 3, 3, 3, 30),
    ]
    assert_rows_equal(run("traffic_by_area", log, ip_blocks=blocks), expected)


AGENT_RULES = [
    (1, None, "gl", "browser", "Short"),
    (2, 9, "GLIDE/2", "robot", "Poser"),
    (3, 9, "/2", "library", "Tied"),
    (4, 1, "a.c", "robot", None),
    (5, 0, "", "robot", "Empty"),
    (6, 5, "a.c+", "browser", "Longer"),
]
USER_AGENTS = ["Glide/1", "Glide/1", "glide/2", "x/2", "A.C+", "abc bot"]


def test_user_agent_is_classified_by_first_matching_rule_by_precedence_and_id(run):
    expected = [
        ("browser", "Short", 2, 1, 20, 0),
        ("robot", "Poser", 1, 1, 10, 0),
        ("library", "Tied", 1, 1, 10, 0),
        ("robot", "", 1, 1, 10, 0),
        ("", "", 1, 1, 10, 1),
    ]
    assert_rows_equal(
        run(
            "traffic_by_agent",
            [make_log_line(agent=agent) for agent in USER_AGENTS],
            agent_rules=AGENT_RULES,
        ),
        expected,
    )


def test_signature_kpis_use_agent_rules_instead_of_keywords(run):
    log = [make_log_line(agent[:3], agent=agent) for agent in USER_AGENTS] + [
        make_log_line("late", status="404")
    ]
    assert_rows_equal(
        run("signature_web_kpis", log, agent_rules=AGENT_RULES), [(4, 4, 2)]
    )


def test_funnel_steps_are_strictly_ordered_and_attributed_to_start_date(run):
    clicks = {
        "in_time": [
            ("board-", "11:10:00:00"),
            ("thread-", "11:10:00:01"),
            ("post.php", "11:10:30:00"),
        ],
        "too_slow": [
            ("board-", "11:10:00:00"),
            ("thread-", "11:10:20:00"),
            ("post.php", "11:10:30:01"),
        ],
        "at_once": [
            ("board-", "11:10:00:00"),
            ("thread-", "11:10:00:00"),
            ("post.php", "11:10:01:00"),
        ],
        "overnight": [
            ("board-", "11:23:50:00"),
            ("board-", "12:00:05:00"),
            ("thread-", "12:00:10:00"),
        ],
        "no_start": [("Board-", "13:10:00:00"), ("thread-", "13:10:01:00")],
    }
    log = [
        make_log_line(ip, time, f"/{page}1")
        for ip, pages in clicks.items()
        for page, time in pages
    ]
    log += [make_log_line("overnight", "12:00:11:00", "/post.php", "400")]
    log += [make_log_line("r", "11:10:00:00", "/board-", agent="bot")]
    first_day = date(2024, 3, 11)
    second_day = date(2024, 3, 12)
    expected = [
        (first_day, 1, 4, 1.0),
        (first_day, 2, 3, 0.75),
        (first_day, 3, 1, 0.25),
    ]
    expected += [
        (second_day, 1, 1, 1.0),
        (second_day, 2, 1, 1.0),
        (second_day, 3, 0, 0.0),
    ]
    assert_rows_equal(run("conversion_funnel", log * 2), expected)


def test_rolling_window_spans_seven_calendar_days_regardless_of_traffic(run):
    ip_days = [
        ("a", "01"),
        ("a", "01"),
        ("b", "01"),
        ("b", "07"),
        ("c", "08"),
        ("a", "20"),
    ]
    log = [
        *[make_log_line(ip, f"{day}:10:00:00") for ip, day in ip_days],
        make_log_line("d", "09:10:00:00", agent="bot"),
    ]
    expected = [(1, 2, 2, 2), (7, 1, 2, 0), (8, 1, 2, 1), (20, 1, 1, 0)]
    assert_rows_equal(
        run("rolling_unique_ips", log),
        [(date(2024, 3, day), *counts) for day, *counts in expected],
    )


def test_second_order_transitions_include_duplicate_visits(run):
    visits = [
        *[("1", "01 00", "A")] * 3,
        *[("1", "01 09", "B")] * 2,
        ("1", "01 17", "C"),
        ("1", "02 05", "D"),
    ]
    expected = [
        ("A", "A", "A", 1, 0.5),
        ("A", "A", "B", 1, 0.5),
        ("A", "B", "B", 1, 1.0),
        ("B", "B", "C", 1, 1.0),
    ]
    assert_rows_equal(run("second_order_next_locations", visits=visits), expected)


def test_occupancy_forecast_accumulates_in_absorbing_state(run):
    visits = [
        ("1", "01 00", "A"),
        ("1", "01 09", "A"),
        ("1", "01 17", "B"),
        ("2", "05 00", "A"),
        ("3", "05 00", "Z"),
    ]
    occupancy_at_a = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625]
    expected = [
        (step, *row)
        for step, remaining in enumerate(occupancy_at_a)
        for row in (("A", remaining), ("B", 2 - remaining), ("Z", 1.0))
    ]
    assert_rows_equal(run("crowd_forecast", visits=visits), expected)


def test_network_access_joins_to_latest_position_in_past_hour(run):
    pos = [
        ("1", "A", "11 23:30:00"),
        ("1", "B", "11 23:30:00"),
        ("2", "C", "12 00:30:00"),
    ]
    net = [
        ("1", cgi, time)
        for cgi, time in [
            ("B", "11 23:29:59"),
            ("B", "11 23:30:00"),
            ("A", "12 00:30:00"),
        ]
        * 2
    ]
    expected = [
        ("1", parse_ts("2024-03-11 23:29:59"), "B", None, None, None),
        (
            "1",
            parse_ts("2024-03-11 23:30:00"),
            "B",
            parse_ts("2024-03-11 23:30:00"),
            "B",
            True,
        ),
        (
            "1",
            parse_ts("2024-03-12 00:30:00"),
            "A",
            parse_ts("2024-03-11 23:30:00"),
            "B",
            False,
        ),
        ("1", parse_ts("2024-03-12 00:30:01"), "B", None, None, None),
    ]
    assert_rows_equal(
        run("net_last_position", pos=pos, net=[*net, ("1", "B", "12 00:30:01")]),
        expected,
    )


def test_ping_pong_handover_requires_return_within_two_minutes(run):
    pos = [
        ("1", "A", "11 23:00:00"),
        ("1", "", "11 23:30:00"),
        ("1", "B", "12 00:00:00"),
        ("1", "A", "12 00:02:00"),
    ]
    pos += [
        ("1", "B", "12 00:04:01"),
        ("1", "C", "12 01:04:02"),
        ("2", "A", "12 09:00:00"),
        ("2", "B", "12 09:00:01"),
    ]
    assert_rows_equal(
        run("cell_handovers", pos=pos), [("A", "B", 3, 2, 1), ("B", "A", 1, 1, 0)]
    )


def test_simultaneous_departure_and_arrival_do_not_increase_peak_occupancy(run):
    pos = [
        ("1", "A", "12 08:00:00"),
        ("1", "B", "12 08:30:00"),
        ("2", "A", "12 08:30:00"),
        ("3", "B", "12 08:45:00"),
    ]
    pos += [("4", "A", "12 07:59:59")]
    day = date(2024, 3, 12)
    expected = [
        ("A", day, 1, parse_ts("2024-03-12 08:00")),
        ("B", day, 2, parse_ts("2024-03-12 08:45")),
    ]
    assert_rows_equal(run("cell_peak_occupancy", pos=pos), expected)


def test_place_catchment_classifies_residents_workers_and_visitors(run):
    sites = [
        ("A", "Park", "North", None, None),
        ("B", "Mill", None, None, None),
        ("C", None, "South", None, None),
    ]
    pos = [
        ("1", "A", "12 08:30:00"),
        ("1", "B", "12 16:50:00"),
        ("2", "C", "12 08:00:00"),
        ("2", "A", "12 23:50:00"),
    ]
    pos += [
        ("3", "B", "12 08:40:00"),
        ("3", "B", "12 16:40:00"),
        ("", "A", "12 08:30:00"),
    ]
    expected = [
        ("Park", "resident", "North", 1, 30.0, 0.75),
        ("Park", "visitor", "South", 1, 10.0, 0.25),
        ("Mill", "worker", "North", 1, 10.0, 0.2),
        ("Mill", "resident", "", 1, 40.0, 0.8),
    ]
    assert_rows_equal(run("place_catchment", pos=pos, cell_sites=sites), expected)
