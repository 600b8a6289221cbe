"""Edge-case dataset generator. All values, including the corrupted ones, are synthetic test data.

Low key cardinality makes ties common, and one hot key accounts for about a third of each feed. Gaps between records
fall on and around every threshold, so event sequences cross slot, day and bucket boundaries in every combination.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, parse_ts
from trailgauge.sources.datasets import (
    AGENT_RULE_SCHEMA,
    CELL_SITE_SCHEMA,
    IP_BLOCK_SCHEMA,
)
from trailgauge.sources.lines import LINE_SCHEMA

SCHEMAS = {
    "access_lines": LINE_SCHEMA,
    "signal_lines": LINE_SCHEMA,
    "visit_lines": LINE_SCHEMA,
    "cell_sites": CELL_SITE_SCHEMA,
    "agent_rules": AGENT_RULE_SCHEMA,
    "ip_blocks": IP_BLOCK_SCHEMA,
}
HOUR_SECONDS = 3600
ARRIVAL_DELAYS = [
    0,
    1,
    HOUR_SECONDS,
    HOUR_SECONDS,
    6 * HOUR_SECONDS,
    24 * HOUR_SECONDS,
    48 * HOUR_SECONDS,
    48 * HOUR_SECONDS + 0.5,
    9 * 24 * HOUR_SECONDS,
    -0.5,
]

IPS = [
    *["10.0.0.1", "10.0.0.255", "10.0.1.0", "010.0.0.1", "10.9.9.9"],
    *["10.0.0.256", "255.255.255.255", "2001:db8::1", ""],
]
USER_AGENTS = [
    *['"Glide/5.0 (X)"'] * 2,
    '"RoBOT/1.*"',
    '"a_b SLURP"',
    '"ſlurp spİder É"',
    "bare",
    '"bare"',
    '""',
]
PAGE_REQUESTS = [
    *['"GET / HTTP/1.1"', '"GET /thread-a.HTML?x=1.js HTTP/1.1"', '"POST /post.php"'],
    *['"GET /board-ｚ HTTP/1.0"', '"GET /board-𠀋 HTTP/1.0"'],
]
REQUESTS = [
    *PAGE_REQUESTS * 3,
    *['"GET /s.CSS HTTP/1.1"', '"GET /x.tar.gz HTTP/1.1"', '"GET ?q HTTP/1.1"'],
    *['"GET  /gap"', '"GET /a b c"', "-", '""'],
    *[
        '"GET /ctp080113.php HTTP/1.1"',
        '"GET /?popwin_js HTTP/1.1"',
        '"GET /CTP080113 HTTP/1.1"',
        '"GET /d. HTTP/1.1"',
    ],
]
STATUSES = [*["200"] * 10, "0200", "404", "404", "304", "-", "", "99999999999"]
SIZES = ["0", "7", "0012", "3000000000", "-", "", "9" * 20]
REFERRERS = [
    *[
        '"-"',
        "-",
        '""',
        "",
        "ab",
        '"x"',
        "http://bare.example/",
        '"no url\tat all"',
        '"android-app://mail/"',
    ],
    *['"http://www.velmuboard.example"', '"HTTP://WWW.Velmuboard.example:80/"'],
    *['"https://u:p@[::1]:8/x"', '"ftp:///x"'],
    *[
        '"http://a_b.example:port/"',
        '"http://𠀋.example#𠀋"',
        '"http://a.example:80\N{LINE SEPARATOR}"',
    ],
    *[
        f'"http://s.example/?{query}"'
        for query in ("q=A++%C3%89+", "faq=1&q=a%20%C3%89&q=b#c")
    ],
    *[f'"http://s.example/?{query}"' for query in ("Q=a", "q=&q=a", "x#?q=a")],
    *[
        f'"http://s.example/?{query}"'
        for query in ("q=%", "q=%+1", "q=%E5", "q=%EF%BF%BD", "q=%2541|é?", "a=?q=b")
    ],
]
BAD_LOG_TIMES = [
    *[
        "-",
        "[]",
        "[31/Feb/2024:10:00:00 +0000]",
        "[01/mar/2024:10:00:00 +0000]",
        "[01/Mar/2024:24:00:00 +0000]",
    ],
    *[
        "[01/Mar/2024:10:00:60 +0000]",
        "[01/Mar/2024:10:00:00 +1801]",
        "[01/Mar/2024:10:00:00]",
    ],
    *["[01/Jan/1970:00:00:01 +0800]", "[01/Jul/2031:00:00:00 -0000]"],
]

# The last two values sort differently by UTF-8 bytes than by UTF-16 code units.
LOCATIONS = ["Park", "Park", "Mill", "mill", "Mill ", '"Gate", east', "ｚ", "𠀋"]
CELLS = ["A", "A", "B", "B", "C", "D", "E", "F", "A ", "", "G|H", "ｚ", "𠀋"]
URLS = [
    "a.example",
    "HTTP://A.example/x",
    "https://É.example:1/",
    "http://b.example:x/",
    "B.example",
    "c",
    "d",
    "",
]
SIGNAL_TIME_FORMATS = [
    *["%Y-%m-%d %H:%M:%S"] * 40,
    *["%Y-%m-%d %H:%M:%S.250", "%Y-%m-%d %-H:%-M:%-S LT"],
    *["%Y-%m-%d %H:%M:%S0", "%Y-%m-%d 24:00:00", "%Y-%m-%d %H:61:00"],
    *[
        "%Y-%m-%dT%H:%M:%S",
        " %Y-%m-%d %H:%M:%S",
        "%Y-%m-%d",
        "2023-02-29 %H:%M:%S",
        "1969-12-31 23:%M:%S",
        "",
    ],
]
VISIT_TIME_FORMATS = [
    *["%Y-%m-%d %H-24"] * 30,
    *["%Y-%m-%d %H", "%Y-%m-%d 24-25", "%Y-%m-%d 9-17", "%Y/%m/%d %H", "2024-02-30 %H"],
]

CELL_SITES = [
    ("A", "Park", "North", 10.1, 20.3),
    ("B", "Park", "North", 10.1, 20.3),
    ("C", "Mill", "South", 10.9, 20.0),
    ("D", None, None, -10.0, -159.0),
    ("E", "Bad|name", "South", None, 20.0),
    ("", "Mill", "", 10.2, 20.2),
    ("ｚ", "", "North", 10.1, None),
    ("unused", "Mill", "East", 0.0, 0.0),
]
AGENT_RULES = [
    (1, None, "glide", "browser", "Any"),
    (2, 5, "GLIDE/5.0 (", "browser", None),
    (3, 5, "(x)", "mobile browser", "X"),
    (4, 1, "", "robot", "Empty"),
    (5, 1, None, "robot", "Null"),
    (6, 2, ".*", None, "Star"),
    (7, 3, "_", "library", "Underscore"),
    (8, 0, "é", "robot", "Accent"),
    (9, None, "bare", "feed reader", "Bare"),
    (10, 2**31 - 1, 'e"', "library", "Quote"),
]
BASE_IP = 10 << 24
IP_BLOCKS = [
    (1, BASE_IP, BASE_IP + 255, "Narrow"),
    (2, BASE_IP + 1, BASE_IP + 256, "Tied"),
    (3, BASE_IP + 255, BASE_IP + 255, None),
    (4, BASE_IP, BASE_IP + 2**22, "Wide"),
    (5, -(2**63), 2**63 - 1, "Everything"),
    (6, BASE_IP + 9, BASE_IP, "Backwards"),
    (7, 2**40, 2**41, "Beyond"),
]


def _generate_timestamps(
    rng: random.Random, start_times: Sequence[str], gaps: Sequence[int], count: int
) -> Iterator[datetime]:
    ts = parse_ts(rng.choice(start_times))
    for _ in range(count):
        ts += timedelta(seconds=rng.choice(gaps))
        yield ts


def _simulate_arrivals(
    rng: random.Random, prefix: str, ts: datetime, line: str
) -> Iterator[tuple]:
    """Yield early, on-time or late arrival records for a line, occasionally duplicated or corrupted."""
    for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
        arrival_ts = ts + timedelta(seconds=rng.choice(ARRIVAL_DELAYS))
        corrupted_lines = [
            None,
            "",
            line[: len(line) // 2],
            line + " ",
            line + "\t\t",
            line + "|more\tfields",
        ]
        yield f"{prefix}_{arrival_ts:%m%d}", arrival_ts, (
            rng.choice(corrupted_lines) if rng.random() < 0.05 else line
        )


def _generate_access_lines(rng: random.Random) -> Iterator[tuple]:
    start_times = [
        "2024-03-02 22:00",
        "2024-03-03 23:00",
        "2024-03-10 01:30",
        "2024-03-11 23:30",
    ]
    browsing_gaps = [0, 1, 59, 600, 1799, 1800, 1801, 7 * HOUR_SECONDS]
    burst_gaps = [0, 0, 0, 1, 1, 2, 7]
    for visit_index in range(60):
        ip = rng.choice(IPS[:1] * 4 + IPS)
        user_agent = rng.choice(USER_AGENTS)
        for ts in _generate_timestamps(
            rng,
            start_times,
            *((burst_gaps, 50) if visit_index % 10 == 0 else (browsing_gaps, 16)),
        ):
            offset_minutes = rng.choice([0, 480, -330, 1080])
            utc_offset = f"{'-' if offset_minutes < 0 else '+'}{abs(offset_minutes) // 60:02}{abs(offset_minutes) % 60:02}"
            formatted_ts = f"[{ts + timedelta(minutes=offset_minutes):%d/%b/%Y:%H:%M:%S} {utc_offset}]"
            time_field = (
                rng.choice(BAD_LOG_TIMES) if rng.random() < 0.05 else formatted_ts
            )
            fields = [
                rng.choice(values) for values in (REQUESTS, STATUSES, SIZES, REFERRERS)
            ]
            yield from _simulate_arrivals(
                rng,
                "access",
                ts,
                " ".join([ip, "-", "-", time_field, *fields, user_agent]),
            )


def _generate_signal_lines(rng: random.Random) -> Iterator[tuple]:
    start_times = [
        "2024-03-09 23:00",
        "2024-03-11 06:00",
        "2024-03-11 22:00",
        "2024-03-12 08:00",
        "2024-03-12 16:00",
    ]
    for _ in range(30):
        imsi_pool = ["000"] * 6 + ["", *(f"0{number}" for number in range(12))]
        imsis = {rng.choice(imsi_pool) for _ in range(rng.choice([1, 2]))}
        cell, imei_offset = "A", 0
        for ts in _generate_timestamps(
            rng, start_times, [0, 1, 1, 60, 120, 121, 300, 3599, 3600, 3601], 30
        ):
            cell = rng.choice([cell, "A", rng.choice(CELLS)])
            imei_offset = rng.choice([imei_offset] * 8 + [0, 1])
            for imsi in sorted(imsis):
                imei = rng.choice(
                    [f"0{int(imsi or 20) * 4 // 3 + imei_offset}"] * 9 + [""]
                )
                time_field = ts.strftime(rng.choice(SIGNAL_TIME_FORMATS))
                feed = rng.choice(["POS"] * 10 + ["NET"] * 10 + ["pos"])
                feed_fields = (
                    [cell, time_field, cell, rng.choice(URLS)]
                    if feed == "NET"
                    else ["0", cell, time_field]
                )
                yield from _simulate_arrivals(
                    rng, feed, ts, "\t".join([imsi, imei, *feed_fields])
                )


def _generate_visit_lines(rng: random.Random) -> Iterator[tuple]:
    start_times = ["2024-02-22", "2024-03-01", "2024-03-07"]
    gaps = [hours * HOUR_SECONDS for hours in (0, 0, 1, 2, 7, 8, 9, 11, 11, 12, 60)]
    for trip_index in range(36):
        imsi = rng.choice(["000"] * 8 + ["", *(f"0{number}" for number in range(16))])
        location_pool = [
            *rng.sample(LOCATIONS, rng.randint(1, len(LOCATIONS))) * 6,
            f"Dead end {trip_index}",
        ]
        location = "Park"
        for ts in _generate_timestamps(rng, start_times, gaps, 30):
            location = rng.choice([location, *rng.choices(location_pool, k=2)])
            yield from _simulate_arrivals(
                rng,
                "visits",
                ts,
                f"{imsi}|{ts.strftime(rng.choice(VISIT_TIME_FORMATS))}|{location}",
            )
    yield "visits_last", parse_ts("2024-03-20"), "hermit|2024-03-09 00-09|Hut"
    yield "visits_last", parse_ts("2024-03-20"), "settler|2024-03-09 00-09|Park"
    yield "visits_last", parse_ts("2024-03-20"), "settler|2024-03-09 09-17|Terminus"


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_random_dataset(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        "cell_sites": CELL_SITES,
        "agent_rules": AGENT_RULES,
        "ip_blocks": IP_BLOCKS,
    }
    for name, generate_rows in (
        ("access_lines", _generate_access_lines),
        ("signal_lines", _generate_signal_lines),
        ("visit_lines", _generate_visit_lines),
    ):
        rows_by_table[name] = list(generate_rows(rng))
        rng.shuffle(rows_by_table[name])
    return write_tables(output_dir, rows_by_table)
