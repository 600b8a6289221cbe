"""Tests that sketch estimates stay within their error bounds, even when cardinality far exceeds sketch capacity."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from trailgauge.operators.web import sketches
from trailgauge.plans.network import queries as network
from trailgauge.plans.web import queries as web


@pytest.fixture(scope="module")
def crowded(spark):
    """Generate four days of requests with 150,000 IPs each, two-thirds day-over-day overlap and a few hot paths."""
    return spark.range(600_000, numPartitions=8).selectExpr(
        "date_add(DATE '2024-03-09', int(id div 150000)) AS day",
        "string(id div 150000 * 50000 + id % 150000) AS ip",
        "CASE WHEN id % 200 = 0 THEN '' WHEN id % 300 = 1 THEN '/light' WHEN id % 5 > 2 THEN string(id) END AS path",
        "false AS is_robot",
    )


def fetch_requests(data_dir, columns):
    return fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM loaded", loaded="access_log_load"
    )


def assert_close(estimate, expected, tolerance):
    assert abs(estimate - expected) <= max(tolerance, 2), (estimate, expected)


def test_unique_ips_within_error_bound_at_high_cardinality(crowded):
    estimates = collect_sorted_rows(
        sketches.estimate_unique_ips(sketches.daily_address_sketches(crowded))
    )
    assert Counter(grain for grain, *_ in estimates) == {"day": 4, "week": 2, "all": 1}
    for grain, _, _, estimate in estimates:
        exact_count = {"day": 150_000, "week": 200_000, "all": 300_000}[grain]
        assert_close(estimate, exact_count, 0.03 * exact_count)


def test_overlap_of_large_audiences(crowded):
    pairs = collect_sorted_rows(sketches.audience_overlap(crowded))
    assert len(pairs) == 6
    for day_a, day_b, union_size, intersection_size in pairs:
        offset = 50_000 * (day_b - day_a).days
        assert_close(union_size, 150_000 + offset, 0.02 * (150_000 + offset))
        assert_close(intersection_size, 150_000 - offset, 0.02 * (150_000 + offset))


def test_heavy_hitters_among_many_rare_values(crowded, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 3)
    ((dimension, item, hits),) = collect_sorted_rows(
        sketches.heavy_hitters(crowded, ["ip", "path"])
    )
    assert (dimension, item) == ("path", "")
    assert 3000 <= hits <= 3000 + 0.0005 * 600_000


def test_unique_ips_per_day_week_and_overall(spark, data_dir, audited):
    ips_by_period = defaultdict(list)
    for day, ip, is_robot in fetch_requests(data_dir, "day, ip, is_robot"):
        for period in (
            ("day", str(day)),
            ("week", str(day - timedelta(day.weekday()))),
            ("all", "all"),
        ):
            if not is_robot:
                ips_by_period[period].append(ip)
    estimates = collect_sorted_rows(audited(web.approx_unique_ips(spark, data_dir)))
    assert [row[:3] for row in estimates] == sorted(
        (*period, len(ips)) for period, ips in ips_by_period.items()
    )
    for grain, period, _, estimate in estimates:
        exact_count = len(set(ips_by_period[grain, period]))
        assert_close(estimate, exact_count, 0.03 * exact_count)


def test_overlap_is_exact_for_small_audiences(spark, data_dir, audited):
    ips_by_day = defaultdict(set)
    for day, ip, is_robot in sorted(fetch_requests(data_dir, "day, ip, is_robot")):
        if not is_robot:
            ips_by_day[day].add(ip)
    expected = [
        (a, b, len(x | y), len(x & y))
        for (a, x), (b, y) in combinations(ips_by_day.items(), 2)
    ]
    assert (
        sorted(
            collect_sorted_rows(audited(web.approx_audience_overlap(spark, data_dir)))
        )
        == expected
    )


def test_heavy_hitters_are_exact_at_low_cardinality(spark, data_dir, audited):
    requests = fetch_requests(data_dir, "ip, path, referrer_host")
    counts = Counter(
        pair for row in requests for pair in zip(("ip", "path", "referrer_host"), row)
    )
    expected = [
        (*pair, hits)
        for pair, hits in counts.items()
        if pair[1] is not None and hits * 200 >= len(requests)
    ]
    assert sorted(
        collect_sorted_rows(audited(web.approx_heavy_hitters(spark, data_dir)))
    ) == sorted(expected)


def test_dwell_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, audited
):
    stays_sql = """
        SELECT coalesce(district, ''), slot, list(stay_minutes) FROM dwell LEFT JOIN cell_sites USING (cgi) GROUP BY ALL
    """
    groups = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, stays_sql, dwell="dwell_time_backfill")
    }
    estimates = collect_sorted_rows(
        audited(network.approx_dwell_quantiles(spark, data_dir))
    )
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(stays)) for key, stays in groups.items()
    )
    for district, slot, n, *quantiles in estimates:
        stays = groups[district, slot]
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in stays
            assert sum(stay < value for stay in stays) <= (probability + 0.005) * n
            assert sum(stay <= value for stay in stays) >= (probability - 0.005) * n


def test_heavy_hitters_sketch_is_sized_for_min_share(spark):
    requests = spark.range(300_000).selectExpr(
        "string(IF(id < 160000, id % 8000, id)) AS ip"
    )
    assert_rows_equal(
        sketches.heavy_hitters(requests, ["ip"], 6e-5),
        [("ip", str(n), 20) for n in range(8000)],
    )
    with pytest.raises(ValueError, match="min_share"):
        sketches.heavy_hitters(requests, ["ip"], 1e-6)
