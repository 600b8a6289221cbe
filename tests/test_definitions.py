"""Tests that each catalog query matches its reference SQL, where one exists."""

import pytest

from tests.support import assert_matches_definition, collect_sorted_rows
from trailgauge.plans import catalog

QUERIES = catalog.list_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.has_reference_sql(name)]
# Queries that return rows even on empty input, or that iterate, write to storage or branch on the data.
EMPTY_INPUT_QUERIES = [
    *[
        "page_views",
        "unique_ips",
        "bytes_served",
        "page_view_funnel",
        "web_kpi_rollup",
        "signal_reject_counts",
    ],
    *[
        "access_log_load",
        "dwell_time",
        "signals_to_next_locations",
        "transition_model_upsert",
        "stream_signal_load",
    ],
    *[
        "device_groups",
        "place_rank",
        "trajectory_denoising",
        "trip_flows",
        "web_report",
        "anonymous_flows",
    ],
    *["signature_web_kpis", "subscriber_erasure"],
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, audited, name):
    assert (
        assert_matches_definition(
            audited(QUERIES[name](spark, data_dir)), name, data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_definition(QUERIES[name](spark, empty_dir), name, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimate_and_model_queries_handle_empty_input(spark, empty_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, empty_dir)) == (
        [("all", "all", 0, 0)] if name == "approx_unique_ips" else []
    )
