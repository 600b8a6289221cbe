"""Tests that imputed visits and estimated cell positions are close to held-out ground truth."""

import random
from statistics import fmean, median

from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from trailgauge.operators.movement.prediction import impute_missing_visits
from trailgauge.operators.network.cells import estimate_positions
from trailgauge.plans.network import queries as network

VISIT_SCHEMA = "imsi string, ts timestamp_ntz, loc string"


def test_median_cell_position_error_is_under_one_km(spark, sample_dir):
    offsets = [
        offset
        for *_, offset in collect_sorted_rows(
            network.cell_position_estimates(spark, sample_dir)
        )
    ]
    assert None in offsets
    assert median(offset for offset in offsets if offset is not None) < 1


def test_position_estimate_uses_only_handover_partner_coordinates(spark):
    directed_links = [
        ("wrong", "west", 2, 0),
        ("wrong", "east", 1, 0),
        ("wrong", "new", 9, 9),
        ("lost", "adrift", 1, 0),
    ]
    links = [
        *directed_links,
        *((b, a, handovers, bounces) for a, b, handovers, bounces in directed_links),
    ]
    sites = [
        ("wrong", 50.0, 50.0),
        ("west", 0.0, 0.0),
        ("east", 0.0, 5.0),
        ("lost", None, 1.0),
    ]
    estimates = estimate_positions(
        create_df(
            spark, links, "cgi string, partner string, handovers bigint, bounces bigint"
        ),
        create_df(spark, sites, "cgi string, latitude double, longitude double"),
    )
    expected = [
        ("wrong", 2, 0.0, 1.0),
        *((cgi, 1, 50.0, 50.0) for cgi in ("west", "east", "new")),
    ]
    assert_rows_equal(estimates.drop("offset_km"), expected)


def test_imputation_outperforms_mode_baseline_on_held_out_visits(spark, sample_dir):
    visits = fetch_sql_rows(
        sample_dir, "SELECT DISTINCT * FROM v ORDER BY ALL", v="normalize_visits"
    )
    visit_keys = sorted({visit[:2] for visit in visits})
    held_out_keys = set(random.Random(1).sample(visit_keys, len(visit_keys) // 10))
    observed_visits = create_df(
        spark,
        [visit for visit in visits if visit[:2] not in held_out_keys],
        VISIT_SCHEMA,
    )
    mode_loc_by_imsi = dict(
        collect_sorted_rows(observed_visits.groupBy("imsi").agg({"loc": "mode"}))
    )

    ground_truth = set(visits)
    predictions = [
        row[:3]
        for row in collect_sorted_rows(impute_missing_visits(observed_visits))
        if row[:2] in held_out_keys
    ]
    accuracy = fmean(prediction in ground_truth for prediction in predictions)
    assert len(predictions) >= 0.25 * len(held_out_keys)
    assert accuracy >= 0.7
    assert accuracy >= 1.2 * fmean(
        (imsi, ts, mode_loc_by_imsi[imsi]) in ground_truth
        for imsi, ts, _ in predictions
    )


def test_weekday_pattern_is_imputed_only_on_weekdays(spark):
    # The 9th is a Saturday.
    home_visits = [
        ("1", parse_ts(f"2024-03-{day:02} 00:00"), "Home") for day in (4, 5, 6, 9)
    ]
    work_visits = [
        ("1", parse_ts(f"2024-03-{day:02} 09:00"), "Work") for day in (4, 4, 5)
    ]
    visits = create_df(
        spark,
        [*home_visits, *work_visits, ("1", parse_ts("2024-03-04 17:00"), "Cinema")],
        VISIT_SCHEMA,
    )
    assert_rows_equal(
        impute_missing_visits(visits),
        [("1", parse_ts("2024-03-06 09:00"), "Work", 2 / 3)],
    )
