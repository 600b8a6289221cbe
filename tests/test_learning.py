"""Tests that the ML models beat their baselines on holdout data, avoid data leakage, and are reproducible."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from trailgauge.jobs import learning as jobs
from trailgauge.learning import embeddings, forecast, next_location, robots
from trailgauge.operators.movement.model import find_moves
from trailgauge.plans import learning as plans
from trailgauge.sources.datasets import DataFolder
from trailgauge.storage.files import read_json

pytestmark = pytest.mark.usefixtures("audited")

SPLIT_DATE = "2024-03-11"
BEFORE_SPLIT = f"ts < TIMESTAMP_NTZ '{SPLIT_DATE}'"


@pytest.fixture
def data(spark, data_dir):
    return DataFolder(spark, data_dir)


@pytest.fixture
def has_patterns(data_dir, sample_dir):
    """Return True for the sample dataset, which has learnable patterns; edge-case data need only give valid output."""
    return data_dir == sample_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_next_location(spark, data, output, has_patterns):
    moves = fetch_sql_rows(data.path, "FROM moves", moves="continuous_pairs")
    holdout = [
        ((imsi, ts, loc), next_loc)
        for imsi, ts, _, loc, next_loc in moves
        if ts >= parse_ts(SPLIT_DATE)
    ]
    counts = Counter(
        (loc, next_loc)
        for _, _, next_ts, loc, next_loc in moves
        if next_ts < parse_ts(SPLIT_DATE)
    )
    baseline = dict(
        sorted(counts, key=lambda edge: (-counts[edge], edge), reverse=True)
    )

    result = jobs.learn_next_location(data.visits(), output, SPLIT_DATE)
    predictions = {row[:3]: row[3] for row in collect_sorted_rows(result)}
    assert predictions.keys() == {key for key, _ in holdout}
    assert set(predictions.values()) <= {next_loc for _, next_loc in counts}
    hit_rates = {
        "model_hit_rate": np.mean(
            [predictions[key] == next_loc for key, next_loc in holdout]
        ),
        "baseline_hit_rate": np.mean(
            [baseline.get(key[2]) == next_loc for key, next_loc in holdout]
        ),
    }
    assert read_json(spark, f"{output}/metrics.json") == pytest.approx(
        {"tested_moves": len(holdout), **hit_rates}
    )
    if has_patterns:
        assert hit_rates["model_hit_rate"] >= 1.5 * hit_rates["baseline_hit_rate"]
        train_only_model = next_location.train(
            find_moves(data.visits().filter(BEFORE_SPLIT).repartition(3)), SPLIT_DATE
        )
        assert_rows_equal(
            next_location.predict(train_only_model, result), collect_sorted_rows(result)
        )


def test_next_location_with_single_training_move(spark, output):
    rows = [
        ("1", "03-01 00", "A"),
        ("1", "03-01 09", "B"),
        ("2", "03-12 00", "X"),
        ("2", "03-12 09", "Y"),
    ]
    parsed_rows = [(imsi, parse_ts(f"2024-{time}"), loc) for imsi, time, loc in rows]
    visits = create_df(spark, parsed_rows, "imsi string, ts timestamp_ntz, loc string")
    assert_rows_equal(
        jobs.learn_next_location(visits, output, SPLIT_DATE),
        [("2", parse_ts("2024-03-12"), "X", "B")],
    )


def test_robot_detection(spark, data, output, has_patterns):
    labels_sql = f"""
        SELECT ip, day, count(*) AS n, 2 * count_if(is_robot) > n
        FROM r WHERE day >= '{SPLIT_DATE}' GROUP BY ip, day HAVING n >= 3
    """
    scored = collect_sorted_rows(jobs.learn_robots(data.requests(), output, SPLIT_DATE))
    assert_rows_equal(
        [row[:4] for row in scored],
        fetch_sql_rows(data.path, labels_sql, r="access_log_load"),
    )
    assert all(0 <= row[4] <= 1 for row in scored)
    if has_patterns:
        human_scores, robot_scores = (
            [row[4] for row in scored if row[3] == label] for label in (False, True)
        )
        auc = (np.sign(np.subtract.outer(robot_scores, human_scores)).mean() + 1) / 2
        assert auc >= 0.8
        assert read_json(spark, f"{output}/metrics.json")[
            "area_under_roc"
        ] == pytest.approx(auc, abs=0.005)
        assert (
            collect_sorted_rows(
                jobs.learn_robots(
                    data.requests().repartition(3), f"{output}-again", SPLIT_DATE
                )
            )
            == scored
        )


def test_robot_features_ignore_client_identifiers(spark, awkward_dir):
    requests = DataFolder(spark, awkward_dir).requests()
    masked = requests.drop("user_agent", "is_page_view").withColumns(
        {"ip": F.md5("ip"), "is_robot": F.lit(False)}
    )
    features, masked_features = (
        robots.extract_features(df).drop("declared_robot") for df in (requests, masked)
    )
    assert_rows_equal(
        features.withColumn("ip", F.md5("ip")), collect_sorted_rows(masked_features)
    )


def test_segments(spark, data, output, has_patterns):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for imsi, hour in fetch_sql_rows(
        data.path, "SELECT imsi, hour(ts) FROM p WHERE imsi <> ''", p="dedupe_signals"
    ):
        hourly_counts[imsi][hour] += 1
    result = collect_sorted_rows(jobs.learn_segments(data.signals(), output))
    assert_rows_equal(
        [row[:2] for row in result],
        [(imsi, int(hours.sum())) for imsi, hours in hourly_counts.items()],
    )

    profiles = np.array(
        [hourly_counts[imsi] / signal_count for imsi, signal_count, _, _ in result]
    )
    segments = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.array(read_json(spark, f"{output}/centres.json")) == pytest.approx(
        centroids
    )
    assert distances == pytest.approx(
        centroid_distances[range(len(result)), segments], abs=1e-10
    )
    if has_patterns:
        assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.99
        assert np.sum(distances**2) <= 0.85 * np.sum(
            (profiles - profiles.mean(axis=0)) ** 2
        )
        assert (
            collect_sorted_rows(
                jobs.learn_segments(data.signals().repartition(3), f"{output}-again")
            )
            == result
        )


def test_fewer_profiles_than_segments(spark, output):
    signals = create_df(
        spark,
        [(imsi, parse_ts("2024-03-10 02:00")) for imsi in "12"],
        "imsi string, ts timestamp_ntz",
    )
    assert_rows_equal(
        jobs.learn_segments(signals, output), [("1", 1, 0, 0.0), ("2", 1, 0, 0.0)]
    )


def test_visit_forecast(spark, data, output, has_patterns):
    counts = Counter(
        fetch_sql_rows(data.path, "SELECT loc, ts::DATE FROM v", v="normalize_visits")
    )
    week = [date.fromisoformat(SPLIT_DATE) + timedelta(days) for days in range(7)]
    train_locs = {loc for loc, day in counts if day < week[0]}
    result = jobs.learn_visit_forecast(data.visits(), output, SPLIT_DATE)
    expected = [
        (loc, day, counts[loc, day], counts[loc, day - timedelta(7)])
        for loc in train_locs
        for day in week
    ]
    assert_rows_equal(result.drop("forecast"), expected)

    actual, predicted, baseline = np.array(
        [row[2:] for row in collect_sorted_rows(result)]
    ).T
    errors = {
        "forecast_error": abs(predicted - actual).sum(),
        "baseline_error": abs(baseline - actual).sum(),
    }
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    assert read_json(spark, f"{output}/metrics.json") == pytest.approx(
        {"actual_visits": actual.sum(), **errors}
    )
    assert (
        not has_patterns or errors["forecast_error"] <= 0.9 * errors["baseline_error"]
    )
    train_only_df = forecast.forecast_week(
        forecast.count_daily_visits(data.visits().filter(BEFORE_SPLIT)), SPLIT_DATE
    )
    assert collect_sorted_rows(train_only_df.drop("actual")) == collect_sorted_rows(
        result.drop("actual")
    )


def test_predicts_best_combined_location_even_if_not_top_in_any_context(spark):
    # Synthetic data: the subscriber and Mill contexts have different top-three destinations but share the fourth.
    own_moves = [("1", "Home", loc, 5) for loc in "ABC"] + [("1", "Home", "Shared", 4)]
    mill_moves = [("2", "Mill", loc, 5) for loc in "DEF"] + [("2", "Mill", "Shared", 4)]
    noise = [("3", "Port", loc, 50) for loc in "XYZ"]
    moves = create_df(
        spark,
        own_moves + mill_moves + noise,
        "imsi string, loc string, next_loc string, weight bigint",
    )
    train_df = moves.selectExpr(
        "*", "TIMESTAMP_NTZ '2024-03-01' AS ts", "ts AS next_ts"
    )
    weights = dict.fromkeys(next_location.CONTEXTS, 0.0) | {
        "own_places": 1.0,
        "place": 1.0,
    }
    shares = next_location.train(train_df, SPLIT_DATE).shares
    visit = create_df(
        spark,
        [("1", parse_ts(SPLIT_DATE), "Mill")],
        "imsi string, ts timestamp_ntz, loc string",
    )
    predictions = next_location.predict(
        next_location.NextLocationModel(shares, weights), visit
    )
    assert_rows_equal(predictions.select("predicted_loc"), [("Shared",)])


def test_prediction_matches_brute_force_and_deduplicates_lookups(spark, monkeypatch):
    # Synthetic data: three subscribers moving randomly between twelve locations.
    samples = np.random.default_rng(1).integers(0, [3, 2, 12, 9], (150, 4)).tolist()
    rows = [
        (str(imsi), f"P{loc}", f"P{next_loc}", weight + 1)
        for imsi, loc, next_loc, weight in samples
    ]
    moves = create_df(
        spark, rows, "imsi string, loc string, next_loc string, weight bigint"
    )
    trained = next_location.train(
        moves.selectExpr("*", "TIMESTAMP_NTZ '2024-03-01' AS ts", "ts AS next_ts"),
        SPLIT_DATE,
    )
    weights = dict.fromkeys(next_location.CONTEXTS, 0.0) | {
        "own_places": 1.0,
        "place": 1.0,
    }

    def get_share(field_index, value, dest):
        context_rows = [row for row in rows if row[field_index] == value]
        return sum(row[3] for row in context_rows if row[2] == dest) / (
            sum(row[3] for row in context_rows) + 1
        )

    def predict_brute_force(imsi, loc):
        return min(
            {row[2] for row in rows},
            key=lambda dest: (
                -get_share(0, imsi, dest) - get_share(1, loc, dest),
                dest,
            ),
        )

    contexts = {row[:2] for row in rows}
    visits = [
        (imsi, parse_ts(SPLIT_DATE) + timedelta(weeks=week), loc)
        for imsi, loc in contexts
        for week in range(200)
    ]
    lookup_sizes, lookup = [], next_location.lookup
    monkeypatch.setattr(
        next_location,
        "lookup",
        lambda df, *args: lookup_sizes.append(df.count()) or lookup(df, *args),
    )
    # Prediction must still work for a model saved without the rank column.
    model = next_location.NextLocationModel(trained.shares.drop("rank"), weights)
    predictions = next_location.predict(
        model, create_df(spark, visits, "imsi string, ts timestamp_ntz, loc string")
    )
    assert_rows_equal(
        predictions,
        [(imsi, ts, loc, predict_brute_force(imsi, loc)) for imsi, ts, loc in visits],
    )
    assert 0 < sum(lookup_sizes) < len(visits)


def test_similar_places_uses_saved_embeddings(spark, tmp_path):
    vectors = [("A", 9, [1.0, 0.0]), ("B", 1, [0.6, 0.8])]
    create_df(spark, vectors, embeddings.EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "result")
    )
    assert_rows_equal(
        plans.similar_places(spark, "no data needed", trained=str(tmp_path)),
        [("A", "B", 0.6)],
    )


def test_recommendations(spark, data, output, has_patterns):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for imsi, ts, loc in fetch_sql_rows(data.path, "FROM v", v="normalize_visits"):
        (train if ts < parse_ts(SPLIT_DATE) else holdout)[imsi].add(loc)
    visitor_counts = Counter(loc for locs in train.values() for loc in locs)
    by_popularity = sorted(visitor_counts, key=lambda loc: (-visitor_counts[loc], loc))
    baseline = {
        imsi: [loc for loc in by_popularity if loc not in locs][:5]
        for imsi, locs in train.items()
    }

    result = collect_sorted_rows(
        jobs.learn_recommendations(data.visits(), output, SPLIT_DATE)
    )
    assert_rows_equal(
        [row[:2] for row in result],
        [(imsi, n + 1) for imsi in train for n in range(len(baseline[imsi]))],
    )
    assert len({(imsi, loc) for imsi, _, loc in result}) == len(result)
    assert all(
        loc in visitor_counts and loc not in train[imsi] for imsi, _, loc in result
    )
    hits = sum(loc in holdout[imsi] for imsi, _, loc in result)
    baseline_hits = sum(
        len(holdout[imsi].intersection(locs)) for imsi, locs in baseline.items()
    )
    assert read_json(spark, f"{output}/metrics.json") == {
        "model_hits": hits,
        "baseline_hits": baseline_hits,
    }
    if has_patterns:
        assert hits >= 1.5 * baseline_hits
        train_only_df = jobs.learn_recommendations(
            data.visits().filter(BEFORE_SPLIT), f"{output}-blind", SPLIT_DATE
        )
        assert collect_sorted_rows(train_only_df) == result


def test_recommender_doubles_baseline_hits_on_large_dataset(spark, sample_dir, output):
    jobs.learn_recommendations(
        DataFolder(spark, sample_dir.replace("sf0.01", "sf0.1")).visits(),
        output,
        SPLIT_DATE,
    )
    metrics = read_json(spark, f"{output}/metrics.json")
    assert metrics["model_hits"] >= 2 * metrics["baseline_hits"] > 0


def test_embeddings(spark, data, has_patterns):
    result = plans.place_embeddings(spark, data.path)
    rows = collect_sorted_rows(result)
    visit_counts = fetch_sql_rows(
        data.path, "SELECT loc, count(*) FROM v GROUP BY loc", v="normalize_visits"
    )
    assert_rows_equal([row[:2] for row in rows], visit_counts)
    vectors = {loc: np.array(vector) for loc, _, vector in rows}
    assert [np.linalg.norm(vector) for vector in vectors.values()] == pytest.approx(
        [1] * len(rows), abs=1e-3
    )

    def rank_neighbours(loc, candidates):
        return sorted(
            set(candidates) - {loc},
            key=lambda other: (-vectors[loc] @ vectors[other], other),
        )

    most_visited_loc = max(rows, key=lambda row: row[1])[0]
    for query_loc, loc in (("", most_visited_loc), (rows[0][0], rows[0][0])):
        expected = [
            (loc, other, vectors[loc] @ vectors[other])
            for other in rank_neighbours(loc, vectors)[:3]
        ]
        assert_rows_equal(
            embeddings.find_similar_locations(result, query_loc, 3), expected
        )
    assert_rows_equal(embeddings.find_similar_locations(result, "Nowhere"), [])
    if has_patterns:
        # The model is not trained on cell_sites, yet most nearest neighbours should be in the same district.
        site_rows = fetch_sql_rows(
            data.path,
            "SELECT loc, min(district) FROM cell_sites WHERE district NOT NULL GROUP BY 1",
        )
        districts = {loc: district for loc, district in site_rows if loc in vectors}
        same_district = [
            districts[rank_neighbours(loc, districts)[0]] == district
            for loc, district in districts.items()
        ]
        assert np.mean(same_district) >= 0.8
