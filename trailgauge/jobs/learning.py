"""Jobs that train a model, save it, score with the saved copy and report evaluation metrics.

Each ``train_`` job writes ``result``, ``metrics.json`` and its model to a new directory, and returns the saved result.
The directory is published only once it is complete. Data before the ``split_date`` is used for training; the rest is
held out for scoring. The ``score_`` functions apply a saved model to new data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.learning import (
    embeddings,
    forecast,
    next_location,
    recommendations,
    robots,
    segments,
)
from trailgauge.operators.movement import places
from trailgauge.operators.movement.model import find_moves, transition_counts
from trailgauge.operators.movement.prediction import is_holdout
from trailgauge.storage import files
from trailgauge.storage.scratch import materialize
from trailgauge.storage.tables import publish_table

logger = logging.getLogger(__name__)


def _write_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    logger.info("metrics: %s", metrics)
    files.write_json(spark, f"{output_dir}/metrics.json", metrics)


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the result that a job wrote to ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/result")


def learn_next_location(
    visits: DataFrame, output_dir: str, split_date: str
) -> DataFrame:
    """Train the next-location model and score each visit on or after ``split_date`` that starts a move."""
    spark = visits.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        moves = materialize(find_moves(visits))
        model = next_location.train(moves, split_date)
        model.shares.write.parquet(f"{staging_dir}/shares")
        files.write_json(spark, f"{staging_dir}/weights.json", model.weights)
        result = publish_table(
            score_next_location(moves.filter(is_holdout(split_date)), staging_dir),
            f"{staging_dir}/result",
        )
        _write_metrics(
            spark, staging_dir, next_location.evaluate(result, moves, split_date)
        )
    return read_result(spark, output_dir)


def score_next_location(visits: DataFrame, model_dir: str) -> DataFrame:
    """Predict the next place for each distinct visit, with a folder that :func:`learn_next_location` has filled."""
    spark = visits.sparkSession
    shares = spark.read.parquet(f"{model_dir}/shares")
    weights = files.read_json(spark, f"{model_dir}/weights.json")
    return next_location.predict(
        next_location.NextLocationModel(shares, weights), visits
    )


def learn_robots(requests: DataFrame, output_dir: str, split_date: str) -> DataFrame:
    """Train the robot classifier and score each IP address for each day on or after ``split_date``."""
    spark = requests.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        examples = materialize(robots.extract_features(requests))
        is_train = F.col("day") < F.lit(split_date).cast("date")
        files.write_json(
            spark,
            f"{staging_dir}/weights.json",
            robots.train(examples.filter(is_train)),
        )
        result = publish_table(
            _score_examples(examples.filter(~is_train), staging_dir),
            f"{staging_dir}/result",
        )
        _write_metrics(spark, staging_dir, robots.evaluate(result))
    return read_result(spark, output_dir)


def score_robots(requests: DataFrame, model_dir: str) -> DataFrame:
    """Score each IP address per day using a model saved by :func:`learn_robots`."""
    return _score_examples(robots.extract_features(requests), model_dir)


def _score_examples(examples: DataFrame, model_dir: str) -> DataFrame:
    return robots.score(
        files.read_json(examples.sparkSession, f"{model_dir}/weights.json"), examples
    )


def learn_segments(
    signals: DataFrame, output_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster the subscribers into ``num_segments`` segments by their hourly activity profiles."""
    spark = signals.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        profiles = materialize(
            segments.build_hourly_profiles(signals.select("imsi", "ts").distinct())
        )
        model = segments.train(profiles, num_segments)
        assignments = segments.assign(profiles, model)
        centroids = segments.recompute_centroids(assignments, model)
        files.write_json(spark, f"{staging_dir}/centres.json", centroids)
        result = publish_table(
            segments.with_distances(assignments, centroids), f"{staging_dir}/result"
        )
        metric_exprs = F.count("*").alias("subscribers"), F.sum(
            F.pow("distance", 2)
        ).alias("squared_distances")
        _write_metrics(spark, staging_dir, result.agg(*metric_exprs).first().asDict())
    return read_result(spark, output_dir)


def learn_visit_forecast(
    visits: DataFrame, output_dir: str, split_date: str
) -> DataFrame:
    """Forecast daily visits per location for the week starting on ``split_date``."""
    spark = visits.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        daily_visits = materialize(forecast.count_daily_visits(visits))
        result = publish_table(
            forecast.forecast_week(daily_visits, split_date), f"{staging_dir}/result"
        )
        _write_metrics(spark, staging_dir, forecast.evaluate(result))
    return read_result(spark, output_dir)


def learn_recommendations(
    visits: DataFrame, output_dir: str, split_date: str, k: int = 5
) -> DataFrame:
    """Recommend ``k`` new locations for each subscriber seen before ``split_date``."""
    spark = visits.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        history = materialize(recommendations.build_visit_history(visits, split_date))
        base_locations = materialize(recommendations.get_base_locations(history))
        model = publish_table(
            recommendations.train(history, base_locations), f"{staging_dir}/model"
        )
        result = publish_table(
            recommendations.recommend(model, history, base_locations, k),
            f"{staging_dir}/result",
        )
        recs_by_metric = {
            "model_hits": result,
            "baseline_hits": recommendations.recommend_most_popular(
                model, history, base_locations, k
            ),
        }
        _write_metrics(
            spark,
            staging_dir,
            {
                name: recommendations.count_hits(df, history)
                for name, df in recs_by_metric.items()
            },
        )
    return read_result(spark, output_dir)


def learn_embeddings(visits: DataFrame, output_dir: str) -> DataFrame:
    """Train an embedding for each location. The result is the model itself, and no metrics are written."""
    spark = visits.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        embeddings.embed_locations(visits).write.parquet(f"{staging_dir}/result")
    return read_result(spark, output_dir)


def learn_zones(visits: DataFrame, sites: DataFrame, output_dir: str) -> DataFrame:
    """Cluster the locations into mobility zones by transition counts, and compare the zones with the districts."""
    spark = visits.sparkSession
    with files.publishing(spark, output_dir) as staging_dir:
        graph = places.build_traffic_graph(transition_counts(find_moves(visits)))
        result = publish_table(places.mobility_zones(graph), f"{staging_dir}/result")
        _write_metrics(spark, staging_dir, places.zone_quality(graph, result, sites))
    return read_result(spark, output_dir)
