"""Queries that run a machine learning job and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgauge.jobs import learning as jobs
from trailgauge.learning import embeddings
from trailgauge.plans import defaults
from trailgauge.sources.datasets import DataFolder


def learned_next_location(
    spark: SparkSession, data_dir: str, split: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Train the next-location model and predict the destination of each move in the holdout set."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_next_location(
        data.visits(), data.new_output("next_location"), split
    )


def learned_robot_detection(
    spark: SparkSession, data_dir: str, split: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Train the robot classifier and score each IP on each holdout day."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_robots(data.requests(), data.new_output("robots"), split)


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into five segments by daily activity pattern."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_segments(data.signals(), data.new_output("segments"))


def place_visit_forecast(
    spark: SparkSession, data_dir: str, split: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual visits per location and day of the holdout week."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_visit_forecast(
        data.visits(), data.new_output("forecast"), split
    ).drop("week_before")


def place_recommendations(
    spark: SparkSession, data_dir: str, split: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Recommend the top five unvisited locations for each subscriber."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_recommendations(
        data.visits(), data.new_output("recommendations"), split
    )


def place_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each location. Locations with similar roles have a large dot product."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_embeddings(data.visits(), data.new_output("embeddings"))


def similar_places(
    spark: SparkSession, data_dir: str, loc: str = "", trained: str = ""
) -> DataFrame:
    """Return the ten locations most similar to ``loc`` (default: the busiest location).

    Uses the embeddings stored at ``trained`` if given, otherwise trains new ones.
    """
    vectors = (
        jobs.read_result(spark, trained)
        if trained
        else place_embeddings(spark, data_dir)
    )
    return embeddings.find_similar_locations(vectors, loc)


def mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into zones such that most movement stays within a zone."""
    data = DataFolder(spark, data_dir)
    return jobs.learn_zones(data.visits(), data.cell_sites(), data.new_output("zones"))
