"""Queries on visits and the movement model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgauge.jobs import movement as jobs
from trailgauge.jobs.stores import MovementModelStore
from trailgauge.operators.movement import model, patterns, places, prediction, privacy
from trailgauge.plans import defaults
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.lines import split_by_arrival
from trailgauge.sources.visits import parse_visits, read_visit_fields, read_visits


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).visits()


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.find_moves(_load_visits(spark, data_dir))


def top_next_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next-location job on the visit files and return the three most likely next locations per origin."""
    return jobs.run_next_locations(
        spark, DataFolder(spark, data_dir).text_files("visit_lines")
    ).drop("cnt")


def signals_to_next_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from POS and NET files through dwell time and visits, and return the stored model."""
    data = DataFolder(spark, data_dir)
    with data.borrowed_text_files("signal_lines") as input_dir:
        return jobs.run_signals_to_next_locations(
            spark, input_dir, data.cell_sites(), data.new_output("chain")
        )


def visit_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three raw string fields of each line in the visit files."""
    return read_visit_fields(
        spark, DataFolder(spark, data_dir).text_files("visit_lines")
    )


def normalize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid visits from the visit files, with timestamps aligned to the start of their slot."""
    return read_visits(spark, DataFolder(spark, data_dir).text_files("visit_lines"))


def visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each visit with the subscriber's next visit."""
    return model.visit_pairs(_load_visits(spark, data_dir))


def continuous_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves, defined as pairs of consecutive visits less than twelve hours apart."""
    return model.continuous_pairs(visit_pairs(spark, data_dir)).drop("continuous")


def origin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves per origin."""
    return model.origin_totals(_moves(spark, data_dir))


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves per origin-destination pair."""
    return model.transition_counts(_moves(spark, data_dir))


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transition probabilities of the movement model."""
    return model.transition_probabilities(transition_counts(spark, data_dir))


def transition_model_upsert(
    spark: SparkSession, data_dir: str, cut: str = defaults.VISIT_DELIVERY_CUTOFF
) -> DataFrame:
    """Build the model from lines that arrived before ``cut``, upsert the rest and return the changes."""
    data = DataFolder(spark, data_dir)
    store = MovementModelStore(spark, data.new_output("model"))
    for delivery_id, lines in enumerate(
        split_by_arrival(data.visit_lines(), [cut]), start=1
    ):
        store.apply(delivery_id, parse_visits(lines))
    return model.model_changes(store.table.read(version=1), store.read(version=2))


def next_locations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely next locations by origin, hour and day type."""
    return model.next_locations_by_hour(_moves(spark, data_dir))


def second_order_next_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely next locations given the last two locations."""
    return model.second_order_next_locations(_load_visits(spark, data_dir))


def predict_next_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's most likely next location."""
    return prediction.predict_next_location(_load_visits(spark, data_dir))


def fill_missing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute subscriber locations for slots with no visit in the feed."""
    return prediction.impute_missing_visits(_load_visits(spark, data_dir))


def next_location_backtest(
    spark: SparkSession, data_dir: str, split: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Compute the model's daily hit rates on the holdout set."""
    return prediction.backtest(_moves(spark, data_dir), split)


def subscriber_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how predictable and how atypical each subscriber's moves are."""
    return prediction.subscriber_predictability(_moves(spark, data_dir))


def transition_drift(
    spark: SparkSession, data_dir: str, split: str = defaults.DRIFT_SPLIT
) -> DataFrame:
    """Measure drift in each origin's next-location distribution between the periods before and after ``split``."""
    return prediction.transition_drift(_moves(spark, data_dir), split)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes of three to five locations taken by at least three subscribers."""
    return patterns.frequent_routes(_load_visits(spark, data_dir))


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of subscribers who share at least half of their locations."""
    return patterns.similar_subscribers(_load_visits(spark, data_dir))


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each location in the movement model."""
    return places.place_rank(transition_counts(spark, data_dir))


def crowd_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected subscriber count per location, now and after each of the next six moves."""
    return places.crowd_forecast(_load_visits(spark, data_dir))


def likeliest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely route from the busiest location to every other location."""
    return places.routes_from_busiest(transition_counts(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers who are uniquely identifiable by their few most visited locations."""
    return privacy.reidentification_risk(_load_visits(spark, data_dir))


def anonymous_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination flows, generalizing those with fewer than five subscribers to district level."""
    return privacy.anonymous_flows(
        _moves(spark, data_dir), DataFolder(spark, data_dir).cell_sites()
    )
