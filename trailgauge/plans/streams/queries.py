"""Queries that replay archived data through a streaming job and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailgauge.operators.movement import model
from trailgauge.plans import defaults
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.lines import split_by_arrival
from trailgauge.sources.visits import parse_visits
from trailgauge.storage.scratch import create_scratch_folder
from trailgauge.storage.tables import publish_table
from trailgauge.streaming import movement, network, web
from trailgauge.streaming.runner import StreamJob, replay


def _replay_stream(job: StreamJob, lines: DataFrame) -> str:
    output_dir = f"{create_scratch_folder(lines.sparkSession, 'stream')}/tables"
    replay(job, lines, output_dir)
    return output_dir


def stream_web_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly web KPIs, excluding late-arriving requests."""
    return web.read_hourly_figures(
        spark,
        _replay_stream(web.hourly_figures, DataFolder(spark, data_dir).access_lines()),
    )


def stream_referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running referrer counts, with each host's first and last arrival time."""
    return web.read_referrer_counts(
        spark,
        _replay_stream(web.referrer_counts, DataFolder(spark, data_dir).access_lines()),
    )


def stream_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor sessions, excluding late-arriving page views."""
    return web.read_visitor_sessions(
        spark,
        _replay_stream(
            web.visitor_sessions, DataFolder(spark, data_dir).access_lines()
        ),
    )


def stream_signal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated signals, excluding late-arriving records."""
    output_dir = _replay_stream(
        network.load_signals, DataFolder(spark, data_dir).signal_lines()
    )
    return network.read_loaded_signals(spark, output_dir)


def stream_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell time, excluding late-arriving signals."""
    return network.read_dwell_time(
        spark,
        _replay_stream(network.dwell_time, DataFolder(spark, data_dir).signal_lines()),
    )


def stream_last_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's last known cell."""
    output_dir = _replay_stream(
        network.last_cells, DataFolder(spark, data_dir).signal_lines()
    )
    return network.read_last_cells(spark, output_dir)


def stream_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position updates and internet accesses per cell and hour, excluding late-arriving signals."""
    return network.read_cell_load(
        spark,
        _replay_stream(network.cell_load, DataFolder(spark, data_dir).signal_lines()),
    )


def stream_next_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely next locations per origin, excluding late-arriving visits."""
    output_dir = _replay_stream(
        movement.movement_model, DataFolder(spark, data_dir).visit_lines()
    )
    return movement.read_next_locations(spark, output_dir)


def stream_visit_scoring(
    spark: SparkSession, data_dir: str, cut: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Score visits that arrived at or after ``cut`` with a stored model built from earlier arrivals."""
    data = DataFolder(spark, data_dir)
    training_lines, scoring_lines = split_by_arrival(data.visit_lines(), [cut])
    model_path = data.new_output("model")
    counts = model.transition_counts(model.find_moves(parse_visits(training_lines)))
    publish_table(model.transition_probabilities(counts), model_path)
    return movement.read_scored_visits(
        spark,
        _replay_stream(
            partial(movement.score_visits, model_path=model_path), scoring_lines
        ),
    )
