"""Streaming jobs for visit files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trailgauge.functions.clock import MAX_DELAY_SECONDS, arrival_error
from trailgauge.jobs.stores import MovementModelStore
from trailgauge.operators.movement import prediction
from trailgauge.operators.movement.model import top_next_locations
from trailgauge.sources.visits import parse_visits
from trailgauge.storage.scratch import materialize
from trailgauge.streaming.runner import create_checkpointed_writer

SCORED_VISIT_SCHEMA = "imsi string, ts timestamp_ntz, loc string, predicted_loc string, probability double"


def movement_model(
    lines: DataFrame, folder: str, max_delay: int = MAX_DELAY_SECONDS
) -> DataStreamWriter:
    """Incrementally update the movement model from on-time visits, regardless of arrival order."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        MovementModelStore(batch_df.sparkSession, folder).apply(batch_id, batch_df)

    on_time_df = parse_visits(lines).filter(arrival_error(max_delay).isNull())
    return create_checkpointed_writer(
        on_time_df.select("imsi", "ts", "loc"), folder
    ).foreachBatch(merge_batch)


def read_next_locations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return top_next_locations(MovementModelStore(spark, folder).table.read(), k)


def score_visits(lines: DataFrame, folder: str, model_path: str) -> DataStreamWriter:
    """Append each visit to the ``scored`` table, with the next location predicted by the model at ``model_path``.

    The model is a Parquet table of ``loc``, ``next_loc`` and ``cnt``. The top prediction per location is computed once.
    """
    predictions_df = materialize(
        prediction.top_predictions(lines.sparkSession.read.parquet(model_path))
    )
    scored_df = prediction.score_visits(parse_visits(lines), predictions_df)
    return (
        create_checkpointed_writer(scored_df, folder)
        .format("parquet")
        .option("path", f"{folder}/scored")
    )


def read_scored_visits(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCORED_VISIT_SCHEMA).parquet(f"{folder}/scored")
