"""Next-location batch jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.operators.movement import model
from trailgauge.operators.network.dwell import dedupe_signals, dwell_seconds
from trailgauge.operators.network.subscribers import main_places
from trailgauge.sources.signals import parse_signals, read_signal_lines
from trailgauge.sources.visits import normalize_visits, read_visits
from trailgauge.storage import files

logger = logging.getLogger(__name__)


def _get_top_next_locations(visits: DataFrame, k: int) -> DataFrame:
    return model.top_next_locations(
        model.transition_counts(model.find_moves(visits)), k
    )


def run_next_locations(spark: SparkSession, visits: str, k: int = 3) -> DataFrame:
    """Read a visit file or directory and return the ``k`` most likely next locations for each location."""
    return _get_top_next_locations(read_visits(spark, visits), k)


def run_signals_to_next_locations(
    spark: SparkSession,
    folder: str,
    sites: DataFrame,
    output: str,
    slots: TimeSlots = DEFAULT_SLOTS,
    k: int = 3,
) -> DataFrame:
    """Build ``dwell``, ``visits`` and ``model`` under ``output`` from POS and NET files, and return the saved model.

    A stage's directory is published only when the stage completes, so a restart skips stages whose directories exist.
    Raises ``ValueError`` if a completed stage was built with different parameters.
    """

    def run_stage(
        name: str, compute: Callable[[], DataFrame], **settings: str | int
    ) -> DataFrame:
        path = f"{output}/{name}"
        if files.exists(spark, path):
            saved_settings = files.read_json(spark, f"{path}/_settings.json")
            if saved_settings != settings:
                raise ValueError(
                    f"{path} was built with {saved_settings}, not with {settings}"
                )
            logger.info("stage %s: already finished", name)
        else:
            logger.info("stage %s: running", name)
            with files.publishing(spark, path) as staging_dir:
                compute().write.parquet(staging_dir)
                files.write_json(spark, f"{staging_dir}/_settings.json", settings)
        return spark.read.parquet(path)

    def compute_dwell() -> DataFrame:
        return dwell_seconds(
            dedupe_signals(parse_signals(read_signal_lines(spark, folder), slots)),
            slots,
        )

    dwell = run_stage("dwell", compute_dwell, timepoints=slots.timepoints)
    visits = run_stage("visits", lambda: main_places(dwell, sites)).withColumnRenamed(
        "time_text", "time"
    )
    return run_stage(
        "model", lambda: _get_top_next_locations(normalize_visits(visits), k), top=k
    )
