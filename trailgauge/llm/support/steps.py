"""Materialize intermediate tables for corpus-scale jobs that must free disk space as they run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from trailgauge.session import setting
from trailgauge.storage.scratch import create_scratch_folder, temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_step(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``path`` (shared scratch space by default) and read them back.

    The table survives executor loss, so upstream shuffle files are deleted immediately instead of waiting for
    garbage collection.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'step')}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_step(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_step`, but delete the table when the context exits."""
    with temporary_folder(rows.sparkSession, "step") as folder:
        yield materialize_step(rows, f"{folder}/rows")
