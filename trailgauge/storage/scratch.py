"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trailgauge.storage import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (
        _scope.get()
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        files.ManagedTempFolder(
            spark, f"file:{tempfile.gettempdir()}", "trailgauge"
        ).path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application or enclosing :func:`scratch_scope` exits."""
    return files.ManagedTempFolder(spark, _get_scratch_root(spark), prefix).path


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty shared folder and deletes it on exit."""
    return files.temporary_folder(spark, _get_scratch_root(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in this context on exit. Streaming queries need one scope per micro-batch."""
    with temporary_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, a written table also gives the
    optimizer size statistics for join planning, and enables column pruning downstream.
    """
    return _materialize(rows, create_scratch_folder(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Checkpoint an iterative computation to scratch tables, retaining only the latest ``keep`` tables."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[files.ManagedTempFolder] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        self._folders.append(
            files.ManagedTempFolder(
                rows.sparkSession, _get_scratch_root(rows.sparkSession), "pass"
            )
        )
        materialized_df = _materialize(rows, self._folders[-1].path)
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return materialized_df


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` that is deleted on exit, for micro-batches that are read more than once.

    Caching would store each task's output as one block, regardless of size. A table is compressed and splittable.
    """
    with temporary_folder(rows.sparkSession, "batch") as folder:
        yield _materialize(rows, folder)
