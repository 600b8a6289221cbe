"""Helpers for configuring and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailgauge.functions.clock import timestamp_literal
from trailgauge.sources.lines import stream_archive
from trailgauge.storage import files
from trailgauge.storage.scratch import temporary_folder

StreamJob = Callable[[DataFrame, str], DataStreamWriter]


def create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint alongside the job's tables."""
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(job: StreamJob, lines: DataFrame, folder: str, num_batches: int = 3) -> None:
    """Replay archived lines through a streaming job in arrival order to rebuild its tables in a new ``folder``.

    The lines are split into ``num_batches`` roughly equal batches, and the job resumes from its checkpoint for each.
    """
    spark = lines.sparkSession
    files.require_absent(spark, folder)
    with temporary_folder(spark, "replay") as temp_folder:
        lines.withColumn("part", _arrival_bucket(lines, num_batches)).write.partitionBy(
            "part"
        ).parquet(f"{temp_folder}/waiting")
        files.make_folder(spark, f"{temp_folder}/inbox")
        writer = job(stream_archive(spark, f"{temp_folder}/inbox/*"), folder)
        for bucket in range(num_batches):
            if files.exists(spark, f"{temp_folder}/waiting/part={bucket}"):
                files.move(
                    spark,
                    f"{temp_folder}/waiting/part={bucket}",
                    f"{temp_folder}/inbox/{bucket}",
                )
            run_available_now(writer)


def _arrival_bucket(lines: DataFrame, num_buckets: int) -> Column:
    """Return the zero-based quantile bucket of each line's arrival time."""
    arrived_at = F.col("arrived_at")
    quantiles = F.percentile_approx(
        arrived_at, [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    )
    (upper_bounds,) = lines.agg(quantiles.cast("array<string>")).first()
    return sum(
        (
            (arrived_at > timestamp_literal(bound)).cast("int")
            for bound in (upper_bounds or [])[:-1]
        ),
        F.lit(0),
    )
