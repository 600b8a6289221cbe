"""Raw input as a table of lines: ``file_name``, ``arrived_at`` and ``line``.

Lines come from a folder of text files or from an archive, which is the same table stored as Parquet. Every parser
accepts this schema, in batch or streaming mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.clock import timestamp_literal
from trailgauge.session import setting
from trailgauge.storage import files

LINE_SCHEMA = "file_name string, arrived_at timestamp_ntz, line string"
# By default, Spark's file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "100000d"


def _to_line_schema(text_df: DataFrame, timezone: str) -> DataFrame:
    since_epoch = F.unix_micros("_metadata.file_modification_time") * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    modified_utc = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.convert_timezone(F.lit("UTC"), F.lit(timezone), modified_utc).alias(
            "arrived_at"
        ),
        F.col("value").alias("line"),
    )


def read_text_lines(
    spark: SparkSession, folder: str, timezone: str = "UTC"
) -> DataFrame:
    """Recursively read the lines of the UTF-8 text files in ``folder``.

    ``arrived_at`` is the file modification time in ``timezone``. Names that start with ``_`` or ``.`` are ignored.
    """
    return _to_line_schema(spark.read.text(folder, recursiveFileLookup=True), timezone)


def stream_text_lines(
    spark: SparkSession, folder: str, timezone: str = "UTC", **options: str
) -> DataFrame:
    """Like :func:`read_text_lines`, but stream files of any age. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).options(**options)
    return _to_line_schema(reader.text(folder, recursiveFileLookup=True), timezone)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(path, recursiveFileLookup=True)


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(path)
    )


def split_by_arrival(lines: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split lines into batches by arrival time. Each of the ascending ``cutoffs`` starts a new batch (inclusive)."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col("arrived_at") < timestamp_literal(cutoff)
        batches.append(lines.filter(is_before_cutoff))
        lines = lines.filter(~is_before_cutoff)
    return [*batches, lines]


def write_archive(lines: DataFrame, path: str) -> None:
    """Write lines to a new Parquet archive, which is smaller than the raw text and preserves file arrival times."""
    with files.publishing(lines.sparkSession, path) as staging_path:
        lines.write.parquet(staging_path)


def restore_text_files(
    lines: DataFrame, folder: str, prefixes: Sequence[str] = ("",)
) -> str:
    """Extract archived lines to a new folder of text files and return its path.

    Only files whose names start with one of ``prefixes`` are restored, and the output files keep that prefix. Output
    is split by size rather than by source file, so a very large file does not end up in a single task.
    """
    spark = lines.sparkSession
    prefix_index = F.coalesce(
        *[
            F.when(F.col("file_name").startswith(prefix), index)
            for index, prefix in enumerate(prefixes)
        ]
    )
    text_df = lines.select(
        F.coalesce("line", F.lit("")), prefix_index.alias("kind")
    ).filter("kind IS NOT NULL")
    with files.publishing(spark, folder) as staging_path:
        if len(prefixes) == 1:
            text_df.drop("kind").write.option(
                "mapreduce.output.basename", prefixes[0] or "part"
            ).text(staging_path)
            return folder
        # Keep a concurrent writer open per prefix to write in a single pass without sorting.
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(prefixes) + 1)
        ):
            text_df.write.partitionBy("kind").text(f"{staging_path}-by-kind")
        files.make_folder(spark, staging_path)
        for index, prefix in enumerate(prefixes):
            for path in files.glob_paths(
                spark, f"{staging_path}-by-kind/kind={index}/part-*"
            ):
                files.move(
                    spark, path, f"{staging_path}/{prefix}-{path.rpartition('/')[2]}"
                )
    return folder
