"""Partitioned tables with idempotent writes.

Rows are only ever deleted through dynamic partition overwrite. Spark only overwrites partitions that receive new data,
so an emptied Parquet partition holds one all-null *placeholder* row, which readers skip.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trailgauge.session import setting
from trailgauge.storage import files

LOADED = "loaded"
LOAD_PARTITION_COLUMNS = ("outcome", "day", "delivery")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of partitions a delete task can write to concurrently before it falls back to sorting its rows.
_MAX_OPEN_FILES = 16


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing) WHERE false"
    )


def replace_partitions(
    rows: DataFrame, path: str, *columns: str, file_format: str = "parquet"
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged.

    Each task writes one file per partition it has rows for, so use :func:`rebalance_and_replace_partitions` if the
    rows are not already clustered by partition.
    """
    writer = rows.write.partitionBy(*columns).format(file_format)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)


def rebalance_and_replace_partitions(
    rows: DataFrame, path: str, *columns: str, order: Sequence[str] = (), **options: str
) -> None:
    """Rebalance by ``columns``, sort within partitions by ``order``, and write with :func:`replace_partitions`.

    Rebalancing lets adaptive query execution split a skewed partition across tasks and write a small one as one file.
    """
    rebalanced_df = rows.hint("rebalance", *columns)
    sorted_df = (
        rebalanced_df.sortWithinPartitions(*columns, *order) if order else rebalanced_df
    )
    replace_partitions(sorted_df, path, *columns, **options)


def truncate_partitions(
    spark: SparkSession,
    path: str,
    partitions: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Replace the named partitions (``day=2024-03-12``) of a Parquet table by blank rows, or of a text by no lines."""
    if not partitions:
        return
    columns = [segment.partition("=")[0] for segment in partitions[0].split("/")]
    names_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(partitions))).alias("name")
    )
    values_df = names_df.select(
        *[
            F.str_to_map("name", F.lit("/"), F.lit("="))[column].alias(column)
            for column in columns
        ]
    )
    if file_format == "text":
        # Unlike the text writer, the CSV writer emits no line for a row consisting of a single null.
        writer = values_df.withColumn(
            "line", F.lit(None).cast("string")
        ).write.partitionBy(*columns)
        writer.options(partitionOverwriteMode="dynamic", extension="txt").mode(
            "overwrite"
        ).csv(path)
    else:
        fields = spark.read.parquet(f"{path}/{partitions[0]}").schema
        replace_partitions(
            values_df.withColumns(
                {f.name: F.lit(None).cast(f.dataType) for f in fields}
            ),
            path,
            *columns,
        )


def delete_rows(
    spark: SparkSession, path: str, columns: Sequence[str], is_erased: Column
) -> None:
    """Delete rows matching ``is_erased`` from a Parquet table partitioned by ``columns``.

    Only affected partitions are rewritten. Partition overwrite is not atomic, so retained rows are written to a journal
    first. If a run is interrupted, the next one starts by replaying it. Nothing else may write to the table in between.

    Rows are read partition by partition and keep their order, so neither write needs a shuffle.
    """
    journal_path = f"{path}/_erasure"
    pending_partition = "state=pending"

    def write_partitions(rows: DataFrame, target: str, *partition_columns: str) -> None:
        with setting(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            replace_partitions(rows, target, *partition_columns)

    def replay_journal() -> None:
        retained_df = spark.read.parquet(f"{journal_path}/{pending_partition}").dropna(
            "all"
        )
        if not retained_df.isEmpty():
            write_partitions(retained_df, path, *columns)
            truncate_partitions(spark, journal_path, [pending_partition])

    if files.exists(spark, f"{journal_path}/{pending_partition}"):
        replay_journal()
    if not files.find_last_entry_name(spark, f"{path}/{columns[0]}=*"):
        return
    data_fields = [
        field for field in spark.read.parquet(path).schema if field.name not in columns
    ]
    schema = StructType(
        [*data_fields, *[StructField(column, StringType()) for column in columns]]
    ).toDDL()
    segments = [
        F.concat(F.lit(f"{column}="), F.coalesce(column, F.lit(_NULL_PARTITION)))
        for column in columns
    ]
    affected_partitions_df = (
        spark.read.schema(schema)
        .parquet(path)
        .filter(is_erased)
        .select(F.concat_ws("/", *segments))
        .distinct()
    )
    if affected_partitions := [name for (name,) in affected_partitions_df.collect()]:
        rows = read_partitions(spark, path, schema, affected_partitions)
        retained_df = rows.filter(~F.coalesce(is_erased, F.lit(False)))
        placeholders_df = (
            rows.select(*columns)
            .distinct()
            .subtract(retained_df.select(*columns).distinct())
        )
        journal_df = retained_df.unionByName(
            placeholders_df, allowMissingColumns=True
        ).withColumn("state", F.lit("pending"))
        write_partitions(journal_df, journal_path, "state")
        replay_journal()


def read_partitions(
    spark: SparkSession, path: str, schema: str, partitions: Iterable[str]
) -> DataFrame:
    """Read the named subfolders (``day=2024-03-12``) of a table without listing the rest of it."""
    partition_paths = [f"{path}/{partition}" for partition in partitions]
    if not partition_paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def partition_names(rows: DataFrame, column: str) -> list[str]:
    """Return the sorted partition names in ``rows``. Intended for low-cardinality columns such as days and buckets."""
    values = (
        rows.select(column).distinct().select(F.col(column).cast("string")).collect()
    )
    return sorted(f"{column}={value}" for (value,) in values)


def with_outcome(validated_df: DataFrame, schema: str) -> DataFrame:
    """Prepare validated lines for a table that holds both loaded and quarantined records.

    Valid rows (null ``fault``) keep the columns of ``schema``; invalid rows keep their raw line and use ``fault`` as
    their ``outcome``. Partitioning by outcome then writes both in one pass, so no line is lost between writes.
    ``file_name`` is never null, which distinguishes these rows from placeholder rows.
    """
    is_valid = F.col("fault").isNull()
    return validated_df.select(
        *[F.when(is_valid, F.col(name)).alias(name) for name in column_names(schema)],
        F.coalesce("file_name", F.lit("")).alias("file_name"),
        F.when(~is_valid, F.col("line")).alias("line"),
        F.coalesce("fault", F.lit(LOADED)).alias("outcome"),
    )


def load_delivery(
    rows: DataFrame, path: str, delivery: int, order: Sequence[str] = ()
) -> None:
    """Write the output of :func:`with_outcome`. Reloading a delivery overwrites all of its rows and no others."""
    spark = rows.sparkSession
    delivery_glob = f"{path}/outcome=*/day=*/delivery={delivery}/part-*"
    existing_files = set(files.glob_paths(spark, delivery_glob))
    rebalance_and_replace_partitions(
        rows.withColumn("delivery", F.lit(delivery)),
        path,
        *LOAD_PARTITION_COLUMNS,
        order=order,
    )
    stale_files = existing_files and existing_files.intersection(
        files.glob_paths(spark, delivery_glob)
    )
    truncate_partitions(
        spark, path, sorted({"/".join(file.split("/")[-4:-1]) for file in stale_files})
    )


def read_loaded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the valid records from a table with the :func:`with_outcome` layout."""
    table = (
        spark.read.schema(f"{schema}, file_name string, outcome string")
        .parquet(path)
        .dropna(subset="file_name")
    )
    return table.filter(F.col("outcome") == LOADED).select(column_names(schema))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read rejected lines (``file_name``, ``line``, ``reason``) from a table with the :func:`with_outcome` layout."""
    table = spark.read.schema(
        "file_name string, line string, outcome string, day date"
    ).parquet(path)
    rejected_df = table.filter(F.col("outcome") != LOADED).dropna(subset="file_name")
    return rejected_df.select("file_name", "line", F.col("outcome").alias("reason"))


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads from it."""
    with files.publishing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
