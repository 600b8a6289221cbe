"""Streaming jobs for signalling records. Lines from files other than POS and NET are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailgauge.functions.clock import (
    MAX_DELAY_SECONDS,
    arrival_error,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    is_future_dated,
)
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.jobs.stores import DwellStore
from trailgauge.operators.network.dwell import convert_to_minutes, with_day_and_slot
from trailgauge.sources.signals import SIGNAL_SCHEMA, validate_signals, parse_signals
from trailgauge.storage import files
from trailgauge.storage.scratch import staged
from trailgauge.storage.tables import (
    create_empty_df,
    rebalance_and_replace_partitions,
    load_delivery,
    read_loaded,
    with_outcome,
)
from trailgauge.storage.versioned import VersionedTable, build_sum_aggregations
from trailgauge.streaming.runner import create_checkpointed_writer


def _validate_arrivals(lines: DataFrame, slots: TimeSlots, max_delay: int) -> DataFrame:
    return validate_signals(lines, slots).withColumn(
        "fault", F.coalesce("fault", arrival_error(max_delay))
    )


def load_signals(
    lines: DataFrame,
    folder: str,
    slots: TimeSlots = DEFAULT_SLOTS,
    max_delay: int = MAX_DELAY_SECONDS,
) -> DataStreamWriter:
    """Append deduplicated on-time records to the ``signals`` table, partitioned by day, and quarantine rejected lines.

    A record stays in state until no duplicate of it can still arrive on time. If lines are processed in arrival order,
    no on-time record falls behind that watermark. One that does, because its file was discovered late, may be a
    duplicate and is quarantined as ``out_of_order``. Deduplication uses an aggregation because streaming
    ``dropDuplicates`` does no partial aggregation before the shuffle, so a hot key would overload a single task.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            # The aggregation emits a row for every record it accepts, so any earlier record was dropped as late.
            (min_accepted_epoch,) = (
                staged_df.filter("is_new IS NOT NULL")
                .agg(F.min(epoch_seconds("ts")))
                .first()
            )
            was_dropped = (
                F.lit(True)
                if min_accepted_epoch is None
                else epoch_seconds("ts") < min_accepted_epoch
            )
            flagged_df = staged_df.withColumn(
                "fault", F.coalesce("fault", F.when(was_dropped, "out_of_order"))
            )
            output_df = with_outcome(
                flagged_df.filter("is_new OR fault IS NOT NULL"), SIGNAL_SCHEMA
            )
            load_delivery(output_df, f"{folder}/signals", batch_id)

    validated_df = _validate_arrivals(lines, slots, max_delay)
    deduplicated_df = (
        validated_df.filter("fault IS NULL")
        .withColumn("event_time", F.timestamp_seconds(epoch_seconds("ts")))
        .withWatermark("event_time", f"{max_delay + 1} seconds")
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("event_time", "feed", "imsi", "imei", "cgi", "url")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .withColumn("ts", from_epoch_seconds(F.unix_seconds("event_time")))
    )
    audit_df = validated_df.select("file_name", "line", "ts", "fault")
    combined_df = with_day_and_slot(deduplicated_df, slots).unionByName(
        audit_df, allowMissingColumns=True
    )
    return (
        create_checkpointed_writer(combined_df, folder)
        .outputMode("update")
        .foreachBatch(append_batch)
    )


def read_loaded_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signals loaded so far, or an empty DataFrame before the first micro-batch."""
    table_path = f"{folder}/signals"
    return (
        read_loaded(spark, table_path, SIGNAL_SCHEMA)
        if files.exists(spark, table_path)
        else create_empty_df(spark, SIGNAL_SCHEMA)
    )


def dwell_time(
    lines: DataFrame,
    folder: str,
    slots: TimeSlots = DEFAULT_SLOTS,
    max_delay: int = MAX_DELAY_SECONDS,
) -> DataStreamWriter:
    """Incrementally update dwell time from on-time signals, and count rejected lines by fault in ``rejects``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            reject_counts_df = (
                staged_df.filter("fault IS NOT NULL")
                .groupBy("fault")
                .agg(F.count("*").alias("lines"))
            )
            rebalance_and_replace_partitions(
                reject_counts_df.withColumn("batch", F.lit(batch_id)),
                f"{folder}/rejects",
                "batch",
            )
            DwellStore(staged_df.sparkSession, folder, slots).apply(
                batch_id, staged_df.filter("fault IS NULL")
            )

    validated_df = _validate_arrivals(lines, slots, max_delay).select(
        "imsi", "ts", "cgi", "fault"
    )
    return create_checkpointed_writer(validated_df, folder).foreachBatch(merge_batch)


def read_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return convert_to_minutes(DwellStore(spark, folder).read())


def _last_cell_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = "imsi string, cgi string, first_ts timestamp_ntz, last_ts timestamp_ntz"
    aggregations = {
        "cgi": "max(struct(last_ts, cgi)).cgi",
        "first_ts": "min(first_ts)",
        "last_ts": "max(last_ts)",
    }
    return VersionedTable(spark, f"{folder}/last_cells", schema, aggregations)


def last_cells(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each subscriber's last known cell. The streaming state holds one row per subscriber.

    Late signals are always accepted. Future-dated signals (timestamped after their arrival) are ignored, because they
    would mask every valid update up to that timestamp.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _last_cell_table(lines.sparkSession, folder).commit(batch_id, batch_df)

    valid_df = parse_signals(lines).filter(
        (F.col("imsi") != "") & (F.col("cgi") != "") & ~is_future_dated()
    )
    latest_signal = F.max(F.struct("ts", "cgi"))
    last_cells_df = valid_df.groupBy("imsi").agg(
        latest_signal["cgi"].alias("cgi"),
        F.min("ts").alias("first_ts"),
        latest_signal["ts"].alias("last_ts"),
    )
    return (
        create_checkpointed_writer(last_cells_df, folder)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def read_last_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _last_cell_table(spark, folder).read()


def _cell_load_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = "cgi string, hour_start timestamp_ntz, updates bigint, accesses bigint, day date"
    return VersionedTable(
        spark,
        f"{folder}/cell_load",
        schema,
        build_sum_aggregations("updates", "accesses"),
    )


def cell_load(
    lines: DataFrame, folder: str, max_delay: int = MAX_DELAY_SECONDS
) -> DataStreamWriter:
    """Incrementally count position ``updates`` and internet ``accesses`` per cell and hour from on-time signals.

    Each micro-batch's counts are added to the table, so the query is stateless and files can be processed in any order.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(
            "cgi", hour_start("ts").alias("hour_start"), "day"
        ).agg(
            F.count_if(F.col("feed") == "POS").alias("updates"),
            F.count_if(F.col("feed") == "NET").alias("accesses"),
        )
        _cell_load_table(batch_df.sparkSession, folder).commit(batch_id, counts_df)

    on_time_df = parse_signals(lines).filter(arrival_error(max_delay).isNull())
    return create_checkpointed_writer(
        on_time_df.select("feed", "cgi", "ts", "day"), folder
    ).foreachBatch(merge_batch)


def read_cell_load(spark: SparkSession, folder: str) -> DataFrame:
    return _cell_load_table(spark, folder).read().drop("day")
