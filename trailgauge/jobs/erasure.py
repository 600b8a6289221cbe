"""Erasure of all stored data about subscribers, for right-to-be-forgotten requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.jobs.stores import DwellStore, MovementModelStore
from trailgauge.sources.signals import SIGNAL_SCHEMA
from trailgauge.storage import files
from trailgauge.storage.scratch import materialize, scratch_scope
from trailgauge.storage.tables import (
    LOAD_PARTITION_COLUMNS,
    delete_rows,
    publish_table,
    read_loaded,
)

_METRIC_COLUMNS = ("rows_before", "rows_after", "rows_updated")


def erase_subscribers(
    subscribers: Sequence[str],
    signal_table: str,
    dwell_store: DwellStore,
    model_store: MovementModelStore,
    report_path: str,
) -> DataFrame:
    """Delete each listed ``imsi`` from the signals, dwell times and visits, and its moves from the movement model.

    Quarantined lines and superseded versions are purged too; partitions with no matching rows are not rewritten.
    The job is idempotent, and an interrupted run can be completed by rerunning it with the same list.

    Writes a new table to ``report_path`` with the row counts per ``store`` and ``unit`` (a day, or a location in the
    model) before and after this run, and the number of remaining model rows whose count or total changed.
    """
    spark = dwell_store.table.spark
    files.require_absent(spark, report_path)
    if not (
        files.exists(spark, signal_table)
        and dwell_store.table.versions()
        and model_store.table.versions()
    ):
        raise ValueError(
            "the signal table, the dwell store and the model store must all exist"
        )

    def count_rows(metric: str) -> DataFrame:
        day, one = F.col("day").cast("string"), F.lit(1)
        stores = {
            "signals": read_loaded(spark, signal_table, SIGNAL_SCHEMA).select(day, one),
            "dwell": dwell_store.read().select(day, one),
            "visits": model_store.history.read().select(day, "copies"),
            "model": model_store.table.read().select("loc", one),
        }
        tagged_dfs = [
            df.toDF("unit", metric).withColumn("store", F.lit(store))
            for store, df in stores.items()
        ]
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("store", "unit")
            .agg(F.sum(metric).alias(metric))
        )

    with scratch_scope(spark):
        counts_before = materialize(count_rows("rows_before"))
        old_model = materialize(model_store.read().drop("probability"))
        imsi = F.coalesce("imsi", F.substring_index("line", "\t", 1))
        should_delete = imsi.isin(*subscribers) | F.substring_index(
            "line", "|", 1
        ).isin(*subscribers)
        delete_rows(spark, signal_table, LOAD_PARTITION_COLUMNS, should_delete)
        dwell_store.erase(subscribers)
        model_store.erase(subscribers)

        updated_rows = model_store.read().join(
            old_model, old_model.columns, "left_anti"
        )
        metric_dfs = [
            count_rows("rows_after"),
            updated_rows.selectExpr(
                "'model' AS store", "loc AS unit", "1 AS rows_updated"
            ),
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            metric_dfs,
            counts_before,
        ).fillna(0)
        totals = combined.groupBy("store", "unit").agg(
            *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
        )
        return publish_table(totals, report_path)
