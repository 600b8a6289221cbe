"""Queries that span multiple feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.jobs.erasure import erase_subscribers
from trailgauge.jobs.network import load_signals
from trailgauge.jobs.stores import DwellStore, MovementModelStore
from trailgauge.operators import timeliness
from trailgauge.operators.network import dwell, quality, subscribers
from trailgauge.plans import defaults
from trailgauge.sources.access_log import parse_requests
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.signals import SIGNAL_SCHEMA, parse_signals
from trailgauge.sources.visits import normalize_visits
from trailgauge.storage.tables import read_loaded


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each feed arriving within an hour, a day, etc., for tuning the streams' allowed lateness."""
    data = DataFolder(spark, data_dir)
    feeds = [
        parse_requests(data.access_lines()).withColumn("feed", F.lit("access")),
        parse_signals(data.signal_lines()),
        data.visits().withColumn("feed", F.lit("visits")),
    ]
    records = reduce(
        DataFrame.union, [feed.select("feed", "ts", "arrived_at") for feed in feeds]
    )
    return timeliness.arrival_delays(records)


def visit_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often subscriber locations in the visit feed match those derived from signals, per day and slot."""
    data = DataFolder(spark, data_dir)
    primary_locations = subscribers.main_places(
        dwell.dwell_seconds(dwell.dedupe_signals(data.signals())), data.cell_sites()
    )
    return quality.visit_agreement(
        normalize_visits(primary_locations.withColumnRenamed("time_text", "time")),
        data.visits(),
    )


def subscriber_erasure(
    spark: SparkSession, data_dir: str, imsi: str = defaults.ERASED_SUBSCRIBERS
) -> DataFrame:
    """Build the four stores from all input, erase the subscribers in ``imsi`` (comma-separated) and report the changes."""
    data = DataFolder(spark, data_dir)
    signal_table = data.new_output("signals")
    dwell_store = DwellStore(spark, data.new_output("dwell"))
    model_store = MovementModelStore(spark, data.new_output("model"))
    load_signals(data.signal_lines(), signal_table)
    dwell_store.apply(1, read_loaded(spark, signal_table, SIGNAL_SCHEMA))
    model_store.apply(1, data.visits())
    return erase_subscribers(
        imsi.split(","),
        signal_table,
        dwell_store,
        model_store,
        data.new_output("report"),
    )
