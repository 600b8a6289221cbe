"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The default state store keeps all streaming state on the JVM heap, which two days of signalling records would exhaust.
ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Each job generates about 40 classes and the codegen cache holds only 100 by default, so a session alternating
    # between a few jobs would pay for recompilation and JIT warm-up on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for error messages costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "trailgauge", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one.

    Master, memory and shuffle partitions are left to ``spark-submit``. Entries in ``conf`` override
    ``DEFAULT_SPARK_CONF``. Results do not depend on these settings, the session time zone or ANSI mode, so the library
    also works with an externally created session.
    """
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    conf = {**DEFAULT_SPARK_CONF, **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if not spark.sparkContext.getConf().contains(STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER, ROCKSDB_STATE)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def at_least_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise the file scan and shuffle partition counts to at least ``tasks``."""
    min_partitions_key = "spark.sql.files.minPartitionNum"
    scan_partitions = max(
        tasks,
        int(
            spark.conf.get(min_partitions_key, None)
            or spark.sparkContext.defaultParallelism
        ),
    )
    shuffle_partitions = max(tasks, get_shuffle_partitions(spark))
    with setting(spark, min_partitions_key, str(scan_partitions)), setting(
        spark, "spark.sql.shuffle.partitions", str(shuffle_partitions)
    ):
        yield
