"""Tests that jobs give the same results after task retries and leave no partial output when interrupted."""

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_definition, assert_rows_equal, fetch_sql_rows
from trailgauge.jobs import learning, web
from trailgauge.jobs.stores import MovementModelStore
from trailgauge.operators.network.identities import device_groups
from trailgauge.sources.access_log import REQUEST_SCHEMA
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.lines import restore_text_files
from trailgauge.sources.visits import parse_visits, read_visits
from trailgauge.storage.tables import read_loaded, read_quarantine


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def dying_once(tmp_path):
    """Yield a transformation that fails each task's first attempt after it has emitted all of its rows."""
    failure_marker = tmp_path / "a task died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("made-up failure")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_partial_files_from_failed_task_are_not_committed(
    spark, data, tmp_path, dying_once
):
    output_dir = restore_text_files(
        dying_once(data.visit_lines()), str(tmp_path / "text")
    )
    assert_matches_definition(
        read_visits(spark, output_dir), "normalize_visits", data.path
    )


def test_load_counts_each_line_exactly_once_after_retry(
    spark, data, tmp_path, dying_once
):
    table_path = str(tmp_path / "requests")
    web.load_requests(dying_once(data.access_lines()), table_path)
    loaded_count = assert_matches_definition(
        read_loaded(spark, table_path, REQUEST_SCHEMA), "access_log_load", data.path
    )
    assert (
        loaded_count + read_quarantine(spark, table_path).count()
        == data.access_lines().count()
    )


def test_merge_counts_each_visit_exactly_once_after_retry(
    spark, data, tmp_path, dying_once
):
    store = MovementModelStore(spark, str(tmp_path / "store"))
    store.apply(1, parse_visits(dying_once(data.visit_lines())))
    assert_rows_equal(
        store.read(),
        fetch_sql_rows(data.path, "FROM model", model="transition_probabilities"),
    )


def test_iterative_algorithm_leaves_no_persisted_rdds(spark, data, dying_once):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    groups = device_groups(dying_once(data.signals()))
    assert get_persisted_rdd_ids() <= initial_rdd_ids
    assert_matches_definition(groups, "device_groups", data.path)


def test_interrupted_training_can_be_rerun(data, tmp_path, stop_before_commit):
    with stop_before_commit(), pytest.raises(InterruptedError):
        learning.learn_visit_forecast(
            data.visits(), str(tmp_path / "out"), "2024-03-11"
        )
    assert not list(tmp_path.iterdir())
    assert (
        learning.learn_visit_forecast(
            data.visits(), str(tmp_path / "out"), "2024-03-11"
        ).count()
        > 0
    )
