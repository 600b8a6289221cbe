from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import hypothesis
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import awkward
from trailgauge.session import DEFAULT_SPARK_CONF
from trailgauge.storage import files

hypothesis.settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")

# Disallowed physical plan operators: Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|EvalPython|InPandas|windowspecdefinition\([^,]*(SC NULLS|frame)"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        **DEFAULT_SPARK_CONF,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # DST starts in this time zone on 2024-03-10, within the test data's date range. Results must be unaffected.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task, since tasks can also fail on a cluster.
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("trailgauge tests")
        .config(map=conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def audited(monkeypatch: pytest.MonkeyPatch) -> Callable[[DataFrame], DataFrame]:
    """Check the physical plan of every write, including scratch tables, for unscalable operators.

    Call the returned function to apply the same check to a result DataFrame.
    """

    def assert_scalable_plan(df: DataFrame) -> DataFrame:
        match = UNSCALABLE_PLAN_PATTERN.search(
            df._jdf.queryExecution().sparkPlan().toString()
        )
        assert not match, f"unscalable step: {match[0]}"
        return df

    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(writer, assert_scalable_plan(df)),
    )
    return assert_scalable_plan


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Provide a context manager that makes a merge fail after writing all its data but before committing."""

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    @contextmanager
    def inject_commit_failure() -> Iterator[None]:
        with monkeypatch.context() as patch:
            patch.setattr(files, "write_json", raise_interrupted)
            yield

    return inject_commit_failure


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset with ties, boundary cases and malformed lines."""
    return awkward.write_random_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
