import random

import pytest
from pyspark import TaskContext


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def tiny_batches(configure):
    """Use small Arrow batches so that groups and tiles span batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})


@pytest.fixture
def every_python_task_dies_once(spark, monkeypatch):
    """Fail the first attempt of each ``mapInArrow`` task after it finishes its work, including file writes."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
