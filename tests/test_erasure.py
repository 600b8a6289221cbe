"""Tests that erasure leaves the stores as if the subscribers had never been ingested. All data is synthetic."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_lines_df, collect_sorted_rows
from trailgauge.jobs.erasure import erase_subscribers
from trailgauge.jobs.network import load_signals
from trailgauge.jobs.stores import DwellStore, MovementModelStore
from trailgauge.sources.signals import SIGNAL_SCHEMA, parse_signals
from trailgauge.sources.visits import parse_visits
from trailgauge.storage import tables

DELIVERIES = {
    1: {
        "POS_1": [
            *[f"gone\te\t0\tA\t2024-03-{day} 08:30:00" for day in (10, 11)],
            *[f"kept\te\t0\tA\t2024-03-{day} 08:30:00" for day in (11, 12)],
            *["gone\tshort", "gone|with|pipes", "kept\tshort", None],
        ],
        "visits": [
            *[
                "gone|2024-03-10 17-24|A",
                "gone|2024-03-11 00-09|B",
                "gone|2024-03-11 09-17|Secret",
            ],
            *[
                "kept|2024-03-11 00-09|A",
                "kept|2024-03-11 09-17|B",
                "kept|2024-03-11 17-24|C",
            ],
        ],
    },
    2: {
        "POS_2": ["gone\te\t0\tB\t2024-03-11 08:45:00"],
        "visits": ["kept|2024-03-12 00-09|A"],
    },
}
MODEL_AFTER_ERASURE = [
    ("A", "B", 1, 1, 1.0),
    ("B", "C", 1, 1, 1.0),
    ("C", "A", 1, 1, 1.0),
]


def open_stores(spark, base_dir):
    return (
        f"{base_dir}/signals",
        DwellStore(spark, f"{base_dir}/dwell"),
        MovementModelStore(spark, f"{base_dir}/movement"),
    )


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("stores")
    signal_table, dwell_store, movement_store = open_stores(spark, base_dir)
    for delivery, files in DELIVERIES.items():
        lines = create_lines_df(spark, files)
        load_signals(lines, signal_table, delivery)
        dwell_store.apply(delivery, parse_signals(lines))
        movement_store.apply(delivery, parse_visits(lines))
    return base_dir


@pytest.fixture
def folder(filled, tmp_path):
    return Path(shutil.copytree(filled, tmp_path / "stores"))


def read_parquet_contents(base_dir):
    return {
        file: str(pq.ParquetFile(file).read().to_pylist())
        for file in base_dir.rglob("*.parquet")
    }


def assert_erased(spark, base_dir):
    signal_table, dwell_store, movement_store = open_stores(spark, base_dir)
    assert not [
        file
        for file, text in read_parquet_contents(base_dir).items()
        if "gone" in text or "Secret" in text
    ]
    assert_rows_equal(
        tables.read_loaded(spark, signal_table, SIGNAL_SCHEMA).select("imsi"),
        [("kept",)] * 2,
    )
    assert_rows_equal(
        tables.read_quarantine(spark, signal_table).select("line"),
        [("kept\tshort",), (None,)],
    )
    assert_rows_equal(
        dwell_store.read().select("imsi", "seconds"), [("kept", 1800)] * 2
    )
    assert_rows_equal(movement_store.history.read().select("imsi"), [("kept",)] * 4)
    assert_rows_equal(movement_store.read(), MODEL_AFTER_ERASURE)


def test_erasure_is_complete_idempotent_and_skips_unaffected_partitions(
    spark, folder, tmp_path
):
    stores = open_stores(spark, folder)
    unaffected_files = {
        file for file in read_parquet_contents(folder) if "day=2024-03-12" in file.parts
    }
    expected = [
        *[(store, "2024-03-10", 1, 0, 0) for store in ("signals", "dwell", "visits")],
        *[(store, "2024-03-12", 1, 1, 0) for store in ("signals", "dwell", "visits")],
        *[
            ("signals", "2024-03-11", 3, 1, 0),
            ("dwell", "2024-03-11", 3, 1, 0),
            ("visits", "2024-03-11", 5, 3, 0),
        ],
        *[("model", "A", 1, 1, 1), ("model", "B", 2, 1, 1), ("model", "C", 1, 1, 0)],
    ]
    assert_rows_equal(
        erase_subscribers(["gone", "never seen"], *stores, str(tmp_path / "report")),
        expected,
    )
    assert_erased(spark, folder)
    contents_after_erasure = read_parquet_contents(folder)
    assert unaffected_files and unaffected_files <= contents_after_erasure.keys()
    with pytest.raises(ValueError, match="erased"):
        stores[2].read(version=1)

    rerun_report = collect_sorted_rows(
        erase_subscribers(["gone"], *stores, str(tmp_path / "again"))
    )
    assert all(
        rows_before == rows_after and not rows_updated
        for *_, rows_before, rows_after, rows_updated in rerun_report
    )
    assert read_parquet_contents(folder) == contents_after_erasure


def test_rerun_completes_erasure_interrupted_during_partition_replacement(
    spark, folder, tmp_path, monkeypatch
):
    stores = open_stores(spark, folder)
    replace_partitions = tables.replace_partitions

    def fail_between_delete_and_rename(df, path, *partition_cols):
        if path.endswith("/visits"):
            shutil.rmtree(f"{path}/day=2024-03-11/delivery=1")
            raise InterruptedError
        replace_partitions(df, path, *partition_cols)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", fail_between_delete_and_rename)
        erase_subscribers(["gone"], *stores, str(tmp_path / "report"))
    with pytest.raises(ValueError, match="must be run again"):
        stores[2].apply(3, parse_visits(create_lines_df(spark, {})))
    erase_subscribers(["gone"], *stores, str(tmp_path / "report"))
    assert_erased(spark, folder)


def test_delete_rows_copies_retained_rows_without_shuffle(spark, tmp_path, monkeypatch):
    table_path = str(tmp_path / "table")
    plans = []
    original_init = DataFrameWriter.__init__
    df = spark.range(200, numPartitions=1).selectExpr(
        "id % 7 AS imsi", "id AS payload", "id % 20 AS day"
    )
    df.write.partitionBy("day").parquet(table_path)

    def capture_plan(writer, output_df):
        plans.append(output_df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, output_df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    tables.delete_rows(spark, table_path, ["day"], F.col("imsi") == 0)
    copy_plans = [
        plan for plan in plans if re.search(r"FileScan parquet \[[^]]*payload#", plan)
    ]
    assert len(copy_plans) == 2
    assert not [
        plan for plan in copy_plans if "Exchange" in plan.partition("FileScan")[0]
    ]
    assert_rows_equal(
        spark.read.parquet(table_path).select("payload"),
        [(i,) for i in range(200) if i % 7],
    )
    assert len(list(Path(table_path).glob("day=*/*.parquet"))) == 20


def test_stored_files_are_sorted_by_subscriber_and_timestamp(spark, tmp_path):
    events = [(imsi, hour) for hour in range(10, 20) for imsi in "cab"]
    signals = [f"{imsi}\te\t0\tA\t2024-03-11 {hour}:00:00" for imsi, hour in events]
    lines = create_lines_df(
        spark,
        {
            "POS": signals,
            "visits": [f"{imsi}|2024-03-11 {hour}|A" for imsi, hour in events],
        },
    )
    signal_table, dwell_store, movement_store = open_stores(spark, tmp_path)
    load_signals(lines, signal_table)
    dwell_store.apply(1, parse_signals(lines))
    movement_store.apply(1, parse_visits(lines))
    for table_path in (
        signal_table,
        dwell_store.history.path,
        movement_store.history.path,
    ):
        (file,) = Path(table_path).rglob("*.parquet")
        assert [
            (row["imsi"], row["ts"].hour)
            for row in pq.ParquetFile(file).read().to_pylist()
        ] == sorted(events)
