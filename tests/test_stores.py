"""Incremental merges into stored tables: late data, idempotent retries and failures before commit."""

import json
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, parse_ts, create_df, collect_sorted_rows
from trailgauge.functions.slots import TimeSlots
from trailgauge.jobs.stores import (
    DwellStore,
    MovementModelStore,
    WebFigureStore,
    WebSessionStore,
)
from trailgauge.storage import versioned
from trailgauge.storage.versioned import VersionedTable, build_sum_aggregations

REQUESTS_SCHEMA = "ip string, user_agent string, ts timestamp_ntz, day date, bytes int, is_robot boolean, is_page_view boolean"
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def requests(spark, *rows):
    parsed_rows = [(ip, parse_ts(f"2024-03-{time}")) for ip, time in rows]
    return create_df(
        spark,
        [(ip, "agent", ts, ts.date(), 10, False, True) for ip, ts in parsed_rows],
        REQUESTS_SCHEMA,
    )


def signals(spark, *rows):
    parsed_rows = [("1", parse_ts(f"2024-03-{time}"), cgi) for cgi, time in rows]
    return create_df(spark, parsed_rows, "imsi string, ts timestamp_ntz, cgi string")


def visits(spark, *rows):
    return signals(spark, *rows).withColumnRenamed("cgi", "loc")


# Store class -> (input builder, first delivery, second delivery, expected rows after both).
CASES = {
    WebFigureStore: (
        requests,
        [("a", "01 10:00"), ("a", "02 10:00")],
        [("a", "02 11:00"), ("b", "02 11:00")],
        [(FIRST, 1, 1, 10, 1, 1), (SECOND, 3, 3, 30, 2, 2)],
    ),
    WebSessionStore: (
        requests,
        [("a", "01 23:40"), ("a", "02 00:40")],
        [("a", "02 00:10")],
        [
            (
                "a",
                "agent",
                parse_ts("2024-03-01 23:40"),
                parse_ts("2024-03-02 00:40"),
                3,
                SECOND,
            )
        ],
    ),
    DwellStore: (
        signals,
        [("A", "01 08:30"), ("A", "02 08:50"), ("B", "02 15:00")],
        [("Z", "02 08:50"), ("C", "02 16:00"), ("B", "02 15:00")],
        [("1", FIRST, "A", "00-09", 1800), ("1", SECOND, "Z", "00-09", 600)]
        + [("1", SECOND, cgi, "09-17", 3600) for cgi in "BC"],
    ),
    MovementModelStore: (
        visits,
        [("A", "01 17:00"), ("C", "02 03:00")],
        [("B", "02 00:00"), ("A", "01 17:00")],
        [("A", "A", 1, 2, 0.5), ("A", "B", 1, 2, 0.5), ("B", "C", 1, 1, 1.0)],
    ),
}


@pytest.mark.parametrize("kind", CASES)
def test_delivery_is_applied_exactly_once_despite_failures_and_retries(
    spark, tmp_path, stop_before_commit, kind
):
    build_df, first_delivery, second_delivery, expected = CASES[kind]
    store = kind(spark, str(tmp_path))
    store.apply(1, build_df(spark, *first_delivery))
    initial_rows = collect_sorted_rows(store.read())

    with stop_before_commit(), pytest.raises(InterruptedError):
        store.apply(2, build_df(spark, *second_delivery))
    assert_rows_equal(store.read(), initial_rows)

    for version, rows in (
        (2, second_delivery),
        (2, second_delivery),
        (1, first_delivery),
        (3, []),
    ):
        kind(spark, str(tmp_path)).apply(version, build_df(spark, *rows))
    assert_rows_equal(store.read(), expected)
    assert_rows_equal(store.read(version=1), initial_rows)


def test_merge_preserves_unaffected_partitions_and_ignores_uncommitted_delivery(
    spark, tmp_path, stop_before_commit
):
    store = WebFigureStore(spark, str(tmp_path))
    store.apply(1, requests(spark, ("a", "01 10:00"), ("a", "02 10:00")))
    initial_partitions = store.table.partitions()
    with stop_before_commit(), pytest.raises(InterruptedError):
        store.apply(2, requests(spark, ("lost", "01 10:00"), ("lost", "02 10:00")))
    store.apply(3, requests(spark, ("b", "02 10:00")))

    unchanged = {
        day: folders == initial_partitions[day]
        for day, folders in store.table.partitions().items()
    }
    assert unchanged == {"day=2024-03-01": True, "day=2024-03-02": False}
    assert_rows_equal(
        store.read().select("day", "unique_ips"), [(FIRST, 1), (SECOND, 2)]
    )
    with pytest.raises(ValueError, match="greater number"):
        store.apply(2, requests(spark))


def test_store_rejects_changed_parameters(spark, tmp_path):
    DwellStore(spark, str(tmp_path)).apply(1, signals(spark))
    with pytest.raises(ValueError, match="timepoints 09-17-24"):
        DwellStore(spark, str(tmp_path), TimeSlots("12-24")).apply(2, signals(spark))


def test_unique_ip_is_counted_from_its_first_non_robot_delivery(spark, tmp_path):
    store = WebFigureStore(spark, str(tmp_path))
    for version, (is_robot, unique_ips) in enumerate(
        [(True, 0), (False, 1), (False, 1), (True, 1), (False, 1)], 1
    ):
        store.apply(
            version,
            requests(spark, ("a", "01 10:00")).withColumn("is_robot", F.lit(is_robot)),
        )
        assert_rows_equal(
            store.read().select("requests", "unique_ips"), [(version, unique_ips)]
        )


def test_consecutive_versions_are_merged_into_one_range(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "day date, n bigint", build_sum_aggregations("n")
    )
    for version in (0, 1, 2, 5, 6):
        table.commit(version, table.read())
    assert table.versions() == [range(3), range(5, 7)]
    assert [table.is_applied(version) for version in (0, 2, 6, 7)] == [
        True,
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="greater number than 6"):
        table.is_applied(3)


def count_stored_rows(table_dir):
    return sum(
        pq.read_metadata(file).num_rows
        for file in table_dir.glob("*/delivery=*/*.parquet")
    )


def test_small_merge_into_large_table_writes_only_the_delta(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        build_sum_aggregations("n"),
        "n != 0",
    )
    table.commit(1, spark.range(1_000_000).withColumn("n", F.lit(1)))
    table.commit(
        2, spark.range(100).selectExpr("id * 9973 AS id", "IF(id < 40, -1, 5) AS n")
    )
    assert count_stored_rows(tmp_path) == 1_000_100
    assert_rows_equal(table.read().groupBy("n").count(), [(1, 999_900), (6, 60)])


def test_writes_only_changed_session_and_dwell_rows(spark, tmp_path):
    session_store = WebSessionStore(spark, str(tmp_path))
    session_store.apply(
        1, requests(spark, ("a", "01 08:00"), *[(ip, "01 10:00") for ip in "abcdefghi"])
    )
    session_store.apply(2, requests(spark, ("a", "01 10:10")))
    assert count_stored_rows(tmp_path / "sessions") == 10 + 2

    dwell_store = DwellStore(spark, str(tmp_path))
    dwell_store.apply(
        1,
        signals(
            spark,
            *[(cgi, f"01 08:0{minute}") for minute, cgi in enumerate("ABCDEFGHIJ")],
        ),
    )
    dwell_store.apply(2, signals(spark, ("Z", "01 08:30")))
    assert count_stored_rows(tmp_path / "dwell") == 10 + 2


def test_compaction_allows_deleting_superseded_deliveries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AT", 2)
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, n bigint", build_sum_aggregations("n")
    )
    for version in range(1, 6):
        table.commit(version, spark.range(version).withColumn("n", F.lit(1)))
        assert len(table.partitions()["part=all"]) == 1
    assert_rows_equal(table.read(version=3), [(0, 3), (1, 2), (2, 1)])
    for folder in table.superseded():
        shutil.rmtree(tmp_path / folder)
    assert count_stored_rows(tmp_path) == 5
    assert_rows_equal(table.read(), [(key, 5 - key) for key in range(5)])


def test_delivery_is_a_plain_parquet_partition_with_constant_size_marker(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "day date, n bigint", build_sum_aggregations("n")
    )
    deliveries = [[(FIRST, 1)], [(date(2024, 3, day), 2) for day in range(1, 9)]]
    for version, rows in enumerate(deliveries):
        table.commit(version, create_df(spark, rows, table.schema))
    markers = sorted((tmp_path / "_versions").glob("[0-9]*"))
    assert len({marker.stat().st_size for marker in markers}) == 1
    for marker, rows in zip(markers, deliveries, strict=True):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path))
            .filter(F.col("delivery") == marker.name)
            .select("day", "n"),
            rows,
        )


def test_compaction_recovers_from_failure_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    monkeypatch.setattr(versioned, "COMPACT_AT", 2)
    table = VersionedTable(
        spark,
        str(tmp_path),
        "day date, n bigint",
        build_sum_aggregations("n"),
        "n != 0",
    )
    table.commit(1, create_df(spark, [(FIRST, 1), (SECOND, 1)], table.schema))
    unaffected_paths = set((tmp_path / f"day={SECOND}").rglob("*"))
    with stop_before_commit(), pytest.raises(InterruptedError):
        table.commit(2, create_df(spark, [(FIRST, 7)], table.schema))
    assert_rows_equal(table.read(), [(FIRST, 1), (SECOND, 1)])
    table.commit(2, create_df(spark, [(FIRST, -1)], table.schema))
    assert [len(folders) for folders in table.partitions().values()] == [1, 1]
    assert set((tmp_path / f"day={SECOND}").rglob("*")) == unaffected_paths
    assert_rows_equal(table.read(), [(SECOND, 1)])


def test_rejects_table_not_partitioned_by_delivery(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    (tmp_path / "_versions" / "1-1").write_text(
        json.dumps({"versions": [[1, 1]], "partitions": {}, "number": 1})
    )
    with pytest.raises(ValueError, match="must be rebuilt"):
        VersionedTable(
            spark, str(tmp_path), "id bigint, n bigint", build_sum_aggregations("n")
        ).read()
