"""Properties of the plans that matter only on large or skewed data, and are therefore easy to lose."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from trailgauge.operators import markov
from trailgauge.operators.graph.components import connected_components
from trailgauge.operators.movement import model, patterns
from trailgauge.operators.movement.model import find_moves, visit_pairs
from trailgauge.operators.network import quality
from trailgauge.operators.network.dwell import dedupe_signals, dwell_intervals
from trailgauge.operators.network.subscribers import cell_stays
from trailgauge.operators.relational import lookup
from trailgauge.operators.sequences import with_following
from trailgauge.plans import catalog
from trailgauge.sources.lines import stream_text_lines
from trailgauge.storage import scratch
from trailgauge.streaming.movement import score_visits

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def final_plan(result):
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("active_intervals", 2),
        ("cell_stays", 3),
        ("impossible_travel", 4),
        ("mobility_radius", 6),
        ("net_last_position", 5),
        ("next_locations_by_hour", 5),
        ("phone_off_periods", 2),
        ("session_sources", 3),
        ("transition_counts", 3),
        ("web_kpi_rollup", 3),
    ],
)
def test_lines_are_read_and_split_once_and_shuffled_little(
    spark, sample_dir, monkeypatch, name, shuffles
):
    written = []
    open_writer = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, rows: written.append(rows) or open_writer(self, rows),
    )
    result = catalog.list_queries()[name](spark, sample_dir)
    plan = "".join(map(final_plan, [*written, result]))
    assert len(re.findall(r"FileScan parquet \[[^]]*line#", plan)) == 1
    assert plan.count(" split(") == 1
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_split_when_the_table_is_too_large_to_broadcast(
    spark, configure, how
):
    configure(NO_BROADCAST_CONF)
    rows = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    totals = rows.groupBy("key").count()
    result = (
        lookup(rows, totals, ["key"], how)
        .groupBy("key")
        .agg(F.max(F.col("payload") / F.col("count")))
    )
    assert "SortMergeJoin(skew=true)" in final_plan(result)


@pytest.mark.parametrize(
    ("operator", "time"),
    [
        (lambda rows: dwell_intervals(dedupe_signals(rows)), "id * 17"),
        (lambda rows: cell_stays(dedupe_signals(rows)), "id * 17"),
        (find_moves, "id div 40 * 3600"),
        (visit_pairs, "0"),
    ],
)
def test_one_subscriber_with_all_rows_is_spread_over_the_tasks(
    spark, configure, operator, time
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = spark.range(200_000).selectExpr(
        "'placeholder' AS imsi",
        f"TIMESTAMP_NTZ '2024-01-01' + ({time}) * INTERVAL 1 SECOND AS ts",
        "string(id % 3) AS cgi",
        "string(id % 3) AS loc",
    )
    sizes = [
        size
        for _, size in operator(rows).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.25 * sum(sizes)


def test_one_visitor_with_all_rows_in_one_second_is_spread_over_the_tasks(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = spark.range(100_000).selectExpr(
        "'scanner' AS ip", "TIMESTAMP_NTZ '2024-01-01' AS ts", "string(id) AS path"
    )
    linked = with_following(rows, ["ip"], ["ts", "path"], ["path"], crowd_rows=1000)
    sizes = [
        size for _, size in linked.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 100_000
    assert max(sizes) < 0.25 * sum(sizes)


@pytest.mark.parametrize(
    "operator",
    [
        visit_pairs,
        find_moves,
        model.second_order_next_locations,
        patterns.frequent_routes,
    ],
)
def test_one_subscriber_at_all_places_in_one_bucket_is_paired_by_many_tasks(
    spark, configure, monkeypatch, operator
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    largest_shares = []

    def measured(*arguments, **options):
        linked = with_following(*arguments, **options)
        per_task = (
            linked.groupBy(F.spark_partition_id())
            .agg(F.count(linked.columns[-1]))
            .collect()
        )
        largest_shares.append(max(size for _, size in per_task) / 200_000)
        return linked

    for module in (markov, model, patterns):
        monkeypatch.setattr(module, "with_following", measured)
    time = "TIMESTAMP_NTZ '1970-01-01' + id div 5000 * INTERVAL 1 HOUR AS ts"
    result = operator(
        spark.range(200_000).selectExpr(
            "'all' AS imsi", time, "lpad(id % 5000, 4, '0') AS loc"
        )
    )
    assert 0 < max(largest_shares) < 0.25
    if operator is find_moves:
        expected = [(f"{place:04}", f"{place + 1:04}", 40) for place in range(4999)]
        assert_rows_equal(
            model.transition_counts(result), [*expected, ("4999", "0000", 39)]
        )


def test_the_audit_of_the_feeds_takes_more_tasks_for_more_lines(
    spark, tmp_path, monkeypatch
):
    # Made up for the test: 2,000 short lines, each twice.
    columns = [
        "'POS_1' AS file_name",
        "TIMESTAMP_NTZ '2024-01-01' AS arrived_at",
        "md5(string(id % 2000)) AS line",
    ]
    spark.range(4000, numPartitions=40).selectExpr(*columns).write.parquet(
        str(tmp_path / "lines")
    )
    lines = spark.read.parquet(str(tmp_path / "lines"))
    widths = []
    open_writer = DataFrameWriter.__init__

    def note_widths(writer, rows):
        by_text = re.findall(
            r"hashpartitioning\(file_name#\d+, \D[^,]*, (\d+)\)", final_plan(rows)
        )
        widths.extend([lines.select("line").rdd.getNumPartitions(), *map(int, by_text)])
        open_writer(writer, rows)

    monkeypatch.setattr(quality, "LINES_PER_TASK", 200, raising=False)
    monkeypatch.setattr(DataFrameWriter, "__init__", note_widths)
    assert_rows_equal(
        quality.feed_quality(lines), [("POS_1", 4000, 4000, 0, 0, 0, 2000, None, None)]
    )
    assert len(widths) == 2 and min(widths) >= 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_a_hot_place_is_split_within_a_stream(spark, configure, tmp_path):
    configure(NO_BROADCAST_CONF)
    places = spark.range(90_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS loc", "id"
    )
    places.selectExpr("loc", "loc AS next_loc", "1 AS cnt").distinct().write.parquet(
        str(tmp_path / "model")
    )
    places.selectExpr(
        "concat_ws('|', xxhash64(id), '2024-03-11 09-17', loc)"
    ).write.text(str(tmp_path / "in"))
    writer = score_visits(
        stream_text_lines(spark, f"{tmp_path}/in"),
        f"{tmp_path}/out",
        f"{tmp_path}/model",
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert "SortMergeJoin(skew=true)" in query._jsq.explainInternal(False)


def test_an_iteration_keeps_only_its_last_pass_and_a_scope_nothing(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    with scratch.scratch_scope(spark):
        roots = connected_components(spark.range(8).selectExpr("id", "id + 1 AS next"))
        assert_rows_equal(roots, [(node, 0) for node in range(1, 9)])
        assert len(list(tmp_path.glob("*/*"))) == 1
    assert not list(tmp_path.iterdir())


def test_scratch_tables_go_to_the_shared_folder(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    stored = scratch.materialize(spark.range(3))
    assert stored.count() == 3
    assert all(str(tmp_path) in path for path in stored.inputFiles())


def test_a_cluster_without_a_shared_folder_is_refused(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": "",
        }
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.materialize(spark.range(3))
