"""Tests that the bucketed and sharded operators match a sequential scan of each key's sorted rows."""

from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows_equal, parse_ts, create_df, collect_sorted_rows
from trailgauge.operators.relational import (
    COPIES_PER_CHUNK,
    repeat_rows_with_index,
    rank_all,
)
from trailgauge.operators.sequences import as_spans, collapse_runs, with_following

SCHEMA = "key string, ts timestamp_ntz, value string"
HOUR_SECONDS = 3600

# Timestamps span the Unix epoch, where bucket indices change sign.
TIMESTAMPS = st.integers(0, 50).map(
    lambda step: parse_ts("1969-12-29") + timedelta(hours=3 * step)
)
TIMELINES = st.dictionaries(
    st.tuples(st.sampled_from("kl"), TIMESTAMPS), st.sampled_from("aab"), min_size=20
).map(lambda values: sorted((*key_ts, value) for key_ts, value in values.items()))


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("reach", [None, 9 * HOUR_SECONDS])
@given(rows=TIMELINES, bucket_hours=st.sampled_from([3, 7, 24]))
def test_next_rows_are_found_across_buckets(spark, reach, rows, bucket_hours):
    def limit_lookahead(ts, next_ts):
        return (
            next_ts
            if next_ts and (reach is None or (next_ts - ts).total_seconds() <= reach)
            else None
        )

    expected = []
    for group in group_by_key(rows):
        timestamps = [ts for _, ts, _ in group] + [None, None]
        expected += [
            (key, ts, timestamps[i + 1], timestamps[i + 2])
            for i, (key, ts, _) in enumerate(group)
        ]
    options = {"reach": reach, "bucket_seconds": bucket_hours * HOUR_SECONDS}
    lead_df = with_following(
        create_df(spark, rows, SCHEMA),
        ["key"],
        ["ts"],
        ["ts"],
        ["next", "then"],
        **options,
    )
    actual = collect_sorted_rows(
        lead_df.selectExpr("key", "ts", "next.ts AS next", "then.ts AS then")
    )
    actual, expected = (
        [
            (key, ts, limit_lookahead(ts, first), limit_lookahead(ts, second))
            for key, ts, first, second in records
        ]
        for records in (actual, expected)
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    ("crowd_rows", "reach"), [(1, None), (2, None), (40, None), (40, 72 * HOUR_SECONDS)]
)
def test_next_rows_are_found_across_shards_of_skewed_timestamp(
    spark, crowd_rows, reach
):
    skewed_rows = [
        ("k", parse_ts("2024-03-09 12:00"), f"{prefix}{i}")
        for prefix in ("", "ｚ", "𠀋")
        for i in range(300)
    ]
    rows = sorted(
        [
            *skewed_rows,
            ("k", parse_ts("2024-03-09 13:00"), ""),
            ("k", parse_ts("2024-03-11"), ""),
            ("l", parse_ts("2024-03-09"), ""),
        ]
    )
    expected = []
    for group in group_by_key(rows):
        values = [value for *_, value in group] + [None, None]
        expected += [
            (*row, values[i + 1], values[i + 2]) for i, row in enumerate(group)
        ]
    options = {"names": ["next", "then"], "crowd_rows": crowd_rows, "reach": reach}
    lead_df = with_following(
        create_df(spark, rows, SCHEMA), ["key"], ["ts", "value"], ["value"], **options
    )
    assert_rows_equal(
        lead_df.selectExpr(
            "key", "ts", "value", "next.value AS next", "then.value AS then"
        ),
        expected,
    )


@given(rows=TIMELINES, max_gap=st.sampled_from([None, 6 * HOUR_SECONDS]))
def test_runs_are_merged_across_days(spark, rows, max_gap):
    expected = []
    for group in group_by_key(rows):
        runs = []
        for key, ts, value in group:
            if (
                runs
                and runs[-1][3] == value
                and (max_gap is None or (ts - runs[-1][2]).total_seconds() <= max_gap)
            ):
                runs[-1] = (key, runs[-1][1], ts, value, runs[-1][4] + 1)
            else:
                runs.append((key, ts, ts, value, 1))
        expected += [
            (*run, next_start)
            for run, next_start in zip(runs, [run[1] for run in runs[1:]] + [None])
        ]
    spans = as_spans(create_df(spark, [(*row, 1) for row in rows], f"{SCHEMA}, n int"))
    runs = collapse_runs(spans, ["key"], "value", max_gap=max_gap, sums=["n"])
    assert_rows_equal(
        runs.select("key", "start_ts", "end_ts", "value", "n", "next_start_ts"),
        expected,
    )


KEY_NAME_PAIRS = st.tuples(st.sampled_from(["k", None]), st.text("aBｚ𠀋", max_size=3))


@given(st.dictionaries(KEY_NAME_PAIRS, st.integers(1, 3), min_size=15))
def test_ranks_are_consecutive_across_shards(spark, counts):
    rows = sorted(
        ((key, name, n) for (key, name), n in counts.items()),
        key=lambda row: (str(row[0]), -row[2], row[1]),
    )
    expected = [
        (*row, rank)
        for group in group_by_key(rows)
        for rank, row in enumerate(group, start=1)
    ]
    assert_rows_equal(
        rank_all(
            create_df(spark, rows, "key string, name string, n int"),
            ["key"],
            "n",
            "name",
        ),
        expected,
    )


def test_repeated_row_indices_are_consecutive_across_chunks(spark):
    counts = [("one", 1), ("full", COPIES_PER_CHUNK), (None, 2 * COPIES_PER_CHUNK + 1)]
    indexed_df = repeat_rows_with_index(
        create_df(spark, counts, "key string, copies bigint"), "copies", "number"
    )
    assert_rows_equal(
        indexed_df, [(key, i + 1) for key, copies in counts for i in range(copies)]
    )
