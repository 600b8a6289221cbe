"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    brute_force_components,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from trailgauge.llm.line_dedup import (
    LineMatcher,
    dedupe_lines,
    drop_duplicate_lines,
    jaccard_matrix,
    find_duplicate_lines,
)


@cache
def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def apply_random_edits(rng, line, num_edits):
    tokens = line.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def test_jaccard_matrix_is_exact(rng):
    long_line = random_text(rng, 3000)
    lines = [
        "a",
        "b",
        "𠀋é" * 3,
        "𠀋é" * 9,
        "𠀋é" * 20,
        long_line,
        apply_random_edits(rng, long_line, 200),
        apply_random_edits(rng, long_line, 900),
    ]
    matrix = jaccard_matrix(lines, 8)
    for (i, a), (j, b) in combinations(enumerate(lines), 2):
        assert matrix[i, j] == jaccard(a, b)


def test_lsh_bands_have_high_recall_at_threshold_and_no_unrelated_matches(rng):
    pairs = [
        (line, apply_random_edits(rng, line, 3))
        for line in (random_text(rng, 60) for _ in range(1500))
    ]
    borderline_pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.83]
    left_keys, right_keys = (
        LineMatcher().band_keys(lines) for lines in zip(*borderline_pairs)
    )
    assert len(borderline_pairs) > 300
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.99
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_batches_small_tiles_without_cross_tile_matches(rng):
    footer = random_text(rng, 50)
    bounds = np.cumsum([0, *[2] * 20, 30, 1, *[3] * 10])
    lines = [
        apply_random_edits(rng, footer, rng.choice([1, 1, 8]))
        for _ in range(bounds[-1])
    ]
    match_batches = list(
        LineMatcher().compare(pa.record_batch({"line": lines}), bounds)
    )
    pairs = [
        pair
        for start, end in zip(bounds, bounds[1:])
        for pair in combinations(range(start, end), 2)
    ]
    assert list(zip(*np.hstack(match_batches))) == [
        (a, b) for a, b in pairs if jaccard(lines[a], lines[b]) >= 0.8
    ]
    assert len(match_batches) < 10


def test_scans_corpus_once_for_first_occurrences_and_once_for_duplicates(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = create_documents_df(
        spark, [(1, "menu\nbody"), (2, "news\n\nmenu\nnews"), (3, "body")]
    )
    duplicates = find_duplicate_lines(
        docs_df.mapInArrow(count_rows, docs_df.schema)
    ).collect()
    assert {row.sort_id: sorted(row.positions) for row in duplicates} == {
        2: [2, 3],
        3: [0],
    }
    assert rows_read.value == 2 * 3

    rows_read.value = 0
    expected = [(1, "menu\nbody", 0), (2, "news\n", 2), (3, "", 1)]
    assert_rows_equal(
        dedupe_lines(docs_df.mapInArrow(count_rows, docs_df.schema)), expected
    )
    assert rows_read.value == 2 * 3


def test_keeps_one_line_per_connected_component(spark, rng, tiny_batches):
    chain = [random_text(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    footer = random_text(rng, 50)
    lines = [
        *chain,
        *[
            apply_random_edits(rng, footer, rng.choice([0, 1, 1, 4, 8]))
            for _ in range(90)
        ],
        *["Home", "home"] * 3,
    ]
    lines += [random_text(rng, 20) for _ in range(60)]
    rng.shuffle(lines)
    assert jaccard(chain[0], chain[-1]) < 0.5

    components = brute_force_components(lines, lambda a, b: jaccard(a, b) >= 0.8)
    seen = set()
    expected = []
    lines_by_doc = {
        start: lines[start : start + 4] for start in range(0, len(lines), 4)
    }
    for doc_id, doc_lines in lines_by_doc.items():
        deduped_lines = [
            line
            for line in doc_lines
            if components[line] not in seen and not seen.add(components[line])
        ]
        expected.append(
            (doc_id, "\n".join(deduped_lines), len(doc_lines) - len(deduped_lines))
        )
    docs_df = create_documents_df(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()],
    )
    assert_rows_equal(
        dedupe_lines(docs_df.repartition(3), LineMatcher(block_bytes=5000)), expected
    )


def test_handles_edge_case_rows(spark, rng):
    long_line = random_text(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "menu\n\n \nmenu\r\nbody\n"),
        (4, " menu\t"),
        (None, "body\nlast"),
        (5, long_line),
    ]
    rows += [
        (6, f"{apply_random_edits(rng, long_line, 500)}\nend"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id\nmenu"),
    ]
    rows += [(8, "again\n" * 50_000)]
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "menu\n\n \nbody\n", 1),
        (4, "", 1),
        (None, "last", 1),
        (5, long_line, 0),
    ]
    expected += [
        (6, "end", 1),
        (7, "twice", 0),
        (7, "same id", 1),
        (8, "again\n", 49_999),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert_rows_equal(
        dedupe_lines(docs_df),
        [
            (doc_id, text, *CONFLICTING_COLUMNS, num_removed)
            for doc_id, text, num_removed in expected
        ],
    )
    assert_rows_equal(
        drop_duplicate_lines(docs_df),
        [(*row[:2], *CONFLICTING_COLUMNS) for row in expected if row[0] != 4],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedupe_lines(create_documents_df(spark, [])), [])


@pytest.mark.parametrize(
    "options", [{"similarity": 0}, {"similarity": 1.1}, {"recall": 1}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        LineMatcher(**options)
