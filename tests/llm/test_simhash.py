"""Tests for SimHash fingerprints and near-duplicate groups against brute force."""

import re

import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import queries, simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_implementation(rng):
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "x " * 70_000,
        random_text(rng, 40_000),
    ]:
        assert simhash.compute_fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 8), (5, 1024)])
def test_fingerprint_groups_match_brute_force_components(
    spark, rng, max_distance, block_size
):
    def flip_random_bits(value, num_bits, positions=range(64)):
        return (
            value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
        ) % 2**64 - 2**63

    fingerprints = set()
    for num_bits in [max_distance] * 150 + [max_distance + 1] * 50 + [1, 2] * 10:
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            flip_random_bits(base_fingerprint, 0),
            flip_random_bits(base_fingerprint, num_bits),
        }
    # Add a hot bucket: many fingerprints that share one whole bit segment.
    fingerprints |= {
        flip_random_bits(0, rng.randint(1, 9), range(31, 64)) for _ in range(120)
    }

    groups_df = simhash.group_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        block_size,
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    assert_rows_equal(
        groups_df,
        [(fingerprint, min(group)) for fingerprint, group in expected.items()],
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.load_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = brute_force_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(groups[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, rng, tiny_batches):
    long_text = random_text(rng, 50_000)
    short_text = random_text(rng, 50)
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (9, long_text),
        (8, f"{long_text} end"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
    ]
    rows += [(None, "alone")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df,
        [
            (5, 4),
            (4, 4),
            (6, 4),
            (9, 8),
            (8, 8),
            (None, 8),
            (7, 7),
            (7, 7),
            (None, None),
        ],
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df),
        [(*rows[index], *CONFLICTING_COLUMNS) for index in (1, 4, 6, 8)],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash.near_duplicate_groups(create_documents_df(spark, [])), [])
