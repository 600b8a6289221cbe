"""Near-duplicate detection using SimHash (Charikar 2002) and an anchor-points similarity join (Afrati et al. 2014).

Anchors are the codewords of a covering code: every bit string is within the covering radius of one. Each string is
replicated to all anchors within that radius plus the distance threshold, so two strings within the threshold share the
anchor nearest to either. A single code over all 64 bits would need hundreds of replicas or have few anchors. Instead,
the perfect 31-bit Hamming code (radius 1) covers two disjoint parts of the fingerprint, each with half the threshold:
fingerprints within Hamming distance 3 differ by at most one bit in one of the parts. This needs at most 32 replicas,
across 2**27 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support import buckets
from trailgauge.llm.support.arrays import (
    sequence_indices,
    positions_in_sequences,
    start_offsets,
)
from trailgauge.llm.support.documents import (
    DOCUMENT_KEY,
    doc_id,
    document_key,
    wrap_with_document_key,
    utf8_text,
)
from trailgauge.llm.support.steps import materialize_step
from trailgauge.llm.support.tasks import Columns, map_slices
from trailgauge.operators.relational import lookup

HASH_SEED = 42
CODE_BITS = 31
COVERING_RADIUS = 1
PARTS = 2
FINGERPRINTS_PER_BLOCK = 1024

_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned 64-bit SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Add ``group``, the connected component of each 64-bit ``fingerprint``, linking those within ``max_distance``.

    Fingerprints are deduplicated before matching, and large anchor buckets are compared in blocks of ``block_size``.
    There are no false negatives.
    """
    flip_masks, masks_per_syndrome = _flip_masks_by_syndrome(
        COVERING_RADIUS + max_distance // PARTS
    )

    def assign_anchors(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = np.repeat(batch["fingerprint"].to_numpy(), PARTS)
        parts = np.tile(np.arange(PARTS), batch.num_rows)
        bit_strings = (nodes >> (parts * CODE_BITS)) & (2**CODE_BITS - 1)
        syndromes = _syndromes(bit_strings)
        anchor_counts = masks_per_syndrome[syndromes]
        string_idx = sequence_indices(anchor_counts)
        anchors = (
            bit_strings[string_idx]
            ^ flip_masks[
                start_offsets(masks_per_syndrome)[syndromes[string_idx]]
                + positions_in_sequences(anchor_counts)
            ]
        )
        return (
            anchors * PARTS + parts[string_idx],
            nodes[string_idx],
            np.ones(len(string_idx), np.int32),
        )

    def find_matching_pairs(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        values = batch["node"].to_numpy().view(np.uint64)
        tile_ends = np.repeat(bounds[1:], np.diff(bounds))
        row_idx, offset = np.arange(len(values)), 1
        while len(row_idx := row_idx[row_idx + offset < tile_ends[row_idx]]):
            match_idx = row_idx[
                np.bitwise_count(values[row_idx] ^ values[row_idx + offset])
                <= max_distance
            ]
            yield match_idx, match_idx + offset
            offset += 1

    members_df = buckets.find_shared_buckets(
        materialize_step(fingerprints.select("fingerprint").distinct()), assign_anchors
    )
    components_df = buckets.link_buckets(members_df, find_matching_pairs, block_size)
    joined_df = lookup(
        fingerprints,
        components_df.toDF("fingerprint", "group"),
        ["fingerprint"],
        "left",
    )
    return joined_df.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id``, the minimum id in the connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. There is one output row per input
    row, including duplicates, and other columns are ignored. Null, empty and blank texts have fingerprint 0 and are
    matched like any other. The minimum skips null ids, so ``component_id`` is null only if every id in the group is.
    """
    grouped_df = _fingerprint_and_group(docs, shingle_words, max_distance)
    component_ids_df = grouped_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(grouped_df, component_ids_df, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, the one with the minimum id, with all columns."""
    groups = _fingerprint_and_group(docs, shingle_words, max_distance).groupBy("group")
    canonical_keys_df = groups.agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    ).select("first.*")
    return (
        wrap_with_document_key(docs)
        .join(canonical_keys_df, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        values = np.array(
            [
                compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ],
            np.uint64,
        )
        return *batch.columns[:3], values.view(np.int64)

    texts_df = docs.select(doc_id(), *document_key(), utf8_text())
    fingerprints = materialize_step(
        map_slices(
            texts_df,
            fingerprint_batch,
            "doc_id long, sort_id long, text_hash long, fingerprint long",
        )
    )
    return materialize_step(group_fingerprints(fingerprints, max_distance))


def _syndromes(bit_strings: np.ndarray) -> np.ndarray:
    """Return each string's syndrome, the XOR of the 1-based positions of its set bits. Hamming codewords give 0."""
    syndromes = np.zeros_like(bit_strings)
    for bit in range(CODE_BITS):
        syndromes ^= ((bit_strings >> bit) & 1) * (bit + 1)
    return syndromes


def _flip_masks_by_syndrome(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with at most ``radius`` set bits, sorted by syndrome, and the mask count per syndrome.

    XORing a bit string with the masks that share its syndrome gives its anchors.
    """
    bit_combinations = [
        bits
        for num_bits in range(radius + 1)
        for bits in combinations(range(CODE_BITS), num_bits)
    ]
    flip_masks = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    syndromes = _syndromes(flip_masks)
    return flip_masks[np.argsort(syndromes)], np.bincount(syndromes)
