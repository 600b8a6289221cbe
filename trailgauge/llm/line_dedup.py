"""Remove duplicate and near-duplicate lines from a corpus, such as menus, footers and licence notices.

Each distinct line gets a MinHash signature of its character shingles (Broder 1997). Lines that share an LSH band are
candidate pairs, which are verified by exact Jaccard similarity. Within each connected component of matching lines, only
the first occurrence in the corpus is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.columns import with_columns_evaluated_once
from trailgauge.llm.support import buckets
from trailgauge.llm.support.arrays import (
    sequence_indices,
    run_bounds,
    mix64,
    start_offsets,
)
from trailgauge.llm.support.documents import (
    DOCUMENT_KEY,
    document_key,
    wrap_with_document_key,
)
from trailgauge.llm.support.steps import materialize_step, temporary_step
from trailgauge.llm.support.tasks import slice_batches
from trailgauge.llm.support.text import character_shingles

_WHITE_SPACE = " \t\r\v\f"
_SIGNATURE_BATCH_BYTES = 2**16
_SHINGLE_BATCH_SIZE = 4096
# Batch small tiles together: most have two or three lines, too few to justify a separate similarity matrix.
_LINE_BATCH_SIZE = 16
# A minimum weight per line bounds a block's line count as well as its size in bytes.
_MIN_LINE_WEIGHT = 1024


@dataclass(frozen=True)
class LineMatcher:
    """MinHash LSH candidate generation and matching criteria for near-duplicate lines.

    Lines match if the Jaccard similarity of their shingle sets (``shingle_chars`` characters per shingle) is at least
    ``similarity``. The number of bands, each with ``band_rows`` hashes, is chosen to find a pair at that threshold with
    probability ``recall``. The defaults give 16 bands, which miss one pair in 570 at 0.8 and one in 1.6 million at 0.9.
    """

    similarity: float = 0.8
    shingle_chars: int = 8
    recall: float = 0.998
    band_rows: int = 5
    block_bytes: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.similarity**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return one row per line, with a hash of each band of its MinHash signature."""
        shingles, counts = character_shingles(lines, self.shingle_chars)
        shingles = shingles.astype(np.uint32)
        starts = start_offsets(counts)
        # Multiplying by an odd number permutes the 32-bit integers.
        permutations = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.band_rows, self.bands)
            )
            | 1
        )
        permuted = np.empty_like(shingles)
        signatures = np.empty((permutations.size, len(lines)), np.uint32)
        for multiplier, min_hashes in zip(
            permutations.astype(np.uint32).ravel(), signatures
        ):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=min_hashes
            )
        keys = mix64(np.arange(self.bands))[:, None]
        for row in signatures.reshape(*permutations.shape, -1):
            keys = mix64(keys + row)
        return keys.view(np.int64).T

    def assign(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunks = slice_batches([batch], "line", _SIGNATURE_BATCH_BYTES)
        keys = [
            self.band_keys(chunk["line"].to_numpy(zero_copy_only=False))
            for chunk in chunks
        ]
        weights = np.clip(
            pc.binary_length(batch["line"]).to_numpy(),
            _MIN_LINE_WEIGHT,
            self.block_bytes,
        )
        return (
            np.concatenate(keys).ravel(),
            batch["node"].to_numpy().repeat(self.bands),
            weights.repeat(self.bands),
        )

    def compare(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lines = batch["line"]
        tile_ids = sequence_indices(np.diff(bounds))
        for start, end in _iter_tile_batches(bounds, _LINE_BATCH_SIZE):
            similarities = jaccard_matrix(
                lines[start:end].to_numpy(zero_copy_only=False), self.shingle_chars
            )
            left, right = np.add(np.nonzero(similarities >= self.similarity), start)
            is_match = (left < right) & (tile_ids[left] == tile_ids[right])
            yield left[is_match], right[is_match]


def jaccard_matrix(lines: Sequence[str], shingle_chars: int) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of the lines' shingle sets. Diagonal values are not meaningful."""
    shingles, counts = character_shingles(lines, shingle_chars)
    # Replace the low bits of each hash with the line index, so that one sort groups the lines sharing a shingle.
    line_mask = np.uint64(2 ** len(lines).bit_length() - 1)
    postings = np.sort(shingles & ~line_mask | sequence_indices(counts).view(np.uint64))
    postings = postings[np.append(True, postings[1:] != postings[:-1])]
    line_indices = (postings & line_mask).view(np.int64)
    set_sizes = np.bincount(line_indices)
    # Only shingles shared by multiple lines contribute to an intersection.
    same_as_previous = np.concatenate(
        [[False], postings[1:] ^ postings[:-1] <= line_mask, [False]]
    )
    shared_indices = np.flatnonzero(same_as_previous[:-1] | same_as_previous[1:])
    flat_indices = (np.cumsum(~same_as_previous[shared_indices]) - 1) * len(
        lines
    ) + line_indices[shared_indices]
    intersections = np.zeros((len(lines), len(lines)))
    cells_per_batch = _SHINGLE_BATCH_SIZE * len(lines)
    for batch_index, (start, end) in enumerate(
        pairwise(run_bounds(flat_indices // cells_per_batch))
    ):
        local_indices = flat_indices[start:end] - batch_index * cells_per_batch
        incidence = np.zeros(
            (local_indices[-1] // len(lines) + 1, len(lines)), np.float32
        )
        incidence.ravel()[local_indices] = 1
        intersections += incidence.T @ incidence
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def find_duplicate_lines(
    docs: DataFrame, matcher: LineMatcher = LineMatcher()
) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and the zero-based ``positions`` of duplicate lines, excluding first occurrences."""
    return (
        _mark_duplicate_lines(docs, matcher)
        .filter(F.array_size("positions") > 0)
        .select(*DOCUMENT_KEY, "positions")
    )


def dedupe_lines(docs: DataFrame, matcher: LineMatcher = LineMatcher()) -> DataFrame:
    """Remove duplicate lines from ``text`` and report how many were removed in ``lines_removed``.

    Each connected component keeps its earliest line in the document with the lowest id; null ids sort last. Whole lines
    are compared after trimming whitespace. Blank lines are preserved as formatting, and null and empty texts are
    unchanged. A document that loses all of its lines gets an empty text. Rows are deduplicated by id and text. All
    other columns pass through, except that an existing ``lines_removed`` column is overwritten.
    """
    rewritten_df = _rewrite_documents(docs, matcher)
    return rewritten_df.select(
        F.col("row").withField("lines_removed", F.col("removed")).alias("row")
    ).select("row.*")


def drop_duplicate_lines(
    docs: DataFrame, matcher: LineMatcher = LineMatcher()
) -> DataFrame:
    """Like :func:`dedupe_lines`, but keep the input schema and drop documents left blank by deduplication."""
    has_text_left = F.col("row.text").rlike(r"\S")
    return (
        _rewrite_documents(docs, matcher)
        .filter((F.col("removed") == 0) | has_text_left)
        .select("row.*")
    )


def _rewrite_documents(docs: DataFrame, matcher: LineMatcher) -> DataFrame:
    num_removed = F.coalesce(F.array_size("positions"), F.lit(0))
    retained_lines = F.transform(
        _complement_positions(F.col("positions")),
        lambda position: F.get("lines", position),
    )
    text = F.when(num_removed > 0, F.array_join(retained_lines, "\n")).otherwise(
        F.col("row.text")
    )
    return _mark_duplicate_lines(docs, matcher).select(
        F.col("row").withField("text", text).alias("row"), num_removed.alias("removed")
    )


def _mark_duplicate_lines(docs: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Return each keyed ``row`` with its ``lines`` and the ``positions`` of its non-blank duplicate lines."""
    joined_df = (
        wrap_with_document_key(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(_find_first_occurrences(docs, matcher), DOCUMENT_KEY, "left")
    )
    split_df = with_columns_evaluated_once(joined_df, lines=F.split("row.text", "\n"))
    candidate_positions = _complement_positions(F.coalesce("firsts", F.array()))
    return with_columns_evaluated_once(
        split_df,
        positions=F.filter(
            candidate_positions,
            lambda position: _trim_line(F.get("lines", position)) != "",
        ),
    )


def _find_first_occurrences(docs: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and ``firsts``, the positions of lines that come first in their connected component."""
    first_occurrence = F.min("place").alias("place")
    distinct_df = _explode_lines(docs).groupBy("line").agg(first_occurrence)
    with temporary_step(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    ) as lines_df:
        texts_df = lines_df.select("node", "line")
        candidates_df = buckets.find_shared_buckets(texts_df, matcher.assign)
        components_df = buckets.link_buckets(
            candidates_df, matcher.compare, matcher.block_bytes, details=texts_df
        )
        first_occurrences_df = (
            lines_df.join(components_df, "node", "left")
            .groupBy(F.coalesce("root", "node"))
            .agg(first_occurrence)
            .select("place.*")
        )
        # A document's lines are spread across tasks, so partial aggregation before the shuffle would not help.
        by_document = first_occurrences_df.repartition(*DOCUMENT_KEY).groupBy(
            *DOCUMENT_KEY
        )
        return materialize_step(
            by_document.agg(F.collect_list("position").alias("firsts"))
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    # Compute the key first: selecting it alongside posexplode would rehash the whole text for every line.
    texts_df = docs.select(*document_key(), "text")
    exploded_df = texts_df.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "raw")
    )
    lines_df = with_columns_evaluated_once(
        exploded_df, line=F.make_valid_utf8(_trim_line(F.col("raw")))
    ).filter(F.col("line") != "")
    return lines_df.select("line", F.struct(*DOCUMENT_KEY, "position").alias("place"))


def _complement_positions(positions: Column) -> Column:
    return F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), positions)


def _iter_tile_batches(bounds: np.ndarray, max_lines: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for batches of whole tiles with up to ``max_lines`` lines. Larger tiles get their own batch."""
    batch_start = bounds[0]
    for tile_start, tile_end in pairwise(bounds[1:]):
        if tile_end - batch_start > max_lines:
            yield batch_start, tile_start
            batch_start = tile_start
    yield batch_start, bounds[-1]


def _trim_line(line: Column) -> Column:
    # Trimming a set of characters indexes the whole string, so only trim lines with leading or trailing whitespace.
    is_padded = reduce(
        or_, [line.startswith(char) | line.endswith(char) for char in _WHITE_SPACE]
    )
    return F.when(is_padded, F.btrim(line, F.lit(_WHITE_SPACE))).otherwise(line)
