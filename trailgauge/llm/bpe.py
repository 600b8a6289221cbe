"""Byte-level byte-pair encoding (BPE) from a given rank table, vectorized across pre-tokenized pieces of text.

Pieces of similar length form the rows of a padded matrix. Each iteration merges the leftmost lowest-ranked pair in
every row, looks up the two new pairs in a hash table, and compacts the row. Finished rows are removed from the matrix.

The cost per row is quadratic in its length, so long pieces are split into overlapping windows. A token sequence is a
valid BPE encoding if and only if every adjacent pair is, so two windows can be spliced at any token they agree on.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from trailgauge.llm.support.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    positions_in_sequences,
    start_offsets,
)
from trailgauge.llm.support.documents import doc_id, utf8_text
from trailgauge.llm.support.tasks import Batches, Columns, map_slices, map_tasks
from trailgauge.llm.support.text import text_bytes

# Standard pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel used for matrix padding and as the rank of a pair that cannot be merged.
NO_TOKEN = 2**31 - 1

_ENCODE_BATCH_BYTES = 2**22


class MergeTable:
    """A linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    _FREE = -1

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._bits = (4 * len(merged) + 1).bit_length()
        self._keys = np.full(2**self._bits, self._FREE, np.int64)
        self._merged = np.full(2**self._bits, NO_TOKEN, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._home(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[
                (probed_keys != keys[pending]) & (probed_keys != self._FREE)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 31 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)


class BytePairTokenizer:
    """A BPE tokenizer defined by ``ranks``, which must include all 256 single bytes. A token's id is its rank.

    There are no special tokens. Pieces longer than ``window_bytes`` are merged in windows, with identical results.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        window_bytes: int = 256,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_bytes = pc.binary_length(self._tokens).to_pylist()
        self._pattern = regex.compile(pattern)
        self._window_bytes = window_bytes
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self._pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_rank_file(
        cls, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a local file with one base64 token and its rank per line. Executors do not need the file."""
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. Pieces are deduplicated so that each is merged only once."""
        piece_to_index = defaultdict(count().__next__)
        pretokenized = (
            self._pattern.findall(text.decode(errors="surrogateescape"))
            for text in texts
        )
        indices = [
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32, len(pieces))
            for pieces in pretokenized
        ]
        pieces = pa.array(
            [piece.encode(errors="surrogateescape") for piece in piece_to_index],
            pa.binary(),
        )
        encoded = self._encode_pieces(pieces).take(
            np.concatenate([np.zeros(0, np.int32), *indices])
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.cumsum([0, *map(len, indices)])), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        tokens = to_list_array(
            self._tokens.take(valid_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # Skip merging for pieces that are already in the vocabulary.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        is_token = vocab_ids != NO_TOKEN
        is_short = pc.binary_length(pieces).to_numpy() <= self._window_bytes
        token_rows, short_rows, long_rows = map(
            np.flatnonzero, (is_token, ~is_token & is_short, ~is_token & ~is_short)
        )
        encoded = [
            to_list_array(vocab_ids[token_rows], np.ones_like(token_rows)),
            self._merge_pieces(pieces.take(short_rows)),
            self._merge_in_windows(pieces.take(long_rows).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([token_rows, short_rows, long_rows]))
        )

    def _merge_in_windows(self, pieces: Sequence[bytes]) -> pa.ListArray:
        windows = list(
            {
                piece[start:end]
                for piece in pieces
                for start, end in self._windows(piece)
            }
        )
        cache = dict(zip(windows, self._merge_pieces(pa.array(windows, pa.binary()))))

        def encode_window(window: bytes) -> list[int]:
            if window not in cache:
                cache[window] = self._merge_pieces(pa.array([window]))[0]
            return cache[window].values.to_numpy().tolist()

        return pa.array(
            [self._splice(piece, encode_window) for piece in pieces],
            pa.list_(pa.int32()),
        )

    def _windows(self, piece: bytes) -> Iterator[tuple[int, int]]:
        size = self._window_bytes
        overlap = self._window_bytes // 4
        return (
            (start, start + size)
            for start in range(0, len(piece) - overlap, size - overlap)
        )

    def _splice(
        self, piece: bytes, encode_window: Callable[[bytes], list[int]]
    ) -> np.ndarray:
        """Encode ``piece`` window by window, splicing each window onto the encoded prefix at a shared token.

        If no token is shared, e.g. in a run of one repeated character, move the window start back exponentially.
        """
        offsets, ids = array("q"), array("i")
        for start, end in self._windows(piece):
            for attempt in count():
                new_ids = encode_window(piece[start:end])
                new_offsets = list(
                    accumulate(
                        map(self._token_bytes.__getitem__, new_ids[:-1]), initial=start
                    )
                )
                overlap_start = bisect_left(offsets, start)
                shared_tokens = set(
                    zip(offsets[overlap_start:], ids[overlap_start:])
                ).intersection(zip(new_offsets, new_ids))
                if shared_tokens or start == 0:
                    break
                start = offsets[max(overlap_start - 2**attempt, 0)]
            splice_offset, _ = min(shared_tokens, default=(0, None))
            num_kept = bisect_left(offsets, splice_offset)
            num_skipped = bisect_left(new_offsets, splice_offset)
            offsets[num_kept:], ids[num_kept:] = array(
                "q", new_offsets[num_skipped:]
            ), array("i", new_ids[num_skipped:])
        return np.asarray(ids)

    def _merge_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, lengths = text_bytes(pieces)
        starts = start_offsets(lengths)
        # Each piece's merged token ids overwrite its leading byte ids in place.
        ids = self._byte_ids[data]
        counts = np.minimum(lengths, 1)
        multibyte_rows = np.flatnonzero(lengths > 1)
        length_buckets = np.ceil(2 * np.log2(lengths[multibyte_rows]))
        for bucket in np.unique(length_buckets):
            bucket_rows = multibyte_rows[length_buckets == bucket]
            columns = np.arange(lengths[bucket_rows].max())
            id_matrix = ids.take(starts[bucket_rows, None] + columns, mode="clip")
            for rows, merged in self._merge(
                np.where(columns < lengths[bucket_rows, None], id_matrix, NO_TOKEN)
            ):
                done_rows = bucket_rows[rows]
                is_token = merged != NO_TOKEN
                counts[done_rows] = is_token.sum(axis=1)
                ids[
                    np.repeat(starts[done_rows], counts[done_rows])
                    + positions_in_sequences(counts[done_rows])
                ] = merged[is_token]
        return to_list_array(
            ids[np.repeat(starts, counts) + positions_in_sequences(counts)], counts
        )

    def _merge(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges, yielding the indices and padded tokens of rows once they have no mergeable pairs left."""
        tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
        ranks = self._pairs.merged(tokens[:, :-1], tokens[:, 1:])
        input_rows = np.arange(len(tokens))
        while len(input_rows):
            rows = np.arange(len(input_rows))
            merge_cols = ranks.argmin(axis=1)
            merged = ranks[rows, merge_cols]
            if (is_done := merged == NO_TOKEN).any():
                yield input_rows[is_done], tokens[is_done]
                input_rows = input_rows[~is_done]
                tokens = tokens[~is_done]
                ranks = ranks[~is_done]
                continue
            tokens = _delete_per_row(tokens, merge_cols)
            ranks = _delete_per_row(ranks, merge_cols)
            tokens[rows, merge_cols] = merged
            pair_cols = np.stack([merge_cols - 1, merge_cols])
            ranks[rows, pair_cols] = self._pairs.merged(
                tokens[rows, pair_cols], tokens[rows, pair_cols + 1]
            )


def encode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``token_ids``, ``n_tokens`` and two audit checksums.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` hashes the decoded bytes.
    Returns one row per input row regardless of its id, and ignores other columns. Null and empty texts produce no
    tokens. Does not trigger a shuffle.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer.encode(batch["text"].to_pylist())
        packed_ids = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        return (
            batch["doc_id"],
            ids,
            ids.value_lengths(),
            _sha256_digests(packed_ids),
            _sha256_digests(tokenizer.decode(ids).to_pylist()),
        )

    schema = "doc_id long, token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(
        docs.select(doc_id(), utf8_text()),
        encode_batch,
        schema,
        max_bytes=_ENCODE_BATCH_BYTES,
    )


def decode_documents(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` (null for a null list or a null or unknown id)."""

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], tokenizer.decode(batch["token_ids"])

    return map_tasks(
        encoded_df.select(doc_id(), "token_ids"),
        decode_batches,
        "doc_id long, decoded binary",
    )


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the element at ``columns[i]`` removed from each row ``i``."""
    keep_mask = np.ones(matrix.shape, bool)
    keep_mask[np.arange(len(matrix)), columns] = False
    return matrix[keep_mask].reshape(len(matrix), -1)


def _sha256_digests(values: Sequence) -> list[str]:
    return [hashlib.sha256(value).hexdigest() for value in values]
