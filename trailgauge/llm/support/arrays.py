"""Helpers for ragged arrays, stored as a flat array of concatenated sequences and an array of their lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return positions_in_sequences(np.diff(run_bounds(values)))


def split_by(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Group ``columns`` by non-negative ``keys`` and yield each key with its rows, preserving row order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_bounds(keys[order])):
        yield int(keys[order[start]]), [column[order[start:end]] for column in columns]


def to_list_array(values, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def covering_windows(
    values: np.ndarray,
    lengths: np.ndarray,
    window_size: int,
    stride: int,
    pad_value: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each sequence into overlapping sliding windows that cover it completely.

    The last window is aligned to the end of its sequence. A sequence shorter than ``window_size``, even an empty one,
    gets one padded window. Returns the windows as rows, the count per sequence, and their offsets in their sequences.
    """
    max_offsets = np.maximum(lengths - window_size, 0)
    window_counts = -(-max_offsets // stride) + 1
    sequence_idx = sequence_indices(window_counts)
    offsets = np.minimum(
        positions_in_sequences(window_counts) * stride, max_offsets[sequence_idx]
    )
    padded = np.concatenate([values, np.full(window_size, pad_value, values.dtype)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)[
        start_offsets(lengths)[sequence_idx] + offsets
    ]
    short_idx = np.flatnonzero(lengths[sequence_idx] < window_size)
    windows[short_idx] = np.where(
        np.arange(window_size) < lengths[sequence_idx[short_idx], None],
        windows[short_idx],
        pad_value,
    )
    return windows, window_counts, offsets
