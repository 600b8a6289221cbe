"""Vectorized extraction of bytes, words and character shingles from texts, as ragged arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailgauge.llm.support.arrays import GOLDEN_GAMMA, mix64


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text lengths of a string or binary array, which must have no nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def split_words(data: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words and the word count of each text."""
    offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)))
    split = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(lengths), offsets, pa.py_buffer(data))
    )
    words = split.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), np.diff(
        np.append(0, np.cumsum(is_nonempty))[split.offsets.to_numpy()]
    )


def character_shingles(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of ``width`` characters, and the shingle count of each text.

    A text shorter than ``width`` produces a single shingle.
    """
    padded = [text.ljust(width, "\n") for text in texts]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer(
        ("".join(padded) + "\n" * width).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    # The hash is polynomial, so the hashes of two adjacent spans combine into the hash of a span twice as long.
    hashes, span = code_points, 1
    for bit in f"{width:b}"[1:]:
        hashes = _combine_hashes(hashes[:-span], hashes[span:], span)
        span = 2 * span
        if bit == "1":
            hashes = _combine_hashes(hashes[:-1], code_points[span:], 1)
            span = span + 1
    hashes = hashes[:-1]
    is_within_text = np.ones(len(hashes), bool)
    is_within_text[np.cumsum(lengths)[:, None] - np.arange(1, width)] = False
    return mix64(hashes[is_within_text]), lengths - (width - 1)


def _combine_hashes(
    prefix_hashes: np.ndarray, suffix_hashes: np.ndarray, suffix_length: int
) -> np.ndarray:
    hashes = prefix_hashes * np.uint64(pow(int(GOLDEN_GAMMA), suffix_length, 2**64))
    hashes += suffix_hashes
    return hashes
