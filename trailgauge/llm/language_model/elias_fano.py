"""Compressed integer sequences that support vectorized lookups directly on the encoded data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_WORD_BYTES = 8


@dataclass(frozen=True)
class PackedIntegers:
    """Bit-packed integers, stored as offsets from ``least`` in ``width`` bits each (at most 57)."""

    least: int
    width: int
    bits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PackedIntegers:
        base_value = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base_value).bit_length()
        value_bytes = (
            (values - base_value).astype("<u8").view(np.uint8).reshape(-1, _WORD_BYTES)
        )
        bit_fields = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
        return cls(
            base_value,
            width,
            np.pad(np.packbits(bit_fields, bitorder="little"), (0, _WORD_BYTES)),
        )

    @classmethod
    def from_sections(cls, sections: Iterator[np.ndarray]) -> PackedIntegers:
        return cls(*next(sections).view("<i8").tolist(), next(sections))

    def sections(self) -> list[np.ndarray]:
        return [np.array([self.least, self.width], "<i8").view(np.uint8), self.bits]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            len(self.bits) - _WORD_BYTES + 1, "<i8", self.bits, strides=(1,)
        )
        bit_offsets = positions * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        ) + self.least


@dataclass(frozen=True)
class EliasFano:
    """A non-empty sorted sequence of ``n`` integers in ``[0, u]``, encoded in about ``2 + log2(u / n)`` bits each.

    The lowest ``low_width`` bits of each value are stored verbatim. The high bits are unary-coded: value ``i``
    sets bit ``i + (value >> low_width)`` of ``high``.
    """

    low_width: int
    low: PackedIntegers
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        one_positions = (values >> low_width) + np.arange(len(values))
        high_bits = np.zeros(one_positions[-1] + 2, bool)
        high_bits[one_positions] = True
        return cls(
            low_width,
            PackedIntegers.of(values & (1 << low_width) - 1),
            np.packbits(high_bits),
        )

    @classmethod
    def from_sections(cls, sections: Iterator[np.ndarray]) -> EliasFano:
        return cls(
            int(next(sections)[0]),
            PackedIntegers.from_sections(sections),
            next(sections),
        )

    def sections(self) -> list[np.ndarray]:
        return [np.array([self.low_width], np.uint8), *self.low.sections(), self.high]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self.low_width | self.low[
            positions
        ]

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        bucket_starts = self._bucket_starts
        high_bits = targets >> self.low_width
        low_bits = targets & (1 << self.low_width) - 1
        start = bucket_starts.take(high_bits, mode="clip")
        end = bucket_starts.take(high_bits + 1, mode="clip")
        pending = np.arange(len(targets))
        while len(pending := pending[start[pending] < end[pending]]):
            middle = (start[pending] + end[pending]) // 2
            below_target = self.low[middle] < low_bits[pending]
            start[pending[below_target]] = middle[below_target] + 1
            end[pending[~below_target]] = middle[~below_target]
        return start

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high).view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start index of each high-bits bucket, i.e. the number of values with smaller high bits."""
        zero_positions = np.flatnonzero(np.unpackbits(~self.high).view(bool))
        return np.append(0, zero_positions - np.arange(len(zero_positions)))
