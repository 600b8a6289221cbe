"""Serialize tables of non-negative integers to compressed bytes, so that a stored block takes a few bytes per token."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_HEADER = "<BBI"


def pack(columns: Sequence[np.ndarray]) -> bytes:
    table = np.asarray(columns)
    byte_width = np.min_scalar_type(table.max(initial=0)).itemsize
    # Byte shuffle: grouping bytes by significance compresses better than keeping each value's bytes together.
    byte_planes = (
        np.ascontiguousarray(table, f"<u{byte_width}")
        .view(np.uint8)
        .reshape(-1, byte_width)
        .T
    )
    return struct.pack(_HEADER, byte_width, *table.shape) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    byte_width, num_columns, num_rows = struct.unpack_from(_HEADER, packed)
    byte_planes = np.frombuffer(
        pa.decompress(
            packed[struct.calcsize(_HEADER) :],
            byte_width * num_columns * num_rows,
            "zstd",
        ),
        np.uint8,
    )
    values = np.stack(np.split(byte_planes, byte_width), axis=1).view(f"<u{byte_width}")
    return values.reshape(num_columns, num_rows).astype(np.int64)
