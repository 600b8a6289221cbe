"""Direct file I/O from tasks, in a folder shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"\Afile:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", path))


@contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so task retries produce a single output file."""
    filesystem, target = _resolve_path(path)
    temp_path = f"{target.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, detecting compression from its extension."""
    filesystem, source = _resolve_path(path)
    return filesystem.open_input_stream(source)


def memory_map(path: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped on a mounted filesystem and downloaded otherwise."""
    filesystem, source = _resolve_path(path)
    with filesystem.open_input_file(source) as file:
        return file.read_buffer()
