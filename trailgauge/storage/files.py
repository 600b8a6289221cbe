"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme."""
    fs, target = _resolve(spark, path)
    return fs.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve(spark, path)
    return fs.exists(target)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, target = _resolve(spark, path)
    return fs.getFileStatus(target).getLen()


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob, in sorted order."""
    fs, target = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(target) or []]


def find_last_entry_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sorted order, or ``None`` if nothing matches."""
    fs, target = _resolve(spark, pattern)
    matches = fs.globStatus(target)
    return matches[-1].getPath().getName() if matches else None


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names of glob matches in descending order, fetching each name lazily."""
    fs, target = _resolve(spark, pattern)
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(target) or [])
    )


def list_folders_containing(spark: SparkSession, parent: str, name: str) -> list[str]:
    """Return the names of the non-hidden subfolders of ``parent`` that contain an entry called ``name``."""
    return [
        path.split("/")[-2] for path in glob_paths(spark, f"{parent}/[^._]*/{name}")
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, target = _resolve(spark, folder)
    fs.mkdirs(target)


class ManagedTempFolder:
    """A temporary folder under ``parent``, created and owned by this run and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs, self._created = _resolve(spark, self.path)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def remove(self) -> None:
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield the path of a :class:`ManagedTempFolder` that is deleted when the context exits."""
    folder = ManagedTempFolder(spark, parent, prefix)
    try:
        yield folder.path
    finally:
        folder.remove()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` on success.

    ``path`` never contains partial output, so an interrupted run can be retried safely.
    """
    require_absent(spark, path)
    fs, target = _resolve(spark, path)
    with temporary_folder(
        spark, fs.makeQualified(target).getParent().toString(), ".unfinished"
    ) as folder:
        yield f"{folder}/draft"
        move(spark, f"{folder}/draft", path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON file to ``path``, which must not exist."""
    with publishing(spark, path) as staging_path:
        fs, target = _resolve(spark, staging_path)
        stream = fs.create(target, False)
        try:
            stream.write(bytearray(json.dumps(value, indent=1).encode()))
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, target = _resolve(spark, path)
    stream = fs.open(target)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
