"""Read WARC files into a DataFrame of records."""

from __future__ import annotations

import hashlib
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from trailgauge.llm.support import task_files
from trailgauge.llm.support.tasks import Batches, Columns, map_tasks

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "concurrent_to array<string>, http_head string, payload binary, payload_bytes long, payload_digest string"
)

_SINGLE_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)
_BATCH_BYTES = 2**23
_MAX_LINE_BYTES = 2**24


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read all plain or gzipped WARC files under ``folder`` as rows of ``RECORD_SCHEMA``.

    The payload is the raw body of an HTTP message, or the whole block of any other record. Its size and SHA-256 are
    computed from the bytes read. If ``with_payloads`` is false, only metadata records keep their payload, which keeps
    downstream shuffles small. Files are streamed, so they can be of any size. A corrupt file fails the job rather than
    silently dropping records.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(task_files.open_stream(path), 2**16) as stream:
                for fields, block in parse_records(stream, path):
                    rows.append(_record_to_row(fields, block, with_payloads))
                    buffered_bytes += len(block) + sum(
                        len(values[0]) for values in fields.values()
                    )
                    if buffered_bytes > _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return map_tasks(listing.select("path"), read_partition, RECORD_SCHEMA)


def parse_records(
    stream: BinaryIO, filename: str
) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its block. Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{filename} holds {version[:40]!r} where a record should start"
            )
        fields, values = defaultdict(list), [""]
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t":
                values[-1] = f"{values[-1]} {line.strip()}".strip()
            else:
                field, _, value = line.partition(":")
                values = fields[field.lower()]
                values.append(value.strip())
        length = fields.get("content-length", [""])[0]
        if (
            not length.isdecimal()
            or "warc-record-id" not in fields
            or "warc-type" not in fields
        ):
            raise ValueError(
                f"{filename} holds a record without a length, an id or a type"
            )
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{filename} ends within a record")
        yield dict(fields), block


def _record_to_row(
    fields: dict[str, list[str]], block: bytes, with_payload: bool
) -> tuple:
    http_head, payload = None, block
    if fields.get("content-type", [""])[0].lower().startswith("application/http"):
        separator = re.search(rb"\r?\n\r?\n|\Z", block)
        http_head = block[: separator.start()].decode("latin-1")
        payload = block[separator.end() :]
    return (
        *[fields.get(name, [None])[0] for name in _SINGLE_FIELDS],
        fields.get("warc-concurrent-to", []),
        http_head,
        payload if with_payload or fields["warc-type"] == ["metadata"] else None,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
    )
