"""Write pages as WARC transactions, deduplicating identical payloads."""

from __future__ import annotations

import datetime
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support import task_files
from trailgauge.llm.support.documents import MAX_DOC_ID
from trailgauge.llm.support.steps import materialize_step
from trailgauge.llm.support.tasks import Batches, Columns, map_tasks, slice_batches
from trailgauge.operators.relational import lookup
from trailgauge.storage import files

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Reserved URI characters, plus the percent sign to avoid double-encoding existing escapes.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
_GZIP_LEVEL = 3
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 2**28,
    captured_at: datetime.datetime | None = None,
) -> None:
    """Atomically write ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder.

    Each page produces a response, a request and a metadata record containing its id. Among pages with identical
    payloads of at least ``min_revisit_bytes``, only the one with the smallest id gets a response; the others get a
    revisit record that refers to it. Each record is a separate gzip member, and each task writes its own files.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null id sorts last and is
    left blank. Record ids depend only on a page's values, so duplicate rows produce duplicate records. Other columns
    are ignored.
    """
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _with_originals(pages, min_revisit_bytes)
    with files.publishing(pages.sparkSession, folder) as staging_folder:

        def write_partition(batches: Batches) -> Iterator[Columns]:
            rows = (
                page
                for batch in slice_batches(batches, "payload", 2**20)
                for page in batch.to_pylist()
            )
            encoded_captures = (
                b"".join(_build_capture_records(page, date)) for page in rows
            )
            for file_index, first_capture in enumerate(encoded_captures):
                filename = (
                    f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
                )
                with task_files.creating(f"{staging_folder}/{filename}") as file:
                    bytes_written = file.write(first_capture)
                    while bytes_written < max_file_bytes and (
                        next_capture := next(encoded_captures, None)
                    ):
                        bytes_written += file.write(next_capture)
                yield [[filename]]

        files.make_folder(pages.sparkSession, staging_folder)
        # Sort for a deterministic order, so a retried task writes identical files.
        materialize_step(
            map_tasks(
                captures.sortWithinPartitions("capture"), write_partition, "name string"
            )
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    captures = hashed.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    first = F.min(
        F.struct(
            F.coalesce("page_id", F.lit(MAX_DOC_ID)).alias("rank"), "capture", "url"
        )
    ).alias("original")
    large = captures.filter(F.length("payload") >= min_revisit_bytes)
    originals = materialize_step(
        large.groupBy("digest")
        .agg(first, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = F.col("original.capture") != F.col("capture")
    return lookup(captures, originals, ["digest"], "left").withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )


def _build_capture_records(page: Mapping, date: str) -> list[bytes]:
    url = quote(page["url"], _URI_PUNCTUATION)
    original = page["original"]
    response_type = "revisit" if original else "response"
    host, _, target = url.partition("#")[0].partition("://")[2].partition("/")

    def encode_record(
        record_type: str,
        content_type: str,
        block: bytes,
        extra_fields: Mapping[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page["capture"], record_type),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            **extra_fields,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
        return (
            compressor.compress(
                f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
            )
            + compressor.flush()
        )

    size = len(page["payload"])
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    payload_fields = {"WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if original:
        payload_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["capture"], "response"),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    else:
        response += page["payload"]
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = f"{PAGE_ID_FIELD}: {'' if page['page_id'] is None else page['page_id']}\r\n".encode()
    concurrent_to = {"WARC-Concurrent-To": _record_id(page["capture"], response_type)}
    return [
        encode_record(
            response_type,
            "application/http; msgtype=response",
            response,
            payload_fields,
        ),
        encode_record(
            "request", "application/http; msgtype=request", request, concurrent_to
        ),
        encode_record("metadata", "application/warc-fields", metadata, concurrent_to),
    ]


def _record_id(capture_key: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.UUID(capture_key), record_type).urn}>"
