"""Column helpers for document tables, which have an integer ``doc_id``, a ``text`` and any other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["sort_id", "text_hash"]
MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def utf8_text() -> Column:
    return text_or_empty().cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns, which sort null ids last and distinguish texts that share an id."""
    return [
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("sort_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the input in a ``row`` struct to avoid name collisions with working columns."""
    return docs.select(*document_key(), F.struct("*").alias("row"))
