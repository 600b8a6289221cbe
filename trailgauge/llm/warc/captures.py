"""Assemble WARC records into captures: one nested row per page fetch.

The records of a fetch may appear in any order and in different files. They are joined on ``WARC-Concurrent-To``,
which may point in either direction, and never on URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support.steps import materialize_step
from trailgauge.operators.relational import lookup

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into rows of ``capture_id``, ``response`` and ``request`` structs, and a ``metadata`` array.

    Each response, revisit or resource record becomes the ``response`` of one capture and supplies its id. A request or
    metadata record is assigned to the capture whose response it is concurrent to, directly or, failing that, via one
    other record. Ties go to the smallest id, and an unmatched record becomes a capture without a response. Records are
    deduplicated by id, and other record types are dropped. Requests after the first are kept in ``other_requests``.
    """
    relevant = records.filter(
        F.col("record_type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
    )
    materialized = materialize_step(
        relevant.select("record_id", F.struct("*").alias("record"))
    )
    record_type = F.col("record.record_type")
    is_response = record_type.isin(*RESPONSE_TYPES)
    directed_links = materialized.select(
        "record_id", F.explode("record.concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "record_id"))

    def propagate_one_hop(assignments: DataFrame) -> DataFrame:
        return lookup(links, assignments.toDF("other", "capture_id"), ["other"]).select(
            "record_id", "capture_id"
        )

    def to_candidates(assignments: DataFrame, hops: Column) -> DataFrame:
        return assignments.withColumn(
            "claim", F.struct(hops.alias("steps"), "capture_id")
        ).drop("capture_id")

    direct = propagate_one_hop(
        materialized.filter(is_response).select("record_id", "record_id").distinct()
    )
    direct = direct.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    defaults = to_candidates(
        materialized.withColumn("capture_id", F.col("record_id")),
        F.when(is_response, 0).otherwise(3),
    )
    linked = to_candidates(direct, F.lit(1)).union(
        to_candidates(propagate_one_hop(direct), F.lit(2))
    )
    by_record = defaults.unionByName(linked, allowMissingColumns=True).groupBy(
        "record_id"
    )
    best_capture_id = F.min("claim")["capture_id"].alias("capture_id")
    assigned = by_record.agg(
        best_capture_id, F.any_value("record", ignoreNulls=True).alias("record")
    )

    def collect_type(type_name: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(record_type == type_name, F.col("record")))
        )

    grouped = assigned.filter(F.col("record").isNotNull()).groupBy("capture_id")
    response = F.any_value(
        F.when(is_response, F.col("record")), ignoreNulls=True
    ).alias("response")
    captures = grouped.agg(
        response,
        collect_type("request").alias("requests"),
        collect_type("metadata").alias("metadata"),
    )
    other_requests = F.slice("requests", 2, F.array_size("requests")).alias(
        "other_requests"
    )
    return captures.select(
        "capture_id",
        "response",
        F.get("requests", 0).alias("request"),
        "metadata",
        other_requests,
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``, the full capture a revisit refers to, or null if it is missing or there is no reference."""
    materialized = materialize_step(captures.drop("original"))
    keyed = materialized.withColumn(
        "_original_id", F.coalesce("response.refers_to", "capture_id")
    )
    originals = materialized.select(
        F.col("capture_id").alias("_original_id"), F.struct("*").alias("original")
    )
    resolved = lookup(keyed, originals, ["_original_id"], "left").drop("_original_id")
    return resolved.withColumn(
        "original", F.when(F.col("response.refers_to").isNotNull(), F.col("original"))
    )


def metadata_field(metadata_col: str, name: str) -> Column:
    """Extract the first value of field ``name`` from a column of metadata records; null if missing or blank."""
    text = F.array_join(
        F.transform(metadata_col, lambda record: record["payload"].cast("string")), "\n"
    )
    return F.nullif(
        F.regexp_extract(text, rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1), F.lit("")
    )
