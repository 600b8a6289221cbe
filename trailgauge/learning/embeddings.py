"""Location embeddings, in which locations with similar usage patterns have similar vectors.

Each location is described by its inbound moves, outbound moves and visit times. Implicit-feedback ALS
(Hu, Koren and Volinsky 2008) factorizes that sparse matrix. Unlike Spark's Word2Vec, it does not need a subscriber's
full history in one array, and it does not copy all vectors to every task.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import is_weekend
from trailgauge.functions.vectors import dot
from trailgauge.learning import ROUNDING_DIGITS
from trailgauge.operators.movement.model import count_visits, moves_from_visit_counts
from trailgauge.operators.relational import lookup
from trailgauge.storage.scratch import materialize
from trailgauge.storage.tables import create_empty_df

EMBEDDING_SCHEMA = "loc string, visits bigint, vector array<double>"
LOCATIONS_PER_BLOCK = 5_000
MIN_BLOCKS = 4
ID_SHARDS = 1021


def _assign_location_ids(visit_counts: DataFrame) -> DataFrame:
    """Sum ``visits`` per location and assign the unique integer ``id`` that ALS requires, numbering within shards."""
    shard = F.pmod(F.hash("loc"), ID_SHARDS)
    row_number = F.row_number().over(Window.partitionBy(shard).orderBy("loc"))
    return (
        visit_counts.groupBy("loc")
        .agg(F.sum("copies").alias("visits"))
        .withColumn("id", row_number * ID_SHARDS + shard)
    )


def _count_contexts(visit_counts: DataFrame) -> DataFrame:
    """Count co-occurrences of ``loc`` and ``context``. Contexts are hashed; a rare collision only adds noise."""

    def context_pair(loc_col: str, *context: Column | str) -> Column:
        return F.struct(F.col(loc_col).alias("loc"), F.hash(*context).alias("context"))

    neighbours = F.array(
        context_pair("loc", F.lit("to"), "next_loc"),
        context_pair("next_loc", F.lit("from"), "loc"),
    )
    move_contexts = (
        moves_from_visit_counts(visit_counts)
        .filter(F.col("loc") != F.col("next_loc"))
        .select(F.inline(neighbours))
    )
    time_contexts = visit_counts.select(
        F.inline(F.array(context_pair("loc", F.hour("ts"), is_weekend("ts"))))
    )
    return (
        move_contexts.union(time_contexts)
        .groupBy("loc", "context")
        .agg(F.count("*").alias("times"))
    )


def embed_locations(
    visits: DataFrame, dimensions: int = 16, iterations: int = 6, seed: int = 1
) -> DataFrame:
    """Return every visited ``loc`` with its ``visits`` count and an L2-normalized embedding ``vector``."""
    visit_counts = materialize(count_visits(visits))
    locations = materialize(_assign_location_ids(visit_counts))
    num_locations = locations.count()
    if not num_locations:
        return create_empty_df(visits.sparkSession, EMBEDDING_SCHEMA)
    ratings = lookup(_count_contexts(visit_counts), locations, ["loc"]).select(
        "id", "context", F.log1p("times").alias("rating")
    )
    als = ALS(
        userCol="id",
        itemCol="context",
        implicitPrefs=True,
        alpha=5.0,
        rank=dimensions,
        maxIter=iterations,
    )
    num_blocks = max(MIN_BLOCKS, num_locations // LOCATIONS_PER_BLOCK)
    factors = (
        als.setSeed(seed).setNumBlocks(num_blocks).fit(materialize(ratings)).userFactors
    )

    raw_vectors = factors.select(
        "id", F.col("features").cast("array<double>").alias("raw")
    )
    with_norm = raw_vectors.withColumn("length", F.sqrt(dot("raw", "raw")))
    unit_vector = F.transform(
        "raw",
        lambda x: F.round(
            F.coalesce(F.try_divide(x, "length"), F.lit(0.0)), ROUNDING_DIGITS
        ),
    )
    return locations.join(with_norm, "id").select(
        "loc", "visits", unit_vector.alias("vector")
    )


def find_similar_locations(
    embeddings: DataFrame, loc: str = "", k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest neighbours of ``loc`` by cosine ``similarity``.

    Defaults to the most visited location. The result is empty if ``loc`` is unknown.
    """
    target_candidates = embeddings.filter(F.col("loc") == loc) if loc else embeddings
    target = (
        target_candidates.orderBy(F.desc("visits"), "loc")
        .limit(1)
        .select(F.struct("loc", "vector"))
        .scalar()
    )
    other_locations = embeddings.withColumn("target", target).filter(
        F.col("loc") != F.col("target.loc")
    )
    similarity = dot("vector", "target.vector").alias("similarity")
    scored = other_locations.select(
        "target.loc", F.col("loc").alias("similar_loc"), similarity
    )
    return scored.orderBy(F.desc("similarity"), "similar_loc").limit(k)
