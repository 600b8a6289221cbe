"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH (Lv et al. 2007).

Vectors are augmented with one coordinate that maps them onto a sphere, where maximum inner product equals minimum
distance. Each hash table quantizes several Gaussian projections. A query probes its own bucket, then the adjacent
buckets most likely to contain neighbours. Candidates from all tables are merged and reranked by exact score.

Buckets are partitioned into cells of bounded size, and each query is shuffled only to the cells it probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support.arrays import (
    to_list_array,
    sequence_indices,
    positions_in_runs,
    run_bounds,
)
from trailgauge.llm.support.steps import materialize_step
from trailgauge.llm.support.tasks import Batches, Columns, map_groups, map_tasks
from trailgauge.operators.relational import lookup, top_k
from trailgauge.storage.tables import create_empty_df

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Measured in standard deviations of a projection. Unrelated vectors collide on a hash about 60% of the time.
BUCKET_WIDTH = 3.0
_RANDOM_COLLISION_PROBABILITY = 0.63
_MIN_BUCKET_SIZE = 32
_ROW_BATCH_SIZE = 1024
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """LSH search settings. The number of hashes per table and probes per query are tuned to reach ``recall``.

    Recall is measured against a brute-force search of all vectors, on at most ``tuning_queries`` hash-sampled queries.
    Each task holds about ``cell_components`` vector components of the index at a time.
    """

    recall: float = 0.95
    tables: int = 4
    max_probes: int = 256
    tuning_queries: int = 128
    cell_components: int = 2**21
    seed: int = 0


@dataclass(frozen=True)
class HashTable:
    """LSH functions for vectors with norm at most ``max_norm``. A table with no hash functions has a single bucket."""

    max_norm: float
    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, max_norm: float, num_hashes: int, rng: np.random.Generator
    ) -> HashTable:
        projections = rng.normal(size=(dimensions + 1, num_hashes)) / BUCKET_WIDTH
        return cls(
            max_norm,
            projections,
            rng.random(num_hashes),
            rng.integers(2**63, size=num_hashes),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return (
            np.floor(
                np.hstack([scaled, extra_dim]) @ self.projections + self.shifts
            ).astype(np.int64)
            @ self.multipliers
        )

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return up to ``num_probes`` buckets per query, ordered by estimated success probability.

        A bucket's cost is the sum of squared distances to the boundaries crossed to reach it. Costs are additive, so
        pruning to the ``num_probes`` lowest after each hash yields exactly the lowest-cost buckets overall.
        """
        positions = (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self.projections[:-1]
            + self.shifts
        )
        slots = np.floor(positions)
        buckets = (slots.astype(np.int64) @ self.multipliers)[:, None]
        costs = np.zeros((len(queries), 1))
        for lower_distance, multiplier in zip(
            (positions - slots).T[:, :, None], self.multipliers
        ):
            buckets = np.hstack([buckets, buckets - multiplier, buckets + multiplier])
            costs = np.hstack(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2]
            )
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            buckets = np.take_along_axis(buckets, best_idx, 1)
            costs = np.take_along_axis(costs, best_idx, 1)
        return buckets


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> Vectors:
        values = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
        return cls(rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1))

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows])


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` per query as ``RESULT_SCHEMA``, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the double-precision inner
    product, ``rank`` starts at 1 and ties go to the smaller id. A query whose probes find fewer than ``k`` vectors
    falls back to brute-force search, so it has ``k`` rows unless fewer candidates exist.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common dimension, or
    contains a null or non-finite value. Duplicate ids keep only the lexicographically largest vector.
    """
    cleaned_df = materialize_step(_clean_vectors(vectors))
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    stats_df = cleaned_df.groupBy(F.array_size("embedding").alias("dimensions")).agg(
        F.count("*").alias("n"), F.max(norm)
    )
    dimensions, num_vectors, max_norm = stats_df.orderBy(
        F.desc("n"), "dimensions"
    ).first() or (0, 0, 0.0)
    has_valid_dim = F.array_size("embedding") == dimensions
    vectors = cleaned_df.filter(has_valid_dim)
    queries = materialize_step(_clean_vectors(queries).filter(has_valid_dim))
    sample = (
        queries.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id"))
        .limit(settings.tuning_queries)
        .toArrow()
    )
    if not sample.num_rows:
        return create_empty_df(vectors.sparkSession, RESULT_SCHEMA)

    cell_size = max(settings.cell_components // dimensions, 1)
    tables, num_probes = _tune_lsh(
        vectors, Vectors.of(sample), num_vectors, max_norm, k, settings
    )
    results_df = materialize_step(
        _search(
            vectors,
            queries,
            tables,
            num_probes,
            math.ceil(num_vectors / cell_size),
            cell_size,
            k,
        )
    )
    fallback_queries = materialize_step(
        queries.join(
            results_df.filter(F.col("rank") == k).selectExpr("query_id vec_id"),
            "vec_id",
            "anti",
        )
    )
    if not tables[0].shifts.size or fallback_queries.isEmpty():
        return results_df
    brute_force_table = HashTable.draw(
        dimensions, max_norm, 0, np.random.default_rng(settings.seed)
    )
    complete_df = results_df.join(
        fallback_queries.selectExpr("vec_id query_id"), "query_id", "anti"
    )
    return complete_df.union(
        _search(vectors, fallback_queries, [brute_force_table], 1, 1, cell_size, k)
    )


def rerank(
    queries: Vectors,
    candidates: Vectors,
    candidate_ranges: Iterable[tuple[np.ndarray, int, int]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the top ``k`` candidates per query.

    Each entry of ``candidate_ranges`` gives query indices and the start and end of the candidates to compare them to.
    Matrix multiplication prunes most candidates, but its rounding depends on the operand shapes. Candidates within
    rounding error of the top ``k`` are therefore rescored in a fixed summation order, so identical vectors always tie.
    """
    max_norm = np.linalg.norm(candidates.values, axis=1).max()
    tolerance = (
        2
        * candidates.values.shape[1]
        * np.finfo(float).eps
        * max_norm
        * np.linalg.norm(queries.values, axis=1)
    )
    top_scores = np.full((len(queries.ids), k), -np.inf)
    shortlist, num_pending = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0

    def rescore_shortlist() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, candidate_idx, approx_scores = map(np.concatenate, zip(*shortlist))
        meets_threshold = (
            approx_scores >= (top_scores.min(axis=1) - tolerance)[query_idx]
        )
        query_idx, candidate_idx = (
            query_idx[meets_threshold],
            candidate_idx[meets_threshold],
        )
        scores = sum(
            left[query_idx] * right[candidate_idx]
            for left, right in zip(queries.values.T, candidates.values.T)
        )
        order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
        order = order[positions_in_runs(query_idx[order]) < k]
        return query_idx[order], candidate_idx[order], scores[order]

    for rows, start, end in candidate_ranges:
        for block_start in range(start, end, _ROW_BATCH_SIZE):
            block = candidates[block_start : min(block_start + _ROW_BATCH_SIZE, end)]
            is_not_self = queries.ids[rows, None] != block.ids
            scores = np.where(
                is_not_self, queries.values[rows] @ block.values.T, -np.inf
            )
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -k, axis=1
            )[:, -k:]
            query_idx, candidate_idx = np.nonzero(
                is_not_self & (scores >= top_scores[rows, :1] - tolerance[rows, None])
            )
            shortlist.append(
                (
                    rows[query_idx],
                    candidate_idx + block_start,
                    scores[query_idx, candidate_idx],
                )
            )
            num_pending += len(candidate_idx)
            if num_pending > _ROW_BATCH_SIZE**2:
                shortlist, num_pending = [rescore_shortlist()], 0
    return rescore_shortlist()


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _tune_lsh(
    vectors: DataFrame,
    sample: Vectors,
    num_vectors: int,
    max_norm: float,
    k: int,
    settings: SearchSettings,
) -> tuple[list[HashTable], int]:
    """Return the most selective hash tables and the smallest probe count that reach the target recall on the sample."""

    def brute_force_search(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            candidate_ranges = [(np.arange(len(sample.ids)), 0, batch.num_rows)]
            query_idx, candidate_idx, scores = rerank(
                sample, Vectors.of(batch), candidate_ranges, k
            )
            yield query_idx, *batch.take(candidate_idx).columns, scores

    scored_df = map_tasks(
        vectors,
        brute_force_search,
        "query long, vec_id long, embedding array<double>, score double",
    )
    ground_truth = top_k(scored_df, ["query"], [F.desc("score"), "vec_id"], k).toArrow()
    rng = np.random.default_rng(settings.seed)
    dimensions = sample.values.shape[1]
    for num_hashes in range(
        math.ceil(
            math.log(_MIN_BUCKET_SIZE / num_vectors, _RANDOM_COLLISION_PROBABILITY)
        ),
        0,
        -1,
    ):
        tables = [
            HashTable.draw(dimensions, max_norm, num_hashes, rng)
            for _ in range(settings.tables)
        ]
        hits = sum(
            table.probes(sample.values, settings.max_probes)[
                ground_truth["query"].to_numpy()
            ]
            == table.buckets(Vectors.of(ground_truth).values)[:, None]
            for table in tables
        )
        recall_by_probes = (hits.cumsum(axis=1) > 0).mean(axis=0)
        if recall_by_probes[-1] >= settings.recall:
            return tables, int(np.searchsorted(recall_by_probes, settings.recall)) + 1
    return [HashTable.draw(dimensions, max_norm, 0, rng)], 1


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    tables: list[HashTable],
    num_probes: int,
    num_cells: int,
    cell_size: int,
    k: int,
) -> DataFrame:
    def index_vectors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for table_idx, table in enumerate(tables):
                buckets = table.buckets(Vectors.of(batch).values)
                yield table_idx * num_cells + (
                    buckets >> 32
                ) % num_cells, *batch.columns, to_list_array(
                    buckets, np.ones_like(buckets)
                )

    def count_vectors_per_cell(batches: Batches) -> Iterator[Columns]:
        return (
            np.unique(columns[0], return_counts=True)
            for columns in index_vectors(batches)
        )

    def generate_probes(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            for table_idx, table in enumerate(tables):
                buckets = table.probes(Vectors.of(batch).values, num_probes)
                query_cell_keys = (
                    np.arange(batch.num_rows)[:, None] * num_cells
                    + (buckets >> 32) % num_cells
                ).ravel()
                order = np.argsort(query_cell_keys)
                bounds = run_bounds(query_cell_keys[order])
                query_idx, cell_ids = np.divmod(
                    query_cell_keys[order[bounds[:-1]]], num_cells
                )
                probe_buckets = to_list_array(buckets.ravel()[order], np.diff(bounds))
                yield table_idx * num_cells + cell_ids, *batch.take(
                    query_idx
                ).columns, probe_buckets

    def search_cell(batches: Batches) -> Iterator[Columns]:
        index_batches, bucket_group = [], None
        for batch in batches:
            num_indexed = batch["is_query"].false_count
            if num_indexed:
                index_batches.append(batch[:num_indexed])
            for query_batch in _split_batches(
                [batch[num_indexed:]] if index_batches else []
            ):
                bucket_group = bucket_group or _BucketGroup.of(
                    pa.Table.from_batches(index_batches), k
                )
                yield bucket_group.search(query_batch, k)

    def build_schema(rows: DataFrame) -> str:
        return f"cell long, vec_id long, embedding {dict(rows.dtypes)['embedding']}, buckets array<long>"

    # Salt skewed cells by vector id and replicate their queries to every salt value.
    cell_counts = map_tasks(
        vectors, count_vectors_per_cell, "cell long, members long"
    ).groupBy("cell")
    skewed_df = materialize_step(
        cell_counts.agg(
            F.round(F.sum("members") / cell_size).cast("int").alias("parts")
        ).filter("parts > 1")
    )
    num_salts = F.coalesce("parts", F.lit(1))
    index_df = lookup(
        map_tasks(vectors, index_vectors, build_schema(vectors)),
        skewed_df,
        ["cell"],
        "left",
    )
    index_df = index_df.withColumns(
        {
            "part": F.pmod(F.xxhash64("vec_id"), num_salts).cast("int"),
            "is_query": F.lit(False),
        }
    )
    probes_df = lookup(
        map_tasks(queries, generate_probes, build_schema(queries)),
        skewed_df,
        ["cell"],
        "left",
    )
    probes_df = probes_df.withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0), num_salts - 1)),
            "is_query": F.lit(True),
        }
    )
    task_key = (
        F.col("part").cast("long") * (len(tables) * num_cells) + F.col("cell")
    ).alias("task")
    combined_df = index_df.unionByName(probes_df).select(
        task_key, "is_query", "vec_id", "embedding", "buckets"
    )
    candidates_df = map_groups(
        combined_df, "task", search_cell, _CANDIDATE_SCHEMA, ["is_query"]
    )
    ranked_df = top_k(
        candidates_df.distinct(), ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _BucketGroup:
    """The indexed vectors in a subset of one hash table's buckets, sorted by bucket."""

    members: Vectors
    buckets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, k: int) -> _BucketGroup:
        members = Vectors.of(rows)
        buckets = pc.list_flatten(rows["buckets"]).to_numpy()
        # Among duplicate vectors only the k smallest ids can make the top k. Keep one extra in case one is the query.
        _, duplicate_groups = np.unique(
            members.values.view(f"V{members.values.strides[0]}").ravel(),
            return_inverse=True,
        )
        order = np.lexsort((members.ids, duplicate_groups))
        order = order[positions_in_runs(duplicate_groups[order]) <= k]
        order = order[np.argsort(buckets[order])]
        return cls(members[order], buckets[order])

    def search(self, query_batch: pa.RecordBatch, k: int) -> Columns:
        queries = Vectors.of(query_batch)
        probe_buckets = query_batch["buckets"].flatten().to_numpy()
        order = np.argsort(probe_buckets)
        probe_query_idx = sequence_indices(
            query_batch["buckets"].value_lengths().to_numpy()
        )[order]
        starts, ends = (
            np.searchsorted(self.buckets, probe_buckets[order], side)
            for side in ("left", "right")
        )
        candidate_ranges = (
            (probe_query_idx[a:b], starts[a], ends[a])
            for a, b in pairwise(run_bounds(probe_buckets[order]))
        )
        query_idx, candidate_idx, scores = rerank(
            queries, self.members, candidate_ranges, k
        )
        return queries.ids[query_idx], self.members.ids[candidate_idx], scores


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield batch.slice(start, _ROW_BATCH_SIZE)
