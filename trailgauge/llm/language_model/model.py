"""Train the sharded n-gram model and score documents with it.

The model grows with the corpus, so it is never broadcast. Instead, Spark groups the n-grams by shard. Each task
memory-maps one bounded-size shard at a time and emits partial scores, which are then summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.llm.language_model.grouping import (
    partition_by_shard,
    map_shards,
    salted_shard,
)
from trailgauge.llm.language_model.packing import unpack
from trailgauge.llm.language_model.shards import (
    LanguageModelSettings,
    ShardedModel,
    sum_ngram_counts,
)
from trailgauge.llm.language_model.trie import QUANTISATION_STEPS, Trie
from trailgauge.llm.language_model.vocabulary import (
    VOCABULARY_SCHEMA,
    Unigrams,
    build_vocabulary,
    encode,
    tokenize,
)
from trailgauge.llm.support.arrays import to_list_array, sequence_indices, run_bounds
from trailgauge.llm.support.steps import materialize_step, temporary_step
from trailgauge.llm.support.tasks import Batches, Columns, map_tasks
from trailgauge.storage import files
from trailgauge.storage.scratch import create_scratch_folder

# A shard is scored by several tasks once its lookups reach this multiple of its training token count.
_WORK_SHARDS_PER_TASK = 4


def score_corpus(
    docs: DataFrame,
    train_filter: Column,
    folder: str | None = None,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train a model on the documents matching ``train_filter``, and score all documents with it.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per document. No n-grams are
    pruned. The model is saved for :func:`load_model` in ``folder``, which must not exist and defaults to scratch space.

    The result has ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    the text's log10 probability under the smoothed unigrams (``base_score``) and under the model (``score``). Rows are
    not deduplicated by id: each input row yields one output row. Other columns are ignored. Null text is treated as
    empty and has only the end token. Without training documents, every token is unknown and both scores are 0.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(
        spark, folder or f"{create_scratch_folder(spark, 'model')}/ngrams"
    )
    files.require_absent(spark, folder)
    with temporary_step(tokenize(docs, train_filter)) as blocks_df:
        model = ShardedModel(
            folder, settings, build_vocabulary(blocks_df, f"{folder}/vocabulary")
        )
        encoded_df = _encode(blocks_df, model)
    _write_tries(encoded_df, model)
    return _score(encoded_df, model)


def load_model(spark: SparkSession, folder: str) -> ShardedModel:
    """Load a model saved by :func:`score_corpus`. Metadata is written last, so an incomplete model cannot be loaded."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    settings = LanguageModelSettings(
        **{
            name: value
            for name, value in metadata["settings"].items()
            if hasattr(LanguageModelSettings, name)
        }
    )
    return ShardedModel(
        files.qualify_path(spark, folder),
        settings,
        Unigrams(*np.array(metadata["unigrams"])),
    )


def score_documents(docs: DataFrame, model: ShardedModel) -> DataFrame:
    """Score documents with a saved model, using the same rules as :func:`score_corpus`."""
    with temporary_step(tokenize(docs, F.lit(False))) as blocks_df:
        encoded_df = _encode(blocks_df, model)
    return _score(encoded_df, model).drop("learned")


def _encode(blocks_df: DataFrame, model: ShardedModel) -> DataFrame:
    vocabulary_df = blocks_df.sparkSession.read.schema(VOCABULARY_SCHEMA).parquet(
        f"{model.folder}/vocabulary"
    )
    return materialize_step(encode(blocks_df, vocabulary_df, model.unigrams))


def _unpack_blocks(
    batches: Batches,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block_id, tokens, lengths, train_flags in zip(*batch.columns):
            train_mask = train_flags.values.to_numpy(zero_copy_only=False)
            yield block_id.as_py(), unpack(tokens.as_py())[
                0
            ], lengths.values.to_numpy(), train_mask


def _write_tries(encoded_df: DataFrame, model: ShardedModel) -> None:
    spark = encoded_df.sparkSession
    settings = model.settings

    def count_ngrams(pass_index: int, batches: Batches) -> Iterator[Columns]:
        for _, tokens, lengths, train_mask in _unpack_blocks(batches):
            if train_mask.any():
                ngrams = model.ngrams(
                    tokens[train_mask.repeat(lengths)], lengths[train_mask]
                )
                pass_rows = np.flatnonzero(
                    ngrams[0] % model.shards % settings.passes == pass_index
                )
                if len(pass_rows):
                    yield partition_by_shard(
                        sum_ngram_counts([column[pass_rows] for column in ngrams]),
                        model.shards,
                    )

    def build_trie(
        shard_id: int, ngram_batches: Iterator[np.ndarray]
    ) -> Iterator[Columns]:
        tables = [np.zeros((settings.order + 1, 0), int)]
        num_unmerged = 0
        for table in ngram_batches:
            tables.append(table)
            num_unmerged += table.shape[1]
            if num_unmerged > 2 * settings.tokens_per_shard:
                tables, num_unmerged = [_merge(tables)], 0
        table = _merge(tables)
        yield [table.shape[1]], [
            model.estimate(table[:-1], table[-1]).save(model.trie_path(shard_id))
        ]

    def run_training_pass(pass_index: int) -> DataFrame:
        blocks_df = encoded_df.select("block", "tokens", "n_tokens", "learned")
        counts_df = map_tasks(
            blocks_df,
            partial(count_ngrams, pass_index),
            f"shard long, {model.ngram_schema}, count array<int>",
        )
        # Write a file even for empty shards, so that a missing file is always an error.
        shard_ids_df = spark.range(pass_index, model.shards, settings.passes).toDF(
            "shard"
        )
        ngrams_df = counts_df.unionByName(shard_ids_df, allowMissingColumns=True)
        return materialize_step(
            map_shards(ngrams_df, model.shards, build_trie, "ngrams long, bytes long")
        )

    files.make_folder(spark, f"{model.folder}/tries")
    stats_df = reduce(
        DataFrame.union,
        map(run_training_pass, range(min(settings.passes, model.shards))),
    )
    metadata = {
        **stats_df.agg(*[F.sum(name).alias(name) for name in stats_df.columns])
        .first()
        .asDict(),
        "settings": asdict(settings),
        "unigrams": [model.unigrams.counts.tolist(), model.unigrams.sizes.tolist()],
    }
    files.write_json(spark, f"{model.folder}/model.json", metadata)


def _merge(tables: list[np.ndarray]) -> np.ndarray:
    *ngrams, counts = np.hstack(tables)
    return np.array(sum_ngram_counts(ngrams, counts))


def _score(encoded_df: DataFrame, model: ShardedModel) -> DataFrame:
    settings = model.settings
    num_blocks = max(encoded_df.count(), 1)
    num_passes = min(settings.passes, num_blocks)
    salted_key = salted_shard(
        model.shards,
        -(-num_blocks // num_passes),
        _WORK_SHARDS_PER_TASK * settings.tokens_per_shard,
    )

    def extract_ngrams(batches: Batches) -> Iterator[Columns]:
        for block_id, tokens, lengths, _ in _unpack_blocks(batches):
            columns = partition_by_shard(
                [*model.ngrams(tokens, lengths), sequence_indices(lengths)],
                model.shards,
            )
            yield *columns, np.full(len(columns[0]), block_id)

    def score_shard(
        shard_id: int, ngram_batches: Iterator[np.ndarray]
    ) -> Iterator[Columns]:
        trie = Trie.open(model.trie_path(shard_id))
        for table in ngram_batches:
            ngrams, doc_keys = np.split(table, [settings.order])
            starts = np.flatnonzero(np.diff(doc_keys, prepend=-1).any(axis=0))
            quantised_scores = np.add.reduceat(
                np.minimum(model.score(trie, ngrams), 0), starts
            )
            doc_indices, block_ids = doc_keys[:, starts]
            bounds = run_bounds(block_ids)
            yield block_ids[bounds[:-1]], to_list_array(
                doc_indices, np.diff(bounds)
            ), to_list_array(quantised_scores, np.diff(bounds))

    def sum_partial_scores(partial_scores: pa.Table) -> pa.Table:
        doc_indices, quantised_scores = (
            partial_scores[name].combine_chunks().flatten().to_numpy()
            for name in ("document", "steps")
        )
        scores = np.bincount(doc_indices, quantised_scores) / QUANTISATION_STEPS
        return pa.table(
            {
                "block": partial_scores["block"][:1],
                "score": to_list_array(scores, [len(scores)]),
            }
        )

    def run_scoring_pass(pass_index: int) -> DataFrame:
        blocks_df = encoded_df.filter(
            F.pmod(F.xxhash64("block"), num_passes) == pass_index
        )
        schema = f"shard long, {model.ngram_schema}, document array<int>, block long"
        ngrams_df = map_tasks(
            blocks_df.select("block", "tokens", "n_tokens", "learned"),
            extract_ngrams,
            schema,
        ).withColumn("shard", salted_key)
        partial_scores_df = map_shards(
            ngrams_df,
            model.shards,
            score_shard,
            "block long, document array<int>, steps array<long>",
        )
        return materialize_step(
            partial_scores_df.groupBy("block").applyInArrow(
                sum_partial_scores, "block long, score array<double>"
            )
        )

    scored_blocks_df = encoded_df.join(
        reduce(DataFrame.union, map(run_scoring_pass, range(num_passes))).hint("merge"),
        "block",
    )
    scored_docs_df = scored_blocks_df.select(
        F.inline(
            F.arrays_zip(
                "doc_id", "learned", "n_tokens", "n_known", "base_score", "score"
            )
        )
    )
    train_tokens = F.lit(model.unigrams.total).cast("long").alias("train_tokens")
    return scored_docs_df.select(
        "doc_id", "learned", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
