"""Search an entire corpus for benchmark items without shuffling any text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.decontamination.evidence import (
    LETTERS_PER_WORD,
    BenchmarkItem,
    ContaminationRules,
)
from trailgauge.llm.decontamination.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    unspaced_letter_mask,
    fit_latent_space,
    split_tokens,
    words_of,
)
from trailgauge.llm.support.arrays import sequence_indices
from trailgauge.llm.support.documents import (
    DOCUMENT_KEY,
    doc_id,
    document_key,
    wrap_with_document_key,
    text_or_empty,
)
from trailgauge.llm.support.steps import materialize_step
from trailgauge.llm.support.tasks import Columns, map_slices
from trailgauge.storage.tables import create_empty_df

LEAK_SCHEMA = "sort_id long, text_hash long, item_id long, share double, reason string"

_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class RetrievalSettings:
    """Settings for retrieving the candidate items that each document passage is checked against.

    An item is retrieved if one of its passages has a cosine similarity of at least ``min_cosine`` in latent space.
    Surrounding words dilute short items, so below ``short_item_words`` distinct words the threshold scales with the
    square root of the word count. False positives are then filtered out using the TF-IDF vectors: the passages must
    share the weight of ``min_shared_words`` average words of the item's passage, or half of its total weight.

    The benchmark is loaded into memory in blocks of about ``block_chars`` characters. Each block requires three passes
    over the corpus.
    """

    rank: int = 128
    min_cosine: float = 0.35
    short_item_words: int = 14
    min_shared_words: int = 4
    block_chars: int = 2**21
    seed: int = 0


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over one benchmark block: its items, their passages and the passage embeddings."""

    vocabulary: pa.Array
    space: LatentSpace
    items: list[BenchmarkItem]
    passages: Passages
    vectors: np.ndarray

    def candidates(
        self, passages: Passages, retrieval: RetrievalSettings
    ) -> Iterator[tuple[int, int]]:
        """Yield the (passage index, item index) pairs that meet the retrieval thresholds."""
        item_windows = self.passages.windows
        word_counts = (item_windows < len(self.vocabulary)).sum(axis=1)
        min_cosines = (
            retrieval.min_cosine
            * np.minimum(word_counts / retrieval.short_item_words, 1) ** 0.5
        )
        min_weights = self.space.idf[item_windows].sum(axis=1) * np.minimum(
            retrieval.min_shared_words / word_counts, 0.5
        )
        for rows, columns in self._latent_neighbours(
            passages, min_cosines.astype(self.vectors.dtype)
        ):
            is_candidate = (
                self.space.shared_weights(passages.windows[rows], item_windows[columns])
                >= min_weights[columns]
            )
            yield from set(
                zip(
                    rows[is_candidate].tolist(),
                    self.passages.owners[columns[is_candidate]].tolist(),
                )
            )

    def leaks(
        self, texts: pa.Array, retrieval: RetrievalSettings, rules: ContaminationRules
    ) -> dict[tuple[int, int], tuple[float, str]]:
        """Return the best (share, reason) match for each leak, keyed by (text index, item index)."""
        passages = Passages.of(texts, self.vocabulary)
        doc_terms = np.split(passages.terms, np.cumsum(passages.lengths))
        text_indices = passages.owners.tolist()
        offsets = passages.offsets.tolist()
        best_matches = {}
        for passage_index, item_index in self.candidates(passages, retrieval):
            item = self.items[item_index]
            row = text_indices[passage_index]
            offset = offsets[passage_index]
            context_size = 3 * len(item.terms) // 2
            words = doc_terms[row][
                max(offset - context_size, 0) : offset + PASSAGE_WORDS + context_size
            ].tolist()
            if match := item.judge(words, rules):
                best_matches[row, item_index] = max(
                    match, best_matches.get((row, item_index), match)
                )
        return best_matches

    def _latent_neighbours(
        self, passages: Passages, min_cosines: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        row_offset = 0
        for vectors in self.space.embed(passages):
            pair_indices = np.flatnonzero(
                vectors @ self.vectors.T >= min_cosines
            ) + row_offset * len(self.vectors)
            for start in range(0, len(pair_indices), _PAIR_BATCH_SIZE):
                yield np.divmod(
                    pair_indices[start : start + _PAIR_BATCH_SIZE], len(self.vectors)
                )
            row_offset += len(vectors)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return one ``LEAK_SCHEMA`` row per document and item that match under ``rules``, searching the full text.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column, which is appended to the item text.
    Matching ignores case and punctuation. Null and empty texts never match on either side.
    """
    answer = (
        F.coalesce(F.col("answer").cast("string"), F.lit(""))
        if "answer" in benchmark.columns
        else F.lit("")
    )
    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(F.concat_ws(" ", "text", answer)),
        F.make_valid_utf8(answer),
    ).toDF("item_id", "text", "answer")
    texts_df = docs.select(
        *document_key(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    num_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // retrieval.block_chars + 1
    leaks_df = create_empty_df(docs.sparkSession, LEAK_SCHEMA)
    for block in range(num_blocks):
        block_items = (
            items_df.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
            .toArrow()
            .sort_by("text")
        )
        if index := _build_index(texts_df, block_items, rules, retrieval):
            leaks_df = leaks_df.union(
                materialize_step(_search(texts_df, index, rules, retrieval))
            )
    return leaks_df.distinct()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked ``item_ids``, and the best match's ``share`` and ``reason``.

    Returns one row per input row regardless of its id, and ignores other columns. Clean documents have empty
    ``item_ids`` and a null ``share`` and ``reason``. If the benchmark is empty, all documents are clean.
    """
    leaks_by_document = find_leaks(docs, benchmark, rules, retrieval).groupBy(
        *DOCUMENT_KEY
    )
    summary_df = leaks_by_document.agg(
        F.collect_set("item_id").alias("items"),
        F.max(F.struct("share", "reason")).alias("best"),
    )
    joined_df = docs.select(doc_id(), *document_key()).join(
        summary_df, DOCUMENT_KEY, "left"
    )
    item_ids = F.coalesce(F.sort_array("items"), F.array()).alias("item_ids")
    return joined_df.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), item_ids, "best.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    contaminated_keys = materialize_step(
        find_leaks(docs, benchmark, rules, retrieval).select(*DOCUMENT_KEY).distinct()
    )
    return (
        wrap_with_document_key(docs)
        .join(contaminated_keys, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def _estimate_word_counts(texts: pa.Array) -> np.ndarray:
    """Return the word count of each text, estimated from character counts for unspaced scripts."""
    tokens, token_counts = split_tokens(texts)
    letter_counts = np.bincount(
        sequence_indices(token_counts)[unspaced_letter_mask(tokens)],
        minlength=len(texts),
    )
    return np.maximum(
        words_of(texts)[1],
        token_counts - letter_counts + letter_counts // LETTERS_PER_WORD,
    )


def _build_index(
    texts_df: DataFrame,
    block_items: pa.Table,
    rules: ContaminationRules,
    retrieval: RetrievalSettings,
) -> BenchmarkIndex | None:
    block_items = block_items.filter(
        _estimate_word_counts(block_items["text"].combine_chunks())
        >= rules.min_item_words
    )
    if not block_items.num_rows:
        return None
    vocabulary = split_tokens(block_items["text"].combine_chunks())[0].unique()
    passages = Passages.of(block_items["text"].combine_chunks(), vocabulary)
    term_sequences = [
        tuple(terms.tolist())
        for terms in np.split(passages.terms, np.cumsum(passages.lengths))
    ]
    answer_lengths = split_tokens(block_items["answer"].combine_chunks())[1]
    is_letter = unspaced_letter_mask(vocabulary)
    letter_terms = frozenset(np.flatnonzero(is_letter).tolist())
    weights = (passages.idf()[:-1] / np.where(is_letter, LETTERS_PER_WORD, 1)).tolist()
    items = [
        BenchmarkItem(
            item_id,
            terms,
            answer=terms[len(terms) - answer_length :],
            weights={term: weights[term] for term in terms},
            letters=letter_terms.intersection(terms),
        )
        for item_id, terms, answer_length in zip(
            block_items["item_id"].to_pylist(), term_sequences, answer_lengths
        )
    ]
    seeded_df = texts_df.select(
        F.xxhash64(F.lit(retrieval.seed), "sort_id").alias("seed"), "text"
    )
    space = fit_latent_space(
        seeded_df, vocabulary, passages, retrieval.rank, retrieval.seed
    )
    return BenchmarkIndex(
        vocabulary, space, items, passages, np.concatenate(list(space.embed(passages)))
    )


def _search(
    texts_df: DataFrame,
    index: BenchmarkIndex,
    rules: ContaminationRules,
    retrieval: RetrievalSettings,
) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> Columns:
        leaks = index.leaks(batch["text"], retrieval, rules)
        keys = batch.select(DOCUMENT_KEY).take(
            pa.array([row for row, _ in leaks], pa.int64())
        )
        item_ids = [index.items[item_index].item_id for _, item_index in leaks]
        return (
            *keys.columns,
            item_ids,
            [share for share, _ in leaks.values()],
            [reason for _, reason in leaks.values()],
        )

    return map_slices(texts_df, search_batch, LEAK_SCHEMA)
