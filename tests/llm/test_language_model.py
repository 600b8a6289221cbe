"""Tests for the n-gram language model: sequence encoding, tries against a reference model, and corpus scoring."""

import json
import math
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import queries
from trailgauge.llm.language_model import grouping
from trailgauge.llm.language_model.elias_fano import EliasFano
from trailgauge.llm.language_model.model import (
    load_model,
    score_corpus,
    score_documents,
)
from trailgauge.llm.language_model.packing import pack, unpack
from trailgauge.llm.language_model.shards import (
    LanguageModelSettings,
    ShardedModel,
    sum_ngram_counts,
)
from trailgauge.llm.language_model.trie import QUANTISATION_STEPS, Trie, factorize_pairs
from trailgauge.llm.language_model.vocabulary import Unigrams
from trailgauge.llm.support.arrays import split_by


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(counts, text):
    total = counts.total()
    tokens = reference_tokenize(text)
    unigram_score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, unigram_score


def extract_trigrams(text):
    padded = [b"", b"", *reference_tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def build_reference_kneser_ney(train_texts, discount):
    """Return a function that computes a text's log10 probability with the textbook Kneser-Ney formula."""
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    counts_by_context = defaultdict(Counter)
    for (first, second, word), count in Counter(
        trigram for text in train_texts for trigram in extract_trigrams(text)
    ).items():
        counts_by_context[first, second][word] = count
        counts_by_context[(second,)][word] += 1

    def compute_probability(first, second, word):
        prob = (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        for next_counts in filter(
            None, [counts_by_context[(second,)], counts_by_context[first, second]]
        ):
            prob = (
                max(next_counts[word] - discount, 0)
                + discount * len(next_counts) * prob
            ) / next_counts.total()
        return prob

    return lambda text: sum(
        math.log10(compute_probability(*trigram)) for trigram in extract_trigrams(text)
    )


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1).map(sorted),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    sequence = EliasFano.from_sections(iter(EliasFano.of(np.array(values)).sections()))
    targets = [*extra_targets, *values, *[value + 1 for value in values]]
    assert sequence[np.arange(len(values))].tolist() == values
    assert sequence.successor(np.array(targets)).tolist() == [
        bisect_left(values, target) for target in targets
    ]
    assert unpack(pack([np.array(values)] * 2)).tolist() == [values] * 2


def test_elias_fano_meets_space_bound():
    values = np.sort(np.random.default_rng(0).integers(2**24, size=2**14))
    assert (
        8 * sum(map(len, EliasFano.of(values).sections())) / len(values) < 2 + 10 + 0.1
    )


@pytest.mark.parametrize("large", [5, 2**58, 2**60])
def test_factorize_pairs_assigns_sorted_codes_regardless_of_id_size(large):
    codes, row_indices = factorize_pairs(
        np.array([3, 0, 3, 0]), np.array([large, large, large, 1])
    )
    assert codes.tolist() == [2, 1, 2, 0]
    assert codes[row_indices].tolist() == [0, 1, 2]


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(2, 10_000), (3, 10_000), (3, 60), (4, 200)]
)
def test_probabilities_sum_to_one_regardless_of_sharding(
    tmp_path, order, tokens_per_shard
):
    unigrams = Unigrams(np.array([200, 40, 5, 0]), np.array([1, 3, 12, 1]))
    corpus = np.random.default_rng(3).permutation(
        np.arange(17).repeat(unigrams.counts.repeat(unigrams.sizes))
    )
    model = ShardedModel(
        f"file:{tmp_path}",
        LanguageModelSettings(order, 0.8, tokens_per_shard),
        unigrams,
    )
    (tmp_path / "tries").mkdir()

    def split_by_shard(columns):
        return split_by(columns[0] % model.shards, columns)

    counts_by_shard = dict(
        split_by_shard(sum_ngram_counts(model.ngrams(corpus, np.array([len(corpus)]))))
    )
    for shard in range(model.shards):
        table = np.array(counts_by_shard.get(shard, [[]] * (order + 1)), int)
        model.estimate(table[:-1], table[-1]).save(model.trie_path(shard))

    for context in ([0, 0, 0], [1, 2, 0], [0, 0, 3], [0, 16, 0], [4, 5, 6], [0, 0, 16]):
        texts = np.array([[*context, word] for word in range(17)])
        last_ngrams = [
            column[3::4] for column in model.ngrams(texts.ravel(), np.full(17, 4))
        ]
        scores = [
            model.score(Trie.open(model.trie_path(shard)), np.array(ngrams))
            for shard, ngrams in split_by_shard(last_ngrams)
        ]
        assert (
            10 ** (np.concatenate(scores) / QUANTISATION_STEPS)
        ).sum() == pytest.approx(1, abs=0.015)


def test_scores_match_reference_kneser_ney_on_edge_case_rows(
    spark, rng, tmp_path, every_python_task_dies_once
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[random_text(rng, rng.randint(1, 12)) for _ in range(150)],
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "never seen")]
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 5]
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    reference_scorer = build_reference_kneser_ney(train_texts, 0.75)
    model_dir = str(tmp_path / "a model")
    multi_shard_settings = LanguageModelSettings(3, 0.75, 4 * max(counts.values()) + 1)

    result_df = score_corpus(
        with_conflicting_columns(create_documents_df(spark, rows)),
        F.col("doc_id") % 5 != 0,
        model_dir,
        multi_shard_settings,
    )
    scored_rows = collect_sorted_rows(result_df)
    expected = [
        (doc_id, bool(doc_id and doc_id % 5), *reference_unigram_scores(counts, text))
        for doc_id, text in rows
    ]
    assert_rows_equal([row[:-1] for row in scored_rows], expected)
    for doc_id, _, n_tokens, *_, score in scored_rows:
        assert score == pytest.approx(
            reference_scorer(dict(rows)[doc_id]),
            abs=1.5 * n_tokens / QUANTISATION_STEPS,
        )

    model = load_model(spark, model_dir)
    assert model.shards > 1
    assert_rows_equal(
        score_documents(create_documents_df(spark, rows), model),
        [(row[0], *row[2:]) for row in scored_rows],
    )
    with pytest.raises(FileExistsError):
        score_corpus(create_documents_df(spark, rows), F.lit(True), model_dir)


def test_routes_each_ngram_to_its_shard_once_and_salts_skewed_shard(spark):
    num_shards, num_blocks = 50, 60
    ids = np.arange(num_blocks * 500)
    cells = np.where(ids % 3 == 0, 7, ids % 49)
    rows = [
        (int(shard), shard_cells.as_py(), ngram_ids.as_py(), block)
        for block, ids_in_block in enumerate(np.split(ids, num_blocks))
        for shard, shard_cells, ngram_ids in zip(
            *grouping.partition_by_shard(
                [cells[ids_in_block], ids_in_block], num_shards
            )
        )
    ]
    assert max(Counter(block for *_, block in rows).values()) <= num_shards

    def collect_ids(shard, tables):
        yield [shard], [[value for table in tables for value in table[1].tolist()]]

    keyed_df = create_df(
        spark, rows, "shard long, cell array<long>, id array<long>, block long"
    )
    salted_df = keyed_df.withColumn(
        "shard", grouping.salted_shard(num_shards, num_blocks, 1000)
    )
    shard_groups = grouping.map_shards(
        salted_df, num_shards, collect_ids, "shard long, ids array<long>"
    ).collect()
    assert sorted(
        (value, key) for key, values in shard_groups for value in values
    ) == list(enumerate(cells))
    assert max(len(values) for _, values in shard_groups) < 3000


def test_writes_tries_for_empty_shards_and_ignores_unknown_settings(spark, tmp_path):
    model_dir = tmp_path / "model"
    score_corpus(
        create_documents_df(spark, [(1, "a " * 98)]),
        F.lit(True),
        str(model_dir),
        LanguageModelSettings(3, 0.9, 2),
    )
    assert {int(file.stem) for file in model_dir.glob("tries/*.trie")} == set(range(50))

    metadata = json.loads((model_dir / "model.json").read_text())
    metadata["settings"]["fan_out"] = 8
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    assert load_model(spark, str(tmp_path)).settings == LanguageModelSettings(3, 0.9, 2)


def test_plan_partitions_ngrams_by_shard_and_groups_partial_scores_by_block(
    spark, monkeypatch
):
    plan_lines = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plan_lines.extend(df._jdf.queryExecution().sparkPlan().toString().splitlines())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    score_corpus(create_documents_df(spark, [(1, "a b c")]), F.lit(True)).write.format(
        "noop"
    ).mode("append").save()
    assert sum("Exchange hashpartitioning(shard#" in line for line in plan_lines) == 2
    assert any("FlatMapGroupsInArrow [block#" in line for line in plan_lines)


def test_scores_are_independent_of_shuffle_count(spark, rng, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    docs_df = create_documents_df(spark, [(n, random_text(rng, 40)) for n in range(60)])
    single_shuffle_df, multi_shuffle_df = (
        score_corpus(
            docs_df, F.col("doc_id") < 15, settings=LanguageModelSettings(3, 0.9, 50, n)
        )
        for n in (1, 4)
    )
    assert collect_sorted_rows(multi_shuffle_df) == collect_sorted_rows(
        single_shuffle_df
    )


def test_scores_long_text_with_skewed_token_distribution(spark, rng):
    rows = [
        (1, "spam " * 200_000 + random_text(rng, 100_000)),
        (2, "spam " * 99),
        (3, random_text(rng, 99)),
    ]
    result = collect_sorted_rows(
        score_corpus(
            create_documents_df(spark, rows),
            F.col("doc_id") == 1,
            settings=LanguageModelSettings(3, 0.9, 20_000),
        )
    )
    counts = Counter(reference_tokenize(rows[0][1]))
    assert_rows_equal(
        [row[:-1] for row in result],
        [(n, n == 1, *reference_unigram_scores(counts, text)) for n, text in rows],
    )
    assert result[2][-1] < -200 < -20 < result[1][-1] < 0


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(spark, rows):
    expected = [(doc_id, False, 3, 0, 0, 0.0, 0.0) for doc_id, _ in rows]
    assert_rows_equal(
        score_corpus(create_documents_df(spark, rows), F.lit(False)), expected
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.load_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    result = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    expected = [
        (doc_id, doc_id in held_out_ids, *reference_unigram_scores(counts, text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:-1] for row in result], expected)
    assert (
        sum(
            score - unigram_score
            for _, is_held_out, *_, unigram_score, score in result
            if is_held_out
        )
        > 0
    )
