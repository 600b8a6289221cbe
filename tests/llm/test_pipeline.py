"""Tests for the corpus pipeline on a small synthetic corpus with one injected case per stage."""

import hashlib
import random

import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import __main__ as command_line
from trailgauge.llm import queries

SCHEMA = "doc_id long, text string, source string, n_chars long"
RNG = random.Random(3)
ITEM, FOOTER, ARTICLE, NOTE = (
    random_text(RNG, num_words) for num_words in (30, 40, 400, 80)
)


def make_junk_text(num_words):
    return "$$$ ".join(random_text(RNG, num_words).upper().split())


def table(spark, rows):
    return create_df(
        spark,
        [
            (doc_id, text, None, None if text is None else len(text))
            for doc_id, text in rows
        ],
        SCHEMA,
    )


CLEAN_DOCS = {n: random_text(RNG, 150) for n in range(30)} | {
    30: f"{ARTICLE}\n{FOOTER}"
}
JUNK_DOCS = {n: make_junk_text(60) for n in range(40, 60)}
INJECTED_DOCS = {
    60: CLEAN_DOCS[30],
    61: f"{NOTE}\n{FOOTER} again",
    62: CLEAN_DOCS[0].encode().title().decode(),
    63: f"{random_text(RNG, 90)} {ITEM} {random_text(RNG, 90)}",
}


@pytest.fixture(scope="module")
def data_folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n not in JUNK_DOCS)) for n in [*CLEAN_DOCS, *JUNK_DOCS, 62]]
    table(spark, (CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_removes_injected_cases_and_preserves_clean_documents(
    spark, data_folder
):
    result_df = corpus_pipeline.run(spark, data_folder).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(
        result_df,
        [
            (n, hashlib.sha256(text.encode()).hexdigest())
            for n, text in (CLEAN_DOCS | {61: NOTE}).items()
        ],
    )


LONG_TEXT = random_text(RNG, 40_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, NOTE),
    (3, NOTE),
    (None, ARTICLE),
    (4, LONG_TEXT),
    (5, f"{ITEM}\n{NOTE}"),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            corpus_pipeline.remove_repeated_lines,
            [*EDGE_CASE_DOCS[:3], *EDGE_CASE_DOCS[4:6], (5, ITEM)],
        ),
        (
            corpus_pipeline.remove_near_duplicates,
            [EDGE_CASE_DOCS[0], *EDGE_CASE_DOCS[3:]],
        ),
        (corpus_pipeline.remove_benchmark_leaks, EDGE_CASE_DOCS[:6]),
    ],
    ids=["lines", "near duplicates", "leaks"],
)
def test_stage_preserves_schema_on_edge_case_rows(spark, data_folder, stage, kept):
    result_df = stage(
        spark, with_conflicting_columns(table(spark, EDGE_CASE_DOCS)), data_folder
    )
    assert (
        result_df.dtypes
        == with_conflicting_columns(table(spark, EDGE_CASE_DOCS)).dtypes
    )
    assert_rows_equal(
        result_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in collect_sorted_rows(table(spark, kept))
        ],
    )


def test_quality_filter_and_tokenizer_handle_edge_case_rows(spark, data_folder):
    docs_df = with_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCS, (6, make_junk_text(5000))])
    )
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, data_folder)
    assert_rows_equal(
        [row for row in collect_sorted_rows(filtered_df) if row[1]],
        collect_sorted_rows(with_conflicting_columns(table(spark, EDGE_CASE_DOCS[2:]))),
    )
    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, data_folder).selectExpr(
        "doc_id", "size(token_ids) > 0"
    )
    assert_rows_equal(
        tokenized_df,
        [*[(doc_id, bool(text)) for doc_id, text in EDGE_CASE_DOCS], (6, True)],
    )


def test_pipeline_handles_empty_tables(spark, data_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.load_table(spark, data_folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    table(spark, [(1, None), (2, "é")]).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(["mixture_shards", str(tmp_path), f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out").drop("shard", "source")
    assert_rows_equal(
        output_df, [(1, 1, 0, "rows", 0, None), (2, 3, 235179326, "rows", 0, None)]
    )
