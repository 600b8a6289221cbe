"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables, and processes a full table.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``), ``pages``
(``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``) and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.llm import (
    bpe,
    line_dedup,
    neighbours,
    quality,
    sharding,
    simhash,
    url_filter,
)
from trailgauge.llm.decontamination.search import flag_contaminated
from trailgauge.llm.language_model.model import score_corpus
from trailgauge.llm.support.documents import utf8_text
from trailgauge.llm.url_filter import ALLOW, BLOCK, UrlRule
from trailgauge.llm.warc.captures import (
    assemble_captures,
    metadata_field,
    with_originals,
)
from trailgauge.llm.warc.reader import read_records
from trailgauge.llm.warc.writer import PAGE_ID_FIELD, write_archives
from trailgauge.storage.scratch import temporary_folder

FOLDS = 5
QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fold_column() -> Column:
    """Return each document's fold, derived from the CRC32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def train_default_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = load_table(spark, data_dir, "labels").filter(
        fold_column() != QUALITY_HELD_OUT_FOLD
    )
    return quality.train_quality_model(load_table(spark, data_dir, "documents"), labels)


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    return bpe.BytePairTokenizer.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label, and whether it was held out of training."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = quality.score_quality(
        docs, train_default_quality_model(spark, data_dir)
    )
    predicted = (
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id",
        (fold_column() == QUALITY_HELD_OUT_FOLD).alias("held_out"),
        "score",
        predicted,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models trained on all but the held-out fold."""
    scores_df = score_corpus(
        load_table(spark, data_dir, "documents"),
        fold_column() != LANGUAGE_MODEL_HELD_OUT_FOLD,
    )
    return scores_df.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier corpus lines removed."""
    return line_dedup.dedupe_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def mixture_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's size, checksum and shard assignment, with shards balanced by row count and source mix."""
    doc_stats_df = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(utf8_text()).cast("long") + 1).alias("size"),
        F.crc32(utf8_text()).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = sharding.assign_shards(doc_stats_df, shards)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back as captures, and return each capture's payload metadata."""
    with temporary_folder(spark, "archive") as temp_dir:
        write_archives(load_table(spark, data_dir, "pages"), f"{temp_dir}/warc")
        captures = assemble_captures(
            read_records(spark, f"{temp_dir}/warc", with_payloads=False)
        )
    full_response = F.coalesce("original.response", "response")
    return with_originals(captures).select(
        metadata_field("metadata", PAGE_ID_FIELD).cast("long").alias("page_id"),
        full_response["payload_bytes"].alias("payload_bytes"),
        full_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        metadata_field("original.metadata", PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
        F.substring_index("request.http_head", "\r\n", 1).alias("request_line"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on labelled URLs."""
    urls = load_table(spark, data_dir, "pages").select("page_id", "url")
    labels = (
        spark.read.parquet(labels_path)
        if labels_path
        else url_filter.starter_labels(spark)
    )
    return url_filter.classify_urls(
        urls, url_filter.train_url_model(labels), URL_RULES
    ).drop("url")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded bytes."""
    return bpe.encode_documents(
        load_table(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir)
    ).drop("token_ids")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    vectors = load_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination, with the matched items and supporting evidence."""
    return flag_contaminated(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
