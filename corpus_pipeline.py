"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the output of the previous stage. ``sf_dir`` is the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns, regardless of
their names, and all stages accept an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.llm import bpe, line_dedup, quality, simhash
from trailgauge.llm.decontamination.search import drop_contaminated
from trailgauge.llm.queries import (
    train_default_quality_model,
    load_table,
    load_tokenizer,
)
from trailgauge.llm.support.steps import materialize_step
from trailgauge.session import get_session
from trailgauge.storage.scratch import create_scratch_folder, scratch_scope
from trailgauge.storage.tables import publish_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Rows are scored independently; null text counts as empty."""
    return quality.filter_by_quality(docs, train_default_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and update ``n_chars`` if present.

    Documents with all their lines removed are dropped, null or empty documents are kept, and rows are deduplicated.
    """
    deduplicated_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item, including all duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token IDs, and digests of the IDs and decoded text. Null text yields no tokens."""
    return bpe.encode_documents(docs, load_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for stage_name, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize_step(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{stage_name}"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    publish_table(run(get_session("corpus pipeline"), arguments.data), arguments.output)
