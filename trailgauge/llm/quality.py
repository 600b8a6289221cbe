"""A byte-level document quality classifier, implemented as a small convolutional network in NumPy.

Each document is split into overlapping chunks that cover its full text. A convolution, max pooling and a hidden layer
produce one logit per chunk, and the mean logit gives the document's probability. The model needs no tokenizer or
vocabulary, so it accepts any language as well as garbled text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.llm.support.arrays import covering_windows, split_by, start_offsets
from trailgauge.llm.support.documents import doc_id, utf8_text
from trailgauge.llm.support.tasks import Columns, map_slices, slice_batches
from trailgauge.llm.support.text import text_bytes
from trailgauge.llm.support.training import minimize, prior_logit, sigmoid

CHUNK_BYTES = 128
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32
# This byte never occurs in UTF-8.
PADDING = 0xFF
MIN_QUALITY_SCORE = 0.3

_CHUNK_BATCH_SIZE = 1024
_BATCH_DOCUMENTS_PER_LABEL = 16
_BATCH_CHUNKS_PER_DOCUMENT = 4
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """The network's weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, chunk_counts = _split_into_chunks(texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        logits = np.concatenate(
            [self._activations(self._pooled(batch)) @ self.output for batch in batches]
        )
        return sigmoid(
            np.add.reduceat(logits, start_offsets(chunk_counts)) / chunk_counts
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss for each field. All documents must have the same chunk count."""
        num_docs, chunks_per_doc, _ = chunks.shape
        windows = np.lib.stride_tricks.sliding_window_view(
            chunks.reshape(-1, CHUNK_BYTES), FILTER_BYTES, axis=1
        )
        responses = sum(
            weights.take(windows[:, :, offset], axis=0)
            for offset, weights in enumerate(self.filters)
        )
        max_positions = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, max_positions[:, None], axis=1)[:, 0]
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(num_docs, chunks_per_doc).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            (sigmoid(logits) - labels) / (num_docs * chunks_per_doc), chunks_per_doc
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_filters = np.zeros_like(self.filters)
        max_windows = windows[np.arange(len(windows))[:, None], max_positions]
        weight_idx = (np.arange(FILTER_BYTES), max_windows, np.arange(FILTERS)[:, None])
        np.add.at(
            grad_filters,
            weight_idx,
            (grad_hidden @ self.hidden.T).astype(grad_filters.dtype)[:, :, None],
        )
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        ]

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        # Process one position at a time across all chunks to keep the working set in the CPU cache.
        columns = np.ascontiguousarray(chunks.T, np.intp)
        pooled = np.full((len(chunks), FILTERS), -np.inf, self.filters.dtype)
        for position in range(CHUNK_BYTES - FILTER_BYTES + 1):
            response = self.filters[0].take(columns[position], axis=0)
            for offset in range(1, FILTER_BYTES):
                response += self.filters[offset].take(
                    columns[position + offset], axis=0
                )
            np.maximum(pooled, response, out=pooled)
        return pooled

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8192,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the network on the texts of ``docs`` and on ``labels`` (``doc_id`` and ``quality``, 0 or 1).

    Training uses at most ``max_documents`` labelled rows, sampled by hash. Each of the ``steps`` samples a mini-batch
    of these documents and resamples chunks from their full text, regardless of length. Only the sampled chunks are
    collected to the driver, 16 KiB per step. The model does not depend on row order or partitioning.

    Null ids and labels other than 0 or 1 are ignored, rows are deduplicated by id, and conflicting labels resolve
    to 0. If either class is missing, the model predicts the smoothed proportion of label 1 for every text, which is
    0.5 when there are no labels.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sampled_df = (
        valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_documents)
    )
    sample = sampled_df.toArrow().sort_by("doc_id")
    ids = sample["doc_id"].to_numpy()
    sample_labels = sample["label"].to_numpy()

    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    ids_by_class = [ids[sample_labels == label] for label in (0, 1)]
    if all(map(len, ids_by_class)):
        batch_ids = np.hstack(
            [
                rng.choice(class_ids, (steps, _BATCH_DOCUMENTS_PER_LABEL))
                for class_ids in ids_by_class
            ]
        )
        batches = iter(_sample_chunks(docs, batch_ids, rng))
        batch_labels = np.repeat([0, 1], _BATCH_DOCUMENTS_PER_LABEL)
        weights = list(vars(model).values())
        minimize(
            weights,
            lambda: model.gradients(next(batches), batch_labels),
            steps,
            _LEARNING_RATE,
        )
    # Batches are class-balanced so that rare low-quality text is learned too. Restore the true class prior.
    model.output_bias[0] += prior_logit(sample_labels)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability of label 1 given the full ``text``.

    Each row is scored independently, regardless of its other columns. Null text is scored as an empty string.
    """
    return docs.withColumn("score", _make_scoring_udf(model)(utf8_text()))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score`` under :func:`score_quality`, with their columns unchanged."""
    return docs.filter(_make_scoring_udf(model)(utf8_text()) >= min_score)


def _make_scoring_udf(model: QualityModel):
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text", 2**20)
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *[model.probabilities(batch["text"]) for batch in batches],
                ]
            )
        )

    return F.arrow_udf(score, "double")


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks with just enough overlap for every ``FILTER_BYTES``-byte window to fit in one chunk."""
    return covering_windows(
        *text_bytes(texts), CHUNK_BYTES, CHUNK_BYTES - FILTER_BYTES + 1, PADDING
    )[:2]


def _sample_chunks(
    docs: DataFrame, ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``_BATCH_CHUNKS_PER_DOCUMENT`` random chunks from the full document text for each entry of ``ids``."""
    relative_positions = rng.random((ids.size, _BATCH_CHUNKS_PER_DOCUMENT))
    unique_ids, inverse_idx = np.unique(ids.ravel(), return_inverse=True)
    indices_by_doc = [
        indices for _, (indices,) in split_by(inverse_idx, [np.arange(ids.size)])
    ]
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": unique_ids, "number": np.arange(len(unique_ids))})
    )
    matched_df = docs.select(doc_id(), utf8_text()).join(F.broadcast(ids_df), "doc_id")
    texts_df = matched_df.groupBy("number").agg(F.min("text").alias("text"))

    def extract_chunks(batch: pa.RecordBatch) -> Columns:
        chunks, chunk_counts = _split_into_chunks(batch["text"])
        chunks_by_doc = zip(
            batch["number"].to_pylist(), np.split(chunks, np.cumsum(chunk_counts))
        )
        return batch["number"], [
            doc_chunks[
                (relative_positions[indices_by_doc[i]] * len(doc_chunks)).astype(int)
            ].tobytes()
            for i, doc_chunks in chunks_by_doc
        ]

    sampled_chunks = np.empty((*relative_positions.shape, CHUNK_BYTES), np.uint8)
    for doc_idx, chunks in map_slices(
        texts_df, extract_chunks, "number long, chunks binary"
    ).collect():
        sampled_chunks[indices_by_doc[doc_idx]] = np.frombuffer(
            chunks, np.uint8
        ).reshape(-1, *sampled_chunks.shape[1:])
    return sampled_chunks.reshape(*ids.shape, *sampled_chunks.shape[1:])


def _init_model(rng: np.random.Generator) -> QualityModel:
    return QualityModel(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
