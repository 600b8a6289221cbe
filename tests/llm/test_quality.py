"""Tests for the quality classifier: numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from trailgauge.llm import quality, queries

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def random_model():
    np_rng = np.random.default_rng(1)
    units = quality.HIDDEN_UNITS
    shapes = [
        (quality.FILTER_BYTES, 256, quality.FILTERS),
        (quality.FILTERS, units),
        units,
        units,
        1,
    ]
    return quality.QualityModel(*[np_rng.normal(0, 0.2, shape) for shape in shapes])


def reference_logit(model, chunk):
    padded = chunk.ljust(quality.CHUNK_BYTES, b"\xff")
    width = quality.FILTER_BYTES
    windows = [
        padded[start : start + width] for start in range(len(padded) - width + 1)
    ]
    pooled = np.max(
        [model.filters[range(width), list(window)].sum(axis=0) for window in windows],
        axis=0,
    )
    return (
        np.maximum(pooled @ model.hidden + model.hidden_bias, 0) @ model.output
        + model.output_bias[0]
    )


def test_forward_pass_matches_reference_implementation(random_model, rng):
    for length in (0, 1, 127, 128, 129, 252, 253, 700):
        text = random_text(rng, 200).encode()[:length]
        starts = {*range(0, length - 128, 125), max(length - 128, 0)}
        logit = np.mean(
            [
                reference_logit(random_model, text[start : start + 128])
                for start in starts
            ]
        )
        scores = random_model.probabilities(pa.array([b"before", text, b"after"]))
        assert scores[1] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(random_model):
    np_rng = np.random.default_rng(2)
    chunks = np_rng.integers(0, 255, (2, 2, quality.CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1])

    def compute_loss():
        logits = np.array(
            [
                np.mean(
                    [reference_logit(random_model, chunk.tobytes()) for chunk in doc]
                )
                for doc in chunks
            ]
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        vars(random_model).values(), random_model.gradients(chunks, labels), strict=True
    ):
        loss_before = compute_loss()
        perturbation = np_rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    result_df = queries.quality_scores(spark, sample_dir).join(
        queries.load_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(
        result_df.filter("held_out").select("quality", "predicted")
    )
    assert np.mean([predicted for label, predicted in rows if label == 1]) >= 0.97
    assert np.mean([predicted for label, predicted in rows if label == 0]) <= 0.2


def test_training_is_bounded_and_ignores_row_order_and_invalid_labels(spark, rng):
    # The low-quality texts are synthetic.
    rows = [
        (
            n,
            (
                random_text(rng, 60)
                if n % 2
                else "$$$ ".join(random_text(rng, 30).upper().split())
            ),
        )
        for n in range(40)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 40), (None, "no id"), rows[0]]
    labels_df = create_df(spark, [(n, n % 2) for n in range(46)], LABEL_SCHEMA)
    noisy_labels_df = labels_df.union(
        create_df(spark, [(None, 1), (1, None), (3, 7), (99, 1), (2, 1)], LABEL_SCHEMA)
    )
    options = {"max_documents": 30, "steps": 40}
    model = quality.train_quality_model(
        create_documents_df(spark, rows), labels_df, **options
    )
    retrained_model = quality.train_quality_model(
        with_conflicting_columns(create_documents_df(spark, rows[::-1])).repartition(3),
        noisy_labels_df,
        **options,
    )
    assert all(
        map(np.array_equal, vars(model).values(), vars(retrained_model).values())
    )

    clean_text = random_text(rng, 300)
    junk_text = "$$$ ".join(random_text(rng, 30_000).upper().split())
    assert (
        model.probabilities(pa.array([clean_text, clean_text + junk_text])) > 0.5
    ).tolist() == [True, False]


def test_training_samples_every_chunk_of_long_text(spark):
    # The texts are synthetic. Each of the negative example's 64 chunks has a unique marker byte at its centre.
    marker_bytes = list(range(32, 96))
    docs_df = create_documents_df(
        spark,
        [
            (
                0,
                "".join(chr(marker).center(125, "x") for marker in marker_bytes)
                + "xxx",
            ),
            (1, "x" * 8003),
        ],
    )
    labels_df = create_df(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)
    untrained_model = quality.train_quality_model(docs_df, labels_df.limit(0))
    model = quality.train_quality_model(docs_df, labels_df, steps=40)
    assert (model.filters != untrained_model.filters).any(axis=(0, 2))[
        marker_bytes
    ].sum() == len(marker_bytes)


def test_duplicate_documents_do_not_affect_training_sample(spark, rng):
    rows = [(n, random_text(rng, 30)) for n in range(10)]
    labels_df = create_df(spark, [(n, n % 2) for n in range(10)], LABEL_SCHEMA)
    options = {"max_documents": 10, "steps": 5}
    model = quality.train_quality_model(
        create_documents_df(spark, rows), labels_df, **options
    )
    retrained_model = quality.train_quality_model(
        create_documents_df(spark, rows + rows[:2] * 50), labels_df, **options
    )
    assert all(
        map(np.array_equal, vars(model).values(), vars(retrained_model).values())
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = quality.train_quality_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert_rows_equal(
        quality.score_quality(docs_df, model).select("score").distinct(), [(score,)]
    )


def test_scores_edge_case_rows_independently(spark, random_model, rng):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(rng, 200_000)]),
        (3, "one"),
        (None, "one"),
    ]
    scores = random_model.probabilities(
        pa.array([text or "" for _, text in rows])
    ).tolist()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored_df = quality.score_quality(docs_df, random_model).select("doc_id", "score")
    assert_rows_equal(
        scored_df, [(doc_id, score) for (doc_id, _), score in zip(rows, scores)]
    )

    threshold = (min(scores) + max(scores)) / 2
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row, score in zip(rows, scores)
        if score >= threshold
    ]
    assert_rows_equal(
        quality.filter_by_quality(docs_df, random_model, threshold), expected
    )
    assert_rows_equal(
        quality.score_quality(create_documents_df(spark, []), random_model), []
    )
