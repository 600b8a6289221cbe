"""Allow or block URLs using explicit rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.text import ascii_lower
from trailgauge.llm.support.arrays import sequence_indices
from trailgauge.llm.support.tasks import slice_batches
from trailgauge.llm.support.text import character_shingles
from trailgauge.llm.support.training import minimize, prior_logit, sigmoid

ALLOW, BLOCK = "allow", "block"
NGRAM_WIDTHS = (3, 4, 5, 6)
FEATURES = 2**18

_LEARNING_RATE = 0.3
_WEIGHT_PENALTY = 1e-5


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per hashed n-gram of an address (a URL's host followed by its path)."""

    weights: np.ndarray
    bias: np.ndarray

    def block_probabilities(self, addresses: Sequence[str]) -> np.ndarray:
        return self.apply(*_extract_features(addresses))

    def apply(
        self, rows: np.ndarray, columns: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        return sigmoid(np.bincount(rows, self.weights[columns]) * scales + self.bias)


def apply_url_rules(urls: DataFrame, rules: Iterable[UrlRule] = ()) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the longest matching ``rule`` and its ``verdict``, or nulls.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path continues to ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. Ties on rule length go to the longer host, then to
    the blocking rule. The rules are compiled into a single expression, so use at most a few hundred.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        F.coalesce(F.regexp_extract("url", url_pattern, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = urls.withColumns({"host": ascii_lower(host), "path": path})
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(
                *[F.when(_matches_rule(rule), rule.name) for rule in ranked],
                null_string,
            ),
            "verdict": F.coalesce(
                *[F.when(_matches_rule(rule), rule.verdict) for rule in ranked],
                null_string,
            ),
        }
    )


def starter_labels(spark: SparkSession) -> DataFrame:
    """Load a small training set of ``url`` and ``verdict`` for teams that have no labelled URLs yet.

    The URLs are synthetic and use reserved domains. Blocked ones are typical of spam, gambling, piracy and phishing.
    """
    with resources.files(__package__).joinpath("starter_url_labels.csv").open(
        encoding="utf-8"
    ) as file:
        return spark.createDataFrame(pa.Table.from_pylist(list(csv.DictReader(file))))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 5000,
    max_example_chars: int = 512,
    steps: int = 100,
) -> UrlModel:
    """Fit the regression to a table of ``url`` and ``verdict`` (``allow`` or ``block``; other rows are ignored).

    Training uses at most ``max_examples`` distinct examples, sampled by hash from those whose address has at most
    ``max_example_chars`` characters. With no examples, the model gives every URL a probability of 0.5.
    """
    verdict = F.col("verdict")
    valid = labelled.filter(verdict.isin(ALLOW, BLOCK)).select(
        "url", (verdict == BLOCK).alias("label")
    )
    examples = apply_url_rules(valid).select(_address().alias("address"), "label")
    eligible = examples.filter(F.length("address") <= max_example_chars).distinct()
    sample = (
        eligible.orderBy(F.xxhash64("address"), "address", "label")
        .limit(max_examples)
        .collect()
    )
    labels = np.array([row.label for row in sample], float)
    model = UrlModel(np.zeros(FEATURES), np.array([prior_logit(labels)]))
    if sample:
        rows, columns, scales = _extract_features([row.address for row in sample])

        def compute_gradients() -> list[np.ndarray]:
            errors = (model.apply(rows, columns, scales) - labels) / len(labels)
            weight_grad = (
                np.bincount(columns, (errors * scales)[rows], FEATURES)
                + _WEIGHT_PENALTY * model.weights
            )
            return [weight_grad, errors.sum(keepdims=True)]

        minimize([model.weights, model.bias], compute_gradients, steps, _LEARNING_RATE)
    return model


def classify_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    max_score: float = 0.5,
) -> DataFrame:
    """Add the :func:`apply_url_rules` columns and the model's ``block_score``, overwriting columns of the same name.

    If no rule matches, ``verdict`` is ``block`` when the score exceeds ``max_score`` and ``allow`` otherwise. Each row
    is scored independently on its full address, which is empty for a null or malformed URL. No shuffle is required.
    """

    def score(addresses: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"address": addresses})], "address", 2**18
        )
        scores = [
            model.block_probabilities(batch["address"].to_pylist()) for batch in batches
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    scored = apply_url_rules(urls, rules).withColumn(
        "block_score", F.arrow_udf(score, "double")(_address())
    )
    model_verdict = F.when(F.col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _address() -> Column:
    return F.make_valid_utf8(F.concat("host", "path"))


def _extract_features(
    addresses: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse row and column index of each n-gram, and a per-row scale that normalizes for address length."""
    anchored = [f"^{address}$" for address in addresses]
    hashes, counts = zip(
        *[character_shingles(anchored, width) for width in NGRAM_WIDTHS]
    )
    columns = (np.concatenate(hashes) % FEATURES).astype(np.intp)
    return (
        np.concatenate([sequence_indices(count) for count in counts]),
        columns,
        sum(counts) ** -0.5,
    )
