"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "su",
    "tav",
    "é",
    "or",
    "pli",
    "zu",
    "ben",
    "dra",
    "fi",
    "gu",
    "ñe",
    "wex",
]
COMMON_WORDS = ["the", "of", "and", "to", "in"]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    *[
        "row",
        "sort_id",
        "text_hash",
        "score",
        "fingerprint",
        "group",
        "node",
        "root",
        "line",
        "lines",
        "position",
    ],
    *[
        "positions",
        "removed",
        "block",
        "learned",
        "draw",
        "label",
        "stratum",
        "fraction",
        "item_id",
        "a.b",
    ],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "É\N{NO-BREAK SPACE}é\x1c𠀋 \0 x\x85y  z\n",
]


def words(rng: random.Random, count: int) -> list[str]:
    def random_word() -> str:
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )

    return [random_word() for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as a literal value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(components, 2):
        if b not in components[a] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
