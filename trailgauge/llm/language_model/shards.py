"""Sharding scheme for the n-gram model, with per-shard estimation and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from trailgauge.llm.language_model.trie import Trie, factorize_pairs, quantise
from trailgauge.llm.language_model.vocabulary import Unigrams
from trailgauge.llm.support.arrays import start_offsets

_CELLS_PER_SHARD = 4


@dataclass(frozen=True)
class LanguageModelSettings:
    """Settings for the n-gram order, the Kneser-Ney discount, and the number of training tokens per shard.

    The n-grams are shuffled in ``passes`` sequential passes, so that only one pass uses shuffle storage at a time.
    The number of passes does not affect scores.
    """

    order: int = 3
    discount: float = 0.9
    tokens_per_shard: int = 2**19
    passes: int = 3

    def __post_init__(self) -> None:
        if self.order < 2 or self.passes < 1 or not 0 < self.discount < 1:
            raise ValueError(
                "the order must be at least 2, the passes at least 1 and the discount between 0 and 1"
            )


@dataclass(frozen=True)
class ShardedModel:
    """A model's storage location and the partitioning scheme that maps each n-gram to a trie.

    Each n-gram maps to a *cell* of its most recent context word, and cells are assigned to shards round-robin. Most
    words have one cell. Very frequent words have several, each covering an equal share of the possible next-word ids;
    the model then multiplies the probability of the cell by that of the word within the cell.
    """

    folder: str
    settings: LanguageModelSettings
    unigrams: Unigrams

    @property
    def shards(self) -> int:
        return self.unigrams.total // self.settings.tokens_per_shard + 1

    @property
    def ngram_schema(self) -> str:
        """DDL schema for the output of :meth:`ngrams`. Every word has a cell, so the largest cell id bounds all ids."""
        id_type = (
            "int" if self.unigrams.sizes @ self._cells_per_word <= 2**31 else "long"
        )
        names = [
            "cell",
            *[f"context_{lag}" for lag in range(2, self.settings.order)],
            "word",
        ]
        return ", ".join(f"{name} array<{id_type}>" for name in names)

    def trie_path(self, shard_id: int) -> str:
        return f"{self.folder}/tries/{shard_id}.trie"

    def ngrams(self, tokens: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Return each token's cell, earlier context words and own id. Documents are left-padded with end tokens."""
        shifted = [tokens]
        for _ in range(self.settings.order - 1):
            shifted.append(np.roll(shifted[-1], 1))
            shifted[-1][start_offsets(lengths)] = tokens[-1]
        ranks = np.minimum(shifted[1], len(self._extra_cells) - 1)
        cells = (
            shifted[1]
            + start_offsets(self._extra_cells)[ranks]
            + tokens % (self._extra_cells + 1)[ranks]
        )
        return [cells, *shifted[2:], tokens]

    def estimate(self, ngrams: np.ndarray, counts: np.ndarray) -> Trie:
        """Build a shard's trie from all of its distinct n-grams."""
        unigrams = self.unigrams
        cells, cell_indices = np.unique(ngrams[0], return_inverse=True)
        classes = self._classes_of_cells(cells)
        prior_mass = np.ones(len(cells))
        for index in np.flatnonzero(self._cells_per_word[classes] > 1):
            num_cells = self._cells_per_word[classes[index]]
            cell_offset = (cells[index] - self._first_cells[classes[index]]) % num_cells
            cumulative_id_counts = (
                np.append(unigrams.first_ids, unigrams.unknown_id + 1)
                - cell_offset
                + num_cells
                - 1
            ) // num_cells
            prior_mass[index] = np.diff(cumulative_id_counts) @ unigrams.probabilities
        cell_mass = (np.bincount(cell_indices, counts) + prior_mass) / (
            unigrams.counts[classes] + 1
        )
        unigram_probs = unigrams.probabilities[unigrams.classes(ngrams[-1])]
        scale_factors = (cell_mass / prior_mass)[cell_indices]
        return Trie.estimate(
            ngrams,
            counts,
            cell_mass[cell_indices],
            unigram_probs,
            scale_factors,
            self.settings.discount,
        )

    def score(self, trie: Trie, ngrams: np.ndarray) -> np.ndarray:
        """Return the quantised log probabilities of ``ngrams``, which must belong to the shard stored in ``trie``."""
        unigram_probs = self.unigrams.probabilities[self.unigrams.classes(ngrams[-1])]
        empty_cell_probs = unigram_probs / (
            self.unigrams.counts[self._classes_of_cells(ngrams[0])] + 1
        )
        return trie.score(ngrams, quantise(unigram_probs), quantise(empty_cell_probs))

    @cached_property
    def _cells_per_word(self) -> np.ndarray:
        return (
            self.unigrams.counts * _CELLS_PER_SHARD // self.settings.tokens_per_shard
            + 1
        )

    @cached_property
    def _extra_cells(self) -> np.ndarray:
        """Extra cell count by word id. Multi-cell words have the lowest ids; a trailing 0 covers all other words."""
        is_multi_cell = self._cells_per_word > 1
        return np.append(
            (self._cells_per_word[is_multi_cell] - 1).repeat(
                self.unigrams.sizes[is_multi_cell]
            ),
            0,
        )

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return start_offsets(self.unigrams.sizes * self._cells_per_word)

    def _classes_of_cells(self, cells: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_cells, cells, side="right") - 1


def sum_ngram_counts(
    ngrams: list[np.ndarray], counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct n-grams as columns, followed by a column of their total counts."""
    codes = ngrams[0]
    for words in ngrams[1:]:
        codes, unique_rows = factorize_pairs(codes, words)
    return [
        *[column[unique_rows] for column in ngrams],
        np.bincount(codes, counts).astype(np.int64),
    ]
