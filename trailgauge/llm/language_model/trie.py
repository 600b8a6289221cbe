"""One shard of an n-gram model: interpolated Kneser-Ney probabilities in a trie of Elias-Fano encoded levels.

The trie is keyed by context, most recent word first. Each context stores its back-off weight and points to the words
observed after it, with their smoothed probabilities. All weights are in log space, quantised to about ten bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trailgauge.llm.language_model.elias_fano import EliasFano, PackedIntegers
from trailgauge.llm.support import task_files

# Steps per power of ten. All shards share this scale, so scores are integer sums independent of summation order.
QUANTISATION_STEPS = 128


def quantise(weights: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(weights) * QUANTISATION_STEPS).astype(np.int64)


def factorize_pairs(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign integer codes to the distinct pairs in sorted order. Return each row's code and one row index per code."""
    keys = parents * (words.max(initial=0) + 1) + words
    row_bits = len(words).bit_length()
    if int(keys.max(initial=0)).bit_length() + row_bits <= 64:
        # Sorting keys with the row index packed into their low bits is faster than argsort.
        packed_keys = np.sort((keys << row_bits | np.arange(len(keys))).view(np.uint64))
        order = packed_keys.view(np.int64) & (2**row_bits - 1)
    else:
        order = np.argsort(keys)
    is_new_key = np.diff(keys[order], prepend=-1) != 0
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_new_key) - 1
    return codes, order[is_new_key]


@dataclass(frozen=True)
class TrieLevel:
    """One level of the trie. The children of parent node ``p`` are stored between pointers ``p`` and ``p + 1``.

    Each child's word id is stored as an offset from the last value before its parent's range, which makes the whole
    level a single monotonically increasing sequence.
    """

    pointers: EliasFano
    words: EliasFano
    weights: PackedIntegers

    @classmethod
    def of(
        cls,
        num_parents: int,
        parents: np.ndarray,
        words: np.ndarray,
        weights: np.ndarray,
    ) -> TrieLevel:
        is_first_child = np.diff(parents, prepend=-1) > 0
        deltas = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        pointers = np.searchsorted(parents, np.arange(num_parents + 1))
        prefix_sums = np.append(0, np.cumsum(deltas))
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(prefix_sums),
            PackedIntegers.of(quantise(weights)),
        )

    @classmethod
    def from_sections(cls, sections: Iterator[np.ndarray]) -> TrieLevel:
        return cls(
            *[
                codec.from_sections(sections)
                for codec in (EliasFano, EliasFano, PackedIntegers)
            ]
        )

    def sections(self) -> list[np.ndarray]:
        return [
            *self.pointers.sections(),
            *self.words.sections(),
            *self.weights.sections(),
        ]

    def find(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each (parent, word) pair. Return a mask of the matches and the indices of the matching children."""
        # Search each distinct pair only once, in storage order.
        codes, unique_rows = factorize_pairs(parents, words)
        start = self.pointers[parents[unique_rows]]
        end = self.pointers[parents[unique_rows] + 1]
        targets = self.words[start] + words[unique_rows] + 1
        positions = np.minimum(self.words.successor(targets), end)
        found = (self.words[positions] == targets)[codes]
        return found, positions[codes[found]] - 1


@dataclass(frozen=True)
class Trie:
    """An n-gram trie with one context level and one next-word level for each context length."""

    depths: list[tuple[TrieLevel, TrieLevel]]

    @classmethod
    def estimate(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        cell_mass: np.ndarray,
        unigram_probs: np.ndarray,
        scale_factors: np.ndarray,
        discount: float,
    ) -> Trie:
        """Build a trie by smoothing the ``counts`` of distinct n-grams.

        ``ngrams`` has one row per context position and a final row for the predicted word. The other arrays have one
        value per n-gram. A shard may hold only some of the words that can follow a context, and ``cell_mass`` is their
        total probability in that context. ``scale_factors`` rescales the context-free ``unigram_probs`` to that mass.
        """
        *contexts, words = ngrams
        level_indices = []
        nodes = np.zeros(len(words), np.int64)
        for context in contexts:
            parents, (nodes, node_rows) = nodes, factorize_pairs(nodes, context)
            edges, edge_rows = factorize_pairs(nodes, words)
            level_indices.append(
                (parents[node_rows], node_rows, nodes[edge_rows], edges, edge_rows)
            )

        depths = []
        lower_order_probs = unigram_probs * scale_factors
        num_parents = 1
        for depth, (parents, node_rows, edge_parents, edges, edge_rows) in enumerate(
            level_indices
        ):
            # Lower orders use continuation counts: the number of distinct longer contexts in which a word was seen.
            is_highest_order = depth == len(level_indices) - 1
            edge_counts = (
                counts[edge_rows]
                if is_highest_order
                else np.bincount(edges[level_indices[depth + 1][-1]])
            )
            totals = np.bincount(edge_parents, edge_counts)
            back_off = discount * np.bincount(edge_parents) / totals
            smoothed = (
                cell_mass[edge_rows] * (edge_counts - discount) / totals[edge_parents]
                + back_off[edge_parents] * lower_order_probs[edge_rows]
            )
            if depth == 0:
                back_off *= scale_factors[node_rows]
            context_level = TrieLevel.of(
                num_parents, parents, contexts[depth][node_rows], back_off
            )
            lower_order_probs = smoothed[edges]
            num_parents = len(node_rows)
            depths.append(
                (
                    context_level,
                    TrieLevel.of(num_parents, edge_parents, words[edge_rows], smoothed),
                )
            )
        return cls(depths)

    @classmethod
    def open(cls, path: str) -> Trie:
        """Memory-map a saved trie. Its levels are read in place, without copying."""
        data = np.frombuffer(task_files.memory_map(path), np.uint8)
        num_depths, num_sections = data[:16].view("<i8")
        header, body = np.split(data[16:], [8 * num_sections])
        sections = iter(np.split(body, header.view("<i8")))
        return cls(
            [
                (TrieLevel.from_sections(sections), TrieLevel.from_sections(sections))
                for _ in range(num_depths)
            ]
        )

    def save(self, path: str) -> int:
        """Write a header (depth count, section count, end offsets) and the sections. Return the size in bytes."""
        sections = [
            section
            for levels in self.depths
            for level in levels
            for section in level.sections()
        ]
        header = np.array(
            [
                len(self.depths),
                len(sections),
                *np.cumsum([len(section) for section in sections]),
            ],
            "<i8",
        )
        with task_files.creating(path) as file:
            return sum(
                file.write(section.data)
                for section in [header.view(np.uint8), *sections]
            )

    def score(
        self, ngrams: np.ndarray, unigram_scores: np.ndarray, default_scores: np.ndarray
    ) -> np.ndarray:
        """Return the quantised log probability of each n-gram's last word given its context.

        Back-off ends at ``unigram_scores``. If even the most recent context word is missing, use ``default_scores``.
        """
        *contexts, words = ngrams
        scores = default_scores.copy()
        lower_order_scores = unigram_scores
        rows = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        for context, (context_level, word_level) in zip(
            contexts, self.depths, strict=True
        ):
            found, nodes = context_level.find(nodes, context[rows])
            rows = rows[found]
            scores[rows] = lower_order_scores[rows] + context_level.weights[nodes]
            found, edges = word_level.find(nodes, words[rows])
            scores[rows[found]] = word_level.weights[edges]
            lower_order_scores = scores
        return scores
