"""Lexical overlap checks that determine whether a span of a document leaks a benchmark item."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

LETTERS_PER_WORD = 3


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for the three contamination rules, evaluated over windows of twice the item's length.

    ``subsequence``: the document contains ``min_share`` of the item's words in order, with gaps allowed.
    ``answer``: it contains that many words in any order, plus the item's answer verbatim.
    ``excerpt``: it contains ``excerpt_words`` consecutive words of the item.

    The first two also require ``min_content`` of the item's IDF weight, so that common words alone cannot match, and
    at least ``min_matched_words`` words (all of them for a shorter item). IDF is computed over the benchmark items, so
    it does not depend on how often a leak is duplicated. An item without an answer is treated as a completion task,
    with its last ``ending_words`` words as the answer. Items shorter than ``min_item_words`` never match, because
    their matches are indistinguishable from chance.

    Scripts without spaces are compared character by character. For the weights and word counts above, one Chinese
    character counts as a word, as do ``LETTERS_PER_WORD`` kana or letters of a script such as Thai.
    """

    min_share: float = 0.6
    min_content: float = 0.5
    min_matched_words: int = 8
    excerpt_words: int = 13
    ending_words: int = 3
    min_item_words: int = 4


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item and its optional answer as term id sequences, with the IDF weight of each term.

    ``letters`` holds the terms that are single letters of an unspaced script rather than whole words.
    """

    item_id: int | None
    terms: tuple[int, ...]
    answer: tuple[int, ...]
    weights: Mapping[int, float] = field(default_factory=dict)
    letters: frozenset[int] = frozenset()

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the longest common subsequence length, using a bit-parallel algorithm (Crochemore et al. 2001)."""
        unmatched = full_mask = (1 << len(self.terms)) - 1
        for word in words:
            matches = unmatched & self._positions.get(word, 0)
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return len(self.terms) - unmatched.bit_count()

    def judge(
        self, words: Sequence[int], rules: ContaminationRules
    ) -> tuple[float, str] | None:
        """Return the fraction of the item found in order in ``words`` and the matching rule, or ``None`` if clean."""
        item_length = len(self.terms)
        min_matches = max(
            math.ceil(rules.min_share * item_length),
            self._span(self.terms, rules.min_matched_words),
        )
        matches = []
        if self._has_content(words, rules):
            for start in range(
                0, max(len(words) - item_length, 1), -(-item_length // 2)
            ):
                window = words[start : start + 2 * item_length]
                if not self._has_content(window, rules):
                    continue
                lcs_length = self.common_subsequence(window)
                if lcs_length >= min_matches:
                    matches.append((lcs_length / item_length, "subsequence"))
                elif self._in_any_order(window) >= min_matches:
                    answer = (
                        self.answer
                        or self.terms[
                            -self._span(self.terms[::-1], rules.ending_words) :
                        ]
                    )
                    if answer in _extract_ngrams(window, len(answer)):
                        matches.append((lcs_length / item_length, "answer"))
        if not matches and self._has_excerpt(words, rules.excerpt_words):
            matches.append((self.common_subsequence(words) / item_length, "excerpt"))
        return max(matches, default=None)

    @cached_property
    def _positions(self) -> dict[int, int]:
        masks = dict.fromkeys(self.terms, 0)
        for position, term in enumerate(self.terms):
            masks[term] |= 1 << position
        return masks

    @cached_property
    def _weight(self) -> float:
        return math.fsum(self.weights.values())

    def _sizes(self, terms: Sequence[int]) -> list[int]:
        """Return the size in letters of each prefix of ``terms``, starting with the empty prefix."""
        return list(
            accumulate(
                (1 if term in self.letters else LETTERS_PER_WORD for term in terms),
                initial=0,
            )
        )

    def _span(self, terms: Sequence[int], num_words: int) -> int:
        """Return the number of leading ``terms`` that make up ``num_words`` words, capped at ``len(terms)``."""
        return min(
            (
                bisect_left(self._sizes(terms), num_words * LETTERS_PER_WORD)
                if self.letters
                else num_words
            ),
            len(terms),
        )

    def _in_any_order(self, words: Sequence[int]) -> int:
        if self.letters:
            # Any text contains most letters of its script, so only count those in an n-gram shared with the item.
            item_ngrams = _extract_ngrams(self.terms, LETTERS_PER_WORD)
            starts = [
                i
                for i in range(len(words))
                if tuple(words[i : i + LETTERS_PER_WORD]) in item_ngrams
            ]
            matched_positions = {
                start + shift for start in starts for shift in range(LETTERS_PER_WORD)
            }
            words = [
                word
                for i, word in enumerate(words)
                if i in matched_positions or word not in self.letters
            ]
        return (Counter(words) & Counter(self.terms)).total()

    def _has_content(self, words: Sequence[int], rules: ContaminationRules) -> bool:
        return (
            math.fsum(map(self.weights.get, self.weights.keys() & words))
            >= rules.min_content * self._weight
        )

    def _has_excerpt(self, words: Sequence[int], excerpt_words: int) -> bool:
        # Cheap prefilter: few candidates have this many consecutive words from the item, even ignoring order.
        is_item_word = bytes(map(self._positions.__contains__, words))
        if b"\1" * excerpt_words not in is_item_word:
            return False
        prefix_sizes = self._sizes(self.terms)
        ends = [
            bisect_left(prefix_sizes, size + excerpt_words * LETTERS_PER_WORD)
            for size in prefix_sizes
        ]
        excerpts = {
            self.terms[start:end]
            for start, end in enumerate(ends)
            if end < len(prefix_sizes)
        }
        return any(
            not excerpts.isdisjoint(_extract_ngrams(words, n))
            for n in set(map(len, excerpts))
        )


def _extract_ngrams(words: Sequence[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*[words[shift:] for shift in range(n)]))
