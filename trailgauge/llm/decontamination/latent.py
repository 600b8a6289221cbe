"""Latent semantic analysis of TF-IDF passages using two-pass randomized SVD (Halko, Martinsson and Tropp 2011).

The matrix has one row per corpus or benchmark passage and one column per benchmark word, since other words cannot
increase a passage's similarity to an item. It is never materialized. Each pass streams the corpus once and returns an
aggregate whose size depends only on the benchmark.

IDF is computed over the benchmark only. A corpus-level IDF would downweight a leak's words with every duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailgauge.llm.support.arrays import covering_windows, sequence_indices, mix64
from trailgauge.llm.support.tasks import Batches, slice_batches, sum_over_tasks
from trailgauge.llm.support.text import split_words, text_bytes

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16

# (UTF-8 prefix, character width in bytes) for Latin-1, general and CJK punctuation and spaces.
_MULTIBYTE_SEPARATORS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Scripts without spaces between words. The first pattern covers phonetic scripts; the second adds Chinese characters.
_UNSPACED_LETTERS = (
    r"\p{Hiragana}\p{Katakana}ーｰﾞﾟ\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)
_UNSPACED_CHARACTER = rf"[\p{{Han}}{_UNSPACED_LETTERS}]\p{{M}}*"
# Punctuation used by those scripts, plus full-width ASCII punctuation.
_UNSPACED_SEPARATOR = "[・！-／：-＠［-｀｛-･๏๚๛။၊។-៖་-༒]"
# IDF is unreliable with few items, so smaller benchmarks are weighted as if padded to this size with unrelated items.
_MIN_IDF_ITEMS = 100
_OVERSAMPLING = 32
_PASSAGE_BATCH_SIZE = 256
_SLICE_BYTES = 2**21


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and punctuation, returning the lowercase words and the word count per text."""
    data, lengths = text_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        bytearray(data).translate(_ASCII_SEPARATORS_TO_SPACE), np.uint8
    )
    for prefix, width in _MULTIBYTE_SEPARATORS:
        starts = np.flatnonzero(data == prefix[0])
        normalized[
            starts[data[starts + len(prefix) - 1] == prefix[-1], None]
            + np.arange(width)
        ] = ord(" ")
    return split_words(normalized, lengths)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize like :func:`words_of`, but split unspaced scripts into single characters with their combining marks."""
    data, lengths = text_bytes(texts)
    # The regexes are expensive, so only run them on texts containing a UTF-8 lead byte of such a character.
    has_unspaced = np.zeros(len(texts), bool)
    has_unspaced[
        np.searchsorted(
            np.cumsum(lengths), np.flatnonzero((data >= 0xE0) & (data != 0xE2)), "right"
        )
    ] = True
    if has_unspaced.any():
        normalized = pc.replace_substring_regex(
            texts.filter(has_unspaced), _UNSPACED_SEPARATOR, " "
        )
        texts = pc.replace_with_mask(
            texts,
            has_unspaced,
            pc.replace_substring_regex(normalized, _UNSPACED_CHARACTER, r" \0 "),
        )
    return words_of(texts)


def unspaced_letter_mask(tokens: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that are kana or letters of an unspaced script rather than whole words."""
    return pc.match_substring_regex(
        tokens.cast(pa.string()), f"^[{_UNSPACED_LETTERS}]"
    ).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Passages:
    """A batch of texts encoded as ``terms`` and split into overlapping ``windows``, each with a text index and offset.

    A term is a vocabulary index, with ``len(vocabulary)`` reserved for out-of-vocabulary words and padding. Terms are
    deduplicated within each window, so that a heavily repeated word cannot mask an adjacent leak.
    """

    terms: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Passages:
        words, lengths = split_tokens(texts)
        terms = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
        windows, counts, offsets = covering_windows(
            terms, lengths, PASSAGE_WORDS, PASSAGE_STRIDE, len(vocabulary)
        )
        windows.sort(axis=1)
        windows[:, 1:][windows[:, 1:] == windows[:, :-1]] = len(vocabulary)
        return cls(terms, lengths, windows, sequence_indices(counts), offsets)

    def times(self, term_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Multiply the passage term counts by ``term_matrix``, yielding ``_PASSAGE_BATCH_SIZE`` rows at a time."""
        for start in range(0, len(self.windows), _PASSAGE_BATCH_SIZE):
            first_column, *other_columns = self.windows[
                start : start + _PASSAGE_BATCH_SIZE
            ].T.astype(np.intp, order="C")
            product = term_matrix.take(first_column, axis=0)
            for terms in other_columns:
                product += term_matrix.take(terms, axis=0)
            yield product

    def idf(self) -> np.ndarray:
        """Return each term's IDF over the distinct texts, then 0 for padding. Every term must occur in some text."""
        term_sets = {
            frozenset(terms.tolist())
            for terms in np.split(self.terms, np.cumsum(self.lengths)[:-1])
        }
        doc_frequencies = np.bincount([term for terms in term_sets for term in terms])
        return np.append(
            np.log((max(len(term_sets), _MIN_IDF_ITEMS) + 1) / doc_frequencies), 0
        )


@dataclass(frozen=True)
class LatentSpace:
    """Each term's IDF over the benchmark items and its IDF-weighted latent vector."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield batches of L2-normalized passage embeddings. Passages with no benchmark words get the zero vector."""
        for vectors in passages.times(self.term_vectors):
            yield vectors / np.maximum(
                np.linalg.norm(vectors, axis=1, keepdims=True),
                np.finfo(np.float32).tiny,
            )

    def shared_weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the total IDF of the terms shared by each pair of corresponding rows in two window matrices."""
        merged = np.sort(np.hstack([left, right]), axis=1)
        # Padding also shows up as a duplicate, but its weight is zero.
        shared_terms = np.where(
            merged[:, 1:] == merged[:, :-1], merged[:, 1:], len(self.idf) - 1
        )
        return self.idf.take(shared_terms).sum(axis=1)


def fit_latent_space(
    texts_df: DataFrame,
    vocabulary: pa.Array,
    item_passages: Passages,
    rank: int,
    seed: int,
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors over all of ``texts_df`` (``seed``, ``text``) and ``item_passages``.

    Rows of a large corpus are downweighted to the benchmark's total weight so that they do not dominate the fit.
    """
    num_terms = len(vocabulary) + 1
    sketch_width = rank + _OVERSAMPLING

    def compute_partition_sketch(batches: Batches) -> np.ndarray:
        # The test matrix has one random sign per passage. IDF weighting is deferred, as it only scales the columns.
        sums = np.zeros(num_terms * sketch_width)
        num_passages = 0
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            passages = Passages.of(batch["text"], vocabulary)
            hashes = (
                mix64(batch["seed"].to_numpy()[passages.owners] + passages.offsets)
                >> np.uint64(1)
            ).astype(int)
            flat_indices = (
                passages.windows * sketch_width + (hashes // 2 % sketch_width)[:, None]
            )
            sums += np.bincount(
                flat_indices.ravel(),
                (hashes % 2 * 2.0 - 1).repeat(PASSAGE_WORDS),
                len(sums),
            )
            num_passages += len(passages.windows)
        return np.append(sums, num_passages)

    sketch_totals = sum_over_tasks(
        texts_df, compute_partition_sketch, (num_terms * sketch_width + 1,)
    )
    corpus_weight = len(item_passages.windows) / max(
        sketch_totals[-1], len(item_passages.windows)
    )
    idf = item_passages.idf()

    sketch = sketch_totals[:-1].reshape(num_terms, sketch_width) * corpus_weight**0.5
    random_projection = np.random.default_rng(seed).normal(
        0, sketch_width**-0.5, (len(item_passages.windows), sketch_width)
    )
    for terms in item_passages.windows.T:
        np.add.at(sketch, terms, random_projection)
    basis = (idf[:, None] * np.linalg.qr(idf[:, None] * sketch).Q).astype(np.float32)

    def compute_gram(passages: Passages) -> np.ndarray:
        return sum((rows.T @ rows).astype(float) for rows in passages.times(basis))

    def compute_partition_gram(batches: Batches) -> np.ndarray:
        batch_grams = (
            compute_gram(Passages.of(batch["text"], vocabulary))
            for batch in slice_batches(batches, "text", _SLICE_BYTES)
        )
        return sum(batch_grams, np.zeros((basis.shape[1],) * 2))

    gram_matrix = compute_gram(item_passages) + corpus_weight * sum_over_tasks(
        texts_df, compute_partition_gram, (basis.shape[1],) * 2
    )
    return LatentSpace(
        idf,
        basis @ np.linalg.eigh(gram_matrix).eigenvectors[:, -rank:].astype(np.float32),
    )
