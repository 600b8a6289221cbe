"""Map words to ids using a vocabulary too large for a single machine.

The corpus is processed in blocks of documents. Each block is dictionary-encoded, and only its distinct words are joined
to the vocabulary, so even the most frequent word contributes only one row per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailgauge.llm.language_model.packing import pack, unpack
from trailgauge.llm.support.arrays import to_list_array, start_offsets
from trailgauge.llm.support.documents import doc_id, utf8_text
from trailgauge.llm.support.ranking import uniform, with_position
from trailgauge.llm.support.steps import materialize_step, temporary_step
from trailgauge.llm.support.tasks import Columns, map_slices
from trailgauge.llm.support.text import split_words, text_bytes

# End-of-document token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""
PSEUDO_COUNT = 0.5
BLOCK_BYTES = 2**23

VOCABULARY_SCHEMA = "word binary, id long"
_BLOCK_SCHEMA = (
    "doc_id array<long>, learned array<boolean>, n_tokens array<long>, tokens binary"
)


@dataclass(frozen=True)
class Unigrams:
    """Unigram frequency classes: the number of distinct words with each count, in descending order of count.

    Ids are assigned in the same order, so a word's id determines its count. ``N`` tokens have fewer than ``sqrt(2 N)``
    distinct counts, which is small enough to send to every task. The last class has count 0 and holds the single id
    shared by all out-of-vocabulary words.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def unknown_id(self) -> int:
        return int(self.sizes.sum()) - 1

    @property
    def first_ids(self) -> np.ndarray:
        return start_offsets(self.sizes)

    @property
    def probabilities(self) -> np.ndarray:
        """The smoothed probability of a single token in each frequency class."""
        return (self.counts + PSEUDO_COUNT) / (
            self.total + PSEUDO_COUNT * self.sizes.sum()
        )

    def classes(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1


def tokenize(docs: DataFrame, train_filter: Column) -> DataFrame:
    """Return one row per ``block``, with ``tokens`` as indices into ``words`` and the words' training ``counts``.

    Block ids are nondeterministic, so the result must be materialized before use.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        data, lengths = text_bytes(batch["text"])
        words, word_counts = split_words(
            np.frombuffer(data.tobytes().lower(), np.uint8), lengths
        )
        encoded = words.dictionary_encode()
        dictionary = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
        tokens = np.insert(
            encoded.indices.to_numpy(), np.cumsum(word_counts), len(dictionary) - 1
        )
        train_mask = (
            batch["learned"].to_numpy(zero_copy_only=False).repeat(word_counts + 1)
        )
        counts = np.bincount(tokens[train_mask], minlength=len(dictionary))
        doc_columns = [batch["doc_id"], batch["learned"], word_counts + 1]
        return (
            *map(_to_single_list_array, doc_columns),
            [pack([tokens])],
            _to_single_list_array(dictionary),
            _to_single_list_array(counts),
        )

    texts_df = docs.select(
        doc_id(), F.coalesce(train_filter, F.lit(False)).alias("learned"), utf8_text()
    )
    schema = f"{_BLOCK_SCHEMA}, words array<binary>, counts array<long>"
    blocks_df = map_slices(texts_df, tokenize_batch, schema, max_bytes=BLOCK_BYTES)
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def build_vocabulary(blocks_df: DataFrame, path: str) -> Unigrams:
    """Assign an ``id`` to every ``word`` in the training documents and write the mapping to ``path``."""
    block_counts_df = (
        blocks_df.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .where("count > 0")
    )
    with temporary_step(
        block_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    ) as word_counts_df:
        classes = sorted(
            word_counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        unigrams = Unigrams(*np.array([*classes, (0, 1)]).T)
        first_ids_df = blocks_df.sparkSession.createDataFrame(
            pa.table({"count": unigrams.counts, "first": unigrams.first_ids})
        )
        keyed_df = word_counts_df.join(F.broadcast(first_ids_df), "count").withColumn(
            "draw", uniform("word")
        )
        ranked_df = with_position(keyed_df, ["count"], "draw", ties=["word"])
        materialize_step(
            ranked_df.select("word", (F.col("first") + F.col("position")).alias("id")),
            path,
        )
    return unigrams


def encode(
    blocks_df: DataFrame, vocabulary_df: DataFrame, unigrams: Unigrams
) -> DataFrame:
    """Map each block's ``tokens`` to vocabulary ids, and add ``n_known`` and the unigram ``base_score`` per document."""
    schema = (
        f"block long, {_BLOCK_SCHEMA}, n_known array<long>, base_score array<double>"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def encode_block(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        (tokens,) = unpack(block["tokens"][0].as_py())
        ids = np.full(tokens.max() + 1, unigrams.unknown_id)
        ids[id_lookup["position"].to_numpy()] = id_lookup["id"].to_numpy()
        classes = unigrams.classes(ids)
        starts = start_offsets(block["n_tokens"][0].values.to_numpy())
        n_known = np.add.reduceat((unigrams.counts[classes] > 0)[tokens], starts)
        base_scores = np.add.reduceat(
            np.log10(unigrams.probabilities)[classes][tokens], starts
        )
        new_columns = [
            [pack([ids[tokens]])],
            _to_single_list_array(n_known),
            _to_single_list_array(base_scores),
        ]
        return pa.table(
            [*block.drop_columns("tokens").columns, *new_columns], schema=arrow_schema
        )

    words_df = blocks_df.select(
        "block", F.posexplode("words").alias("position", "word")
    )
    # A left join prevents the optimizer from broadcasting the exploded words, whose row count it underestimates.
    id_lookup_df = (
        words_df.join(vocabulary_df, "word", "left")
        .fillna({"id": unigrams.unknown_id})
        .drop("word")
    )
    # Both sides of the cogroup derive from the same DataFrame, so aliases are needed to disambiguate their columns.
    tokens_df = blocks_df.select(
        *[
            F.col(name).alias(name)
            for name in ("block", "doc_id", "learned", "n_tokens", "tokens")
        ]
    )
    return (
        tokens_df.groupBy("block")
        .cogroup(id_lookup_df.groupBy("block"))
        .applyInArrow(encode_block, schema)
    )


def _to_single_list_array(values) -> pa.ListArray:
    return to_list_array(values, [len(values)])
