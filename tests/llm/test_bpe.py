"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from trailgauge.llm import bpe, queries


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    entries = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def expected_digests(ids, text):
    return [
        hashlib.sha256(data).hexdigest()
        for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
    ]


@settings(max_examples=150)
@given(st.lists(st.text() | st.text("aab 's\n\t!!00é𠀋\x1c\x85\N{NO-BREAK SPACE}")))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_leftmost_pair_first_on_rank_tie():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aaab": 258,
        b"xyz": 300,
    }
    encoded = bpe.BytePairTokenizer(ranks).encode(
        [b"aaa", b"aaaaab", b"xyz", b"xyzx", b"\xff"]
    )
    assert encoded.to_pylist() == [[256, 97], [256, 258], [300], list(b"xyzx"), [255]]
    with pytest.raises(ValueError):
        bpe.BytePairTokenizer({b"a": 0})


@settings(max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), min_size=4, unique=True),
    st.text("ab", min_size=20, max_size=60),
    st.integers(1, 16),
)
def test_window_size_does_not_affect_ids_for_any_ranks(tokens, text, window_bytes):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    windowed_ids = bpe.BytePairTokenizer(ranks, window_bytes=window_bytes).encode(
        [text.encode()]
    )
    assert windowed_ids == bpe.BytePairTokenizer(ranks).encode([text.encode()])


def test_long_pretokens_match_tiktoken(rng, tokenizer, expected_ids):
    punctuation_runs = "".join(
        rng.choice("=-*.") * rng.randint(1, 400) for _ in range(30)
    )
    unspaced_texts = [
        "".join(rng.choices(alphabet, k=10_000))
        for alphabet in ("ACGT", "的一是不了人我在𠀋")
    ]
    texts = [
        punctuation_runs,
        *unspaced_texts,
        *[f" {unit * 10_000}" for unit in ("=", "ha", "0", "\n")],
    ]
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_merge_matrix_width_is_bounded_for_megabyte_pretokens(
    rng, tokenizer, monkeypatch
):
    widths = []
    original_merge = bpe.BytePairTokenizer._merge

    def merge_spy(self, tokens):
        widths.append(tokens.shape[1])
        assert sum(widths) < 10_000
        return original_merge(self, tokens)

    monkeypatch.setattr(bpe.BytePairTokenizer, "_merge", merge_spy)
    texts = [b" " + b"=" * 2**20, bytes(rng.choices(b"ACGT", k=2**20))]
    assert tokenizer.decode(tokenizer.encode(texts)).to_pylist() == texts


def test_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array([[64], [], None, [64, None], [-1], [10**6]], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == [b"a", b"", None, None, None, None]


def test_encodes_edge_case_rows_without_truncation(spark, rng, tokenizer, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 5000,
        random_text(rng, 700).replace(" ", ""),
        random_text(rng, 100_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), tokenizer
    )
    reference_rows = [
        (doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, ids, len(ids), *expected_digests(ids, text))
            for doc_id, ids, text in reference_rows
        ],
    )
    assert_rows_equal(
        bpe.decode_documents(encoded_df, tokenizer),
        [(doc_id, text.encode()) for doc_id, _, text in reference_rows],
    )
    assert_rows_equal(
        bpe.encode_documents(create_documents_df(spark, []), tokenizer), []
    )


def test_token_digests_query_matches_tiktoken(spark, sample_dir, expected_ids):
    rows = collect_sorted_rows(
        queries.load_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    reference_rows = [(doc_id, expected_ids(text), text) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), *expected_digests(ids, text))
        for doc_id, ids, text in reference_rows
    ]
    assert_rows_equal(queries.token_digests(spark, sample_dir), expected)
