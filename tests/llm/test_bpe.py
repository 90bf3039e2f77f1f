"""Tests for byte-pair encoding, checked against tiktoken, and for round-trip decoding."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_edge_case_rows, table
from tests.rows import values
from viewtide.llm import queries
from viewtide.llm.bpe import (
    Tokenizer,
    BpeEncoder,
    decode_documents,
    decode_utf8,
    encode_documents,
    split_pieces,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

edge_case_texts = st.lists(
    st.text("'''strevmld   \n\t\xa0\x1c\x00é́語😀9½.=S"), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return _make_tiktoken_encoder(tokenizer.ranks)


def _make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _ids(tokenizer, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in tokenizer.encode(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=400, deadline=None)
@given(texts=edge_case_texts)
def test_pretokenization_and_token_ids_match_reference(tokenizer, expected_ids, texts):
    expected_pieces = [
        [piece.encode() for piece in regex.findall(PRETOKENIZE_PATTERN, text)]
        for text in texts
    ]
    assert split_pieces(pa.array(texts)).to_pylist() == expected_pieces
    assert _ids(tokenizer, texts) == list(map(expected_ids, texts))


def test_long_runs_and_special_token_text_match_tiktoken(tokenizer, expected_ids):
    texts = [
        "a" * 5001,
        "=" * 999,
        "-=" * 300,
        " " * 700 + "x",
        "語" * 400,
        "<|endoftext|>",
        "they'll've 'd''s",
    ]
    assert _ids(tokenizer, texts) == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(5))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(200)]
    assert _ids(Tokenizer(ranks), texts) == list(
        map(_make_tiktoken_encoder(ranks), texts)
    )


def test_lookahead_stays_bounded_on_long_pieces(tokenizer):
    encoder = BpeEncoder(tokenizer.ranks, cache_size=64)
    state = b""
    max_lookahead = 0
    for letter in random.Random(1).choices("etaoinshr", k=5000):
        _, state = encoder.step(state + letter.encode())
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead < 32


@given(
    st.lists(
        st.binary(max_size=5)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe8\xaa"])
    )
)
def test_streaming_decode_matches_batch_decode(chunks):
    assert "".join(decode_utf8(chunks)) == b"".join(chunks).decode(errors="replace")


def test_streaming_decode_emits_character_on_final_byte():
    assert list(decode_utf8(bytes([byte]) for byte in "a😀é".encode())) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_round_trip_hashes_match_reference(spark, sample_dir, expected_ids):
    docs = queries.read_table(spark, sample_dir, "documents")
    for row in docs.join(
        queries.bpe_round_trip(spark, sample_dir), "doc_id", "left"
    ).collect():
        ids = np.array(expected_ids(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_edge_case_rows_round_trip(odd_docs, tokenizer, expected_ids):
    rows = decode_documents(encode_documents(odd_docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.token_ids == expected_ids(row.text or "")
        and row.decoded == (row.text or "")
        for row in rows
    )


def test_handles_unknown_ids_and_empty_input(spark, no_docs, tokenizer):
    token_ids_df = table(
        spark, [([64, -1, None, 10**6, 65],), (None,)], "token_ids array<int>"
    )
    assert values(decode_documents(token_ids_df, tokenizer), "decoded") == [
        "",
        "a" + "\N{REPLACEMENT CHARACTER}" * 3 + "b",
    ]
    assert encode_documents(no_docs, tokenizer).collect() == []
