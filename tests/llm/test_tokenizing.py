"""Tests for byte-level BPE against tiktoken, and for the monoid laws the tree reduction needs."""

import hashlib
import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from pagehop.llm import merges, queries
from pagehop.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, parse_ranks
from pagehop.llm.corpus import read_documents
from pagehop.llm.tokenizing import DEFAULT_VOCABULARY, Tokenizer, checksums
from pagehop.operators.frames import literal_table
from tests.comparing import sort_null_safe, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

RANKS = parse_ranks(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text())
CODEC = BytePairCodec(RANKS)


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("expected", **options).encode_ordinary


def encode_texts(*texts: str, codec: BytePairCodec = CODEC) -> pa.Array:
    return codec.encode(pa.array(texts, pa.string()))


def reduce_text(text: str) -> pa.Array:
    return CODEC.reduce(pa.array([text], pa.large_binary()))


def expected_digests(doc_id: int | None, text: str | None) -> tuple:
    ids = expected_ids(text or "")
    payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(payload).hexdigest() for payload in payloads),
    )


expected_ids = make_tiktoken_encoder(RANKS)

TEXT_FRAGMENTS = [
    *"ae t'sS1٣=.é塔🌋\u0301\x00\x1c\x85\xa0\u2028\ufeff\t\n",
    "the",
    "tion",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@given(st.lists(TEXTS, max_size=5))
@settings(max_examples=600, deadline=None, database=None)
def test_token_ids_match_tiktoken_and_round_trip(texts):
    ids = encode_texts(*texts)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_whitespace_splitting_matches_tiktoken_in_batched_texts():
    texts = [
        "".join(text) for n in range(6) for text in product(" \n\xa0'sé", repeat=n)
    ]
    ranks = dict(RANKS)
    for run in (" " * 2, " " * 3, "\n ", " \n", "\n\n", "\xa0 ", " \xa0"):
        ranks.setdefault(run.encode(), len(ranks))
    actual = encode_texts(*texts, codec=BytePairCodec(ranks))
    assert actual.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


@given(TEXTS, TEXTS, TEXTS)
@settings(deadline=None, database=None)
def test_join_satisfies_monoid_laws(first, second, third):
    a, b, c, empty = map(reduce_text, (first, second, third, ""))
    expected = reduce_text(first + second + third)
    assert (
        CODEC.join(CODEC.join(a, b), c) == CODEC.join(a, CODEC.join(b, c)) == expected
    )
    assert CODEC.join(a, empty) == CODEC.join(empty, a) == a


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "0", "é", "abracadabra"])
def test_long_runs_match_tiktoken_across_chunk_boundaries(unit):
    text = unit * 5003
    ids = encode_texts(text)
    assert ids.to_pylist() == [expected_ids(text)]
    assert CODEC.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("matrix_bytes", [0, merges.MAX_MATRIX_BYTES])
@pytest.mark.parametrize("seed", range(5))
def test_respects_arbitrary_merge_ranks(seed, matrix_bytes, monkeypatch):
    monkeypatch.setattr(merges, "MAX_MATRIX_BYTES", matrix_bytes)
    rng = random.Random(seed)
    multibyte = {
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode(): None
        for _ in range(50)
    }
    tokens = [bytes([byte]) for byte in range(256)] + list(multibyte)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(200)
    )
    assert encode_texts(text, codec=BytePairCodec(ranks)).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks("YQ== 0\n")


def test_edge_case_rows_round_trip(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "塔 🌋"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 150_000)),
    ]
    tokenizer = Tokenizer.load(spark)
    docs = with_conflicting_columns(documents(spark, texts))
    decoded_df = tokenizer.decode(tokenizer.encode(docs))
    expected = [
        (n, expected_ids(text or ""), (text or "").encode(), "clash")
        for n, text in texts
    ]
    assert rows(decoded_df, "doc_id", "token_ids", "decoded", "key") == sort_null_safe(
        expected
    )
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).isEmpty()

    checksums_df = docs.select(
        "doc_id", checksums(tokenizer.round_trip("text")).alias("sums")
    )
    assert rows(checksums_df, "doc_id", "sums.*") == sort_null_safe(
        expected_digests(*row) for row in texts
    )

    invalid_df = literal_table(
        spark, zip([None, [-1], [10**6], [64, None]]), "token_ids ARRAY<INT>"
    )
    assert rows(tokenizer.decode(invalid_df), "decoded") == [(None,)] * 4


def test_verify_raises_when_pattern_skips_characters(spark):
    letters_only = Tokenizer.load(spark, pattern=r"\p{L}+")
    with pytest.raises(PythonException, match="loses part of a text"):
        letters_only.encode(documents(spark, [(1, "two words")]), verify=True).collect()


def test_sample_token_digests_match_reference(spark, sample_dir):
    texts = rows(read_documents(spark, sample_dir), "doc_id", "text")
    assert rows(queries.token_digests(spark, sample_dir)) == [
        expected_digests(*row) for row in texts
    ]
