"""Tests for text tokenization, hashing and batch slicing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagehop.llm.batches import iter_text_slices
from pagehop.llm.lexicon import split_tokens
from pagehop.llm.words import hash_shingles, hash_words, word_offsets

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(
    st.text("abAÉ塔🌋\x00\x1c\x85\xa0 \t\n\v\f\r", max_size=40), min_size=2, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_match(texts):
    words = hash_words(pa.array(texts)[1:])
    tokenized = [WORD_PATTERN.findall(text.replace("A", "a")) for text in texts[1:]]
    assert [len(words.of(index)) for index in range(len(tokenized))] == [
        len(tokens) for tokens in tokenized
    ]
    all_tokens = [token for tokens in tokenized for token in tokens]
    assert (
        len(set(all_tokens))
        == len(set(words.hashes))
        == len(set(zip(all_tokens, words.hashes)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_offsets_and_tokens_match_word_pattern(texts):
    for text in texts:
        assert list(zip(*word_offsets(text))) == [
            match.span() for match in WORD_PATTERN.finditer(text)
        ]
    vocabulary, indices, offsets = split_tokens(pa.array(texts))
    tokens = vocabulary.take(indices).to_pylist()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert tokens[start:end] == [*WORD_PATTERN.findall(text.replace("A", "a")), ""]


def test_shingle_hashes_depend_on_all_words_and_their_order():
    word_hashes = np.random.default_rng(0).integers(1, 3, 3000).astype(
        np.uint64
    ) * np.uint64(2**61 - 1)
    for width in (1, 2, 5, 11):
        shingles = [
            tuple(word_hashes[i : i + width])
            for i in range(len(word_hashes) - width + 1)
        ]
        shingle_hashes = hash_shingles(word_hashes, width)
        assert (
            len(set(shingles))
            == len(set(shingle_hashes))
            == len(set(zip(shingles, shingle_hashes)))
        )
    assert not len(hash_shingles(word_hashes[:3], 5))


def test_slices_are_bounded_and_do_not_split_texts():
    texts = ["x" * 4, "", "x" * 50, "x" * 3, None, "x" * 9]
    batch = pa.record_batch({"text": texts})
    slices = [
        text_slice["text"].to_pylist() for text_slice in iter_text_slices([batch], 8)
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in text_slice[:-1]) <= 8 for text_slice in slices
    )
