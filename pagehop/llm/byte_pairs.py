"""Byte-level BPE as a tree reduction over a monoid of token sequences.

The encoding of ``left + right`` is derived from the encodings of its halves by re-encoding around
the boundary, so :meth:`BytePairCodec.join` is associative with the empty sequence as its identity.
A piece of any length is recursively split down to a few bytes and the results are joined, which
avoids the quadratic cost of merging the whole piece.

Why local re-encoding is sufficient: a token sequence is the encoding of its bytes if and only if
every adjacent pair re-encodes to the same two tokens. If re-encoding a window leaves its first and
last tokens unchanged, each adjacent pair comes from one of three valid encodings, so the whole
sequence is valid and nothing outside the window can change.

Every step is vectorised over an array of sequences, with token ids packed into byte strings. The
codec keeps no state between calls, so memory use is bounded by the input of a single call.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pagehop.llm.arrays import lengths_to_offsets
from pagehop.llm.byte_strings import (
    Strings,
    concatenate,
    concatenate_runs,
    split_at,
    byte_lengths,
    map_distinct,
    tree_reduce,
    strings_from_offsets,
)
from pagehop.llm.merges import TOKEN_ID_DTYPE, NO_ID, BytePairMerger
from pagehop.llm.words import utf8_bytes

# Pre-tokenises into contractions, words, numbers, punctuation and whitespace. No token spans a split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 8
LEAF_TOKENS = 1024


def parse_ranks(contents: str) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in contents.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BytePairCodec:
    """Encodes and decodes arrays of texts. A token's rank is its id; lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._merger = BytePairMerger(ranks)
        self._pattern = regex.compile(pattern)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._ids = np.array(list(tokens_by_id), TOKEN_ID_DTYPE)
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each pattern match is encoded independently."""
        data, text_offsets = utf8_bytes(texts)
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._pattern.pattern == SPLIT_PATTERN
            else text_offsets
        )
        encoded_words = map_distinct(
            self._encode_matches, strings_from_offsets(data, word_offsets)
        )
        packed, offsets = utf8_bytes(
            concatenate_runs(encoded_words, np.searchsorted(word_offsets, text_offsets))
        )
        return pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize, packed.view(TOKEN_ID_DTYPE)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode token id lists to bytes. Null lists and lists with unknown ids decode to null."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(NO_ID).to_numpy()
        is_known = np.isin(ids, self._ids)
        n_unknown = np.searchsorted(np.flatnonzero(~is_known), offsets)
        packed = strings_from_offsets(
            ids[is_known].astype(TOKEN_ID_DTYPE, copy=False), offsets - n_unknown
        )
        decoded = tree_reduce(
            packed, self._spell, concatenate, LEAF_TOKENS, TOKEN_ID_DTYPE.itemsize
        )
        is_valid = pc.and_(id_lists.is_valid(), np.diff(n_unknown) == 0)
        return pc.if_else(is_valid, decoded, None).cast(pa.binary())

    def reduce(self, pieces: Strings) -> Strings:
        """Encode byte strings by encoding their halves and joining the results."""
        return tree_reduce(pieces, self._merge, self.join, LEAF_BYTES)

    def join(self, left: Strings, right: Strings, radius: int = 1) -> Strings:
        """Combine each pair of encodings into the encoding of their concatenated bytes.

        Re-encodes ``radius`` tokens on each side of the boundary. If that changes a token adjacent
        to the rest of the sequence, the pair is retried with twice the radius.
        """
        prefix, left_edge = split_at(
            left, byte_lengths(left) - radius * TOKEN_ID_DTYPE.itemsize
        )
        right_edge, suffix = split_at(right, radius * TOKEN_ID_DTYPE.itemsize)
        window = concatenate(left_edge, right_edge)
        reencoded = self._merge(self._spell(window))
        joined = concatenate(prefix, reencoded, suffix)
        has_context = np.array([byte_lengths(prefix), byte_lengths(suffix)]) > 0
        needs_retry = (
            has_context
            & (_boundary_token_ids(window) != _boundary_token_ids(reencoded))
        ).any(axis=0)
        if not needs_retry.any():
            return joined
        retried = self.join(
            left.filter(needs_retry), right.filter(needs_retry), 2 * radius
        )
        return pc.replace_with_mask(joined, needs_retry, retried)

    def _encode_matches(self, texts: Strings) -> Strings:
        matches = map(self._pattern.findall, texts.cast(pa.large_string()).to_pylist())
        pieces = pa.array(matches, pa.large_list(pa.large_binary()))
        encoded = map_distinct(self._encode_pieces, pieces.values)
        return concatenate_runs(encoded, pieces.offsets.to_numpy())

    def _encode_pieces(self, pieces: Strings) -> Strings:
        """Encode pieces, preferring an exact vocabulary match even if no merges produce it."""
        vocab_ids = pc.index_in(pieces, self._tokens)
        ids = vocab_ids.drop_null().to_numpy().astype(TOKEN_ID_DTYPE)
        single_tokens = strings_from_offsets(ids, np.arange(len(ids) + 1))
        return pc.replace_with_mask(
            self.reduce(pieces), vocab_ids.is_valid(), single_tokens
        )

    def _merge(self, strings: Strings) -> Strings:
        return map_distinct(self._merger.merge, strings)

    def _spell(self, encodings: Strings) -> Strings:
        packed, offsets = utf8_bytes(encodings)
        return concatenate_runs(
            self._tokens.take(packed.view(TOKEN_ID_DTYPE)),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )


def _boundary_token_ids(encodings: Strings) -> np.ndarray:
    """Return the first and last token ids of each encoding (undefined for empty encodings)."""
    packed, offsets = utf8_bytes(encodings)
    token_offsets = offsets // TOKEN_ID_DTYPE.itemsize
    return np.append(packed.view(TOKEN_ID_DTYPE), NO_ID)[
        np.array([token_offsets[:-1], token_offsets[1:] - 1])
    ]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces next to visible ASCII in the same text.

    ``SPLIT_PATTERN`` always starts a match at such a space, and earlier matches do not depend on
    the text after it. Each distinct word between two boundaries therefore only needs splitting once.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (
        is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:-1])
    )
    return np.flatnonzero(is_boundary)
