"""Tokenise a corpus, count its tokens, and map them to input symbols for a recurrent model.

The most frequent tokens each have a dedicated symbol. All others are bucketed by suffix, a strong
signal of language, inflection and punctuation. Tokens in a bucket share its symbol's probability in
proportion to their smoothed counts, so the vocabulary is open and unbounded.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, octet_length

from pagehop.llm.arrays import lengths_to_offsets, hash_uint64
from pagehop.llm.batches import BATCH_BYTES, map_texts
from pagehop.llm.gru import N_SYMBOLS
from pagehop.llm.words import utf8_bytes

# End-of-text marker. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

N_SUFFIX_BUCKETS = 192
N_WORD_SYMBOLS = N_SYMBOLS - N_SUFFIX_BUCKETS

# Additive smoothing constant, applied to all tokens including unseen ones.
SMOOTHING = 0.5

# Cap the number and byte length of tokens to keep the broadcast lexicon within 23 MB.
MAX_LISTED, MAX_LISTED_BYTES = 2**19, 32


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``indices`` into ``distinct``, with text offsets in ``bounds``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


def split_tokens(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split on ASCII whitespace, and append ``END_TOKEN`` to each text."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = token_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return corpus-wide ``(token, ending, count)``, aggregating each batch before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        distinct, indices, _ = split_tokens(batch["text"])
        return {
            "token": distinct,
            "ending": _suffix_buckets(distinct),
            "count": np.bincount(indices),
        }

    schema = "token STRING, ending INT, count BIGINT"
    partial_counts = map_texts(docs.select("text"), count_batch, schema, BATCH_BYTES)
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens (``END_TOKEN`` first) and corpus-wide token totals."""

    tokens: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> "Lexicon":
        """Build a lexicon from the output of :func:`count_tokens`."""
        bit_length = length(F.bin("count")).alias("magnitude")
        histogram = (
            counts.groupBy("ending", bit_length)
            .agg(F.sum("count"), count("*"))
            .collect()
        )
        buckets, bit_lengths, totals, n_distinct = (
            np.array(histogram, np.int64).reshape(-1, 4).T
        )
        min_bits = next(
            n for n in range(1, 66) if n_distinct[bit_lengths >= n].sum() <= MAX_LISTED
        )
        is_eligible = (bit_length >= min_bits) & (
            octet_length("token") <= MAX_LISTED_BYTES
        )
        entries = counts.filter(is_eligible | (col("token") == END_TOKEN)).toArrow()

        is_end = pc.equal(entries["token"], END_TOKEN)
        sort_keys = [("count", "descending"), ("token", "ascending")]
        words = entries.filter(pc.invert(is_end)).sort_by(sort_keys)
        tokens = pa.concat_arrays(
            [pa.array([END_TOKEN]), *words["token"].cast(pa.string()).chunks]
        )
        n_end_tokens = entries["count"].filter(is_end).to_numpy().sum()
        token_counts = np.concatenate([[n_end_tokens], words["count"].to_numpy()])

        word_counts = token_counts[:N_WORD_SYMBOLS] + SMOOTHING
        suffix_counts = SMOOTHING + np.bincount(
            buckets, totals + SMOOTHING * n_distinct, N_SUFFIX_BUCKETS
        )
        if n_end_tokens:
            suffix_counts -= np.bincount(
                _suffix_buckets(tokens[: len(word_counts)]),
                word_counts,
                N_SUFFIX_BUCKETS,
            )
        symbol_counts = np.concatenate(
            [word_counts, np.zeros(N_WORD_SYMBOLS - len(word_counts)), suffix_counts]
        )
        return cls(
            tokens,
            token_counts,
            symbol_counts,
            int(totals.sum()),
            int(n_distinct.sum()),
        )

    def listed_counts(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 if it is not in the lexicon."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        return np.where(indices >= 0, self.counts[indices], 0)

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its dedicated symbol, falling back to its suffix bucket's symbol."""
        indices = (
            pc.index_in(tokens, self.tokens[:N_WORD_SYMBOLS]).fill_null(-1).to_numpy()
        )
        return np.where(
            indices >= 0, indices, N_WORD_SYMBOLS + _suffix_buckets(tokens)
        ).astype(np.int16)


def _suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token into a bucket."""
    data, offsets = utf8_bytes(tokens)
    padded = np.append(data, np.zeros(2, np.uint8))
    ends = offsets[1:]
    lengths = np.diff(offsets)
    last, second_last = (
        padded[ends - i].astype(np.uint64) * (lengths >= i) for i in (1, 2)
    )
    return (hash_uint64(256 * second_last + last) % N_SUFFIX_BUCKETS).astype(np.int32)
