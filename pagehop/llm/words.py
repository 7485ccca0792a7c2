"""Vectorized word splitting and hashing for batches of texts, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagehop.llm.arrays import lengths_to_offsets, local_positions, hash_uint64

WHITESPACE = b" \t\n\v\f\r"
ALL_BITS = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Words:
    """Concatenated word hashes of several texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Hash ASCII-lower-cased words, splitting on ``separators``, which must include the space."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    data, text_offsets = utf8_bytes(padded)
    starts, ends = _find_word_boundaries(data, separators)
    return Words(
        _hash_ranges(data, starts, ends), np.searchsorted(starts, text_offsets)
    )


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _find_word_boundaries(np.minimum(code_points, 255), WHITESPACE)


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive word hashes by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = hash_uint64(hashes[:-step], span) + hashes[step:]
        span += step
    return hashes


def _find_word_boundaries(
    data: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    boundaries = np.flatnonzero(
        np.diff(is_word_byte.take(data), prepend=False, append=False)
    )
    return boundaries[0::2], boundaries[1::2]


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of each range's eight-byte chunks, seeded by the remaining byte count."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    n_chunks = (ends - starts + 7) // 8
    offsets = np.repeat(starts, n_chunks) + 8 * local_positions(n_chunks)
    remaining = np.repeat(ends, n_chunks) - offsets
    chunks = uint64_view[offsets] & (
        ALL_BITS >> (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hash_uint64(chunks, remaining))]
    )
    return np.diff(prefix_sums[lengths_to_offsets(n_chunks)])
