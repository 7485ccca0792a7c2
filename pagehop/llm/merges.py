"""Standard BPE: merge the lowest-ranked pair, leftmost first, until no pair forms a token.

Used to encode the leaves and boundary windows of the tree reduction. Short strings are batched as
rows of a matrix. A window only grows long within a repeated character or pattern, where a chunk
boundary shifts all subsequent tokens. These windows are merged individually using a heap.
"""

import math
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from pagehop.llm.arrays import lengths_to_offsets
from pagehop.llm.byte_strings import Strings, transform_by_length, strings_from_offsets
from pagehop.llm.words import utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<i4")
NO_ID, NO_RANK = -1, np.iinfo(TOKEN_ID_DTYPE).max

# Length limit for batched merging, whose cost is quadratic in the row length.
MAX_MATRIX_BYTES = 64


class BytePairMerger:
    """Applies the BPE merges of a vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], TOKEN_ID_DTYPE
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), NO_RANK], TOKEN_ID_DTYPE)

    def merge(self, strings: Strings) -> Strings:
        """Return the token ids of each string, packed as ``TOKEN_ID_DTYPE``."""
        return transform_by_length(
            strings, MAX_MATRIX_BYTES, self._merge_together, self._merge_apart
        )

    def _merge_together(self, strings: Strings) -> Strings:
        """Merge a batch of strings as rows of a matrix that shrinks by one column per step.

        Each string is added when the current width equals its length.
        """
        data, offsets = utf8_bytes(strings)
        lengths = np.diff(offsets)
        merged = np.full(len(data), NO_ID, TOKEN_ID_DTYPE)
        starts = offsets[:0]
        rows = np.empty((0, lengths.max() + 1), TOKEN_ID_DTYPE)
        for width in range(lengths.max(), 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            new_rows = np.full((len(new_starts), width + 1), NO_ID, TOKEN_ID_DTYPE)
            new_rows[:, :-1] = self._byte_ids[data[new_starts[:, None] + columns]]
            starts = np.append(starts, new_starts)
            rows = np.vstack([rows, new_rows])

            left, right = rows[:, :-1], rows[:, 1:]
            ranks = self._ranks_of(left, right)
            merge_pos = ranks.argmin(axis=1, keepdims=True)
            done = np.take_along_axis(ranks, merge_pos, axis=1)[:, 0] == NO_RANK
            merged[starts[done, None] + columns] = left[done]
            next_rows = np.select(
                [columns < merge_pos, columns > merge_pos], [left, right], ranks
            )
            starts, rows = starts[~done], next_rows[~done]
        is_token = merged != NO_ID
        return strings_from_offsets(
            merged[is_token], lengths_to_offsets(is_token)[offsets]
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_apart(self, strings: Strings) -> Strings:
        packed = [
            np.array(self._merge_one(data), TOKEN_ID_DTYPE).tobytes()
            for data in strings.to_pylist()
        ]
        return pa.array(packed, pa.large_binary())

    def _merge_one(self, data: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if middle >= end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, math.inf, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(data[start:end]) for start, end in enumerate(ends) if end <= size
        ]
