"""Compact windows: one row representing all subsequences of a text that share a min-hash.

In the Cartesian tree over a text's hashes, a node is the minimum of every subsequence that contains
it and lies within its subtree. Only nodes whose subtree is long enough matter, which leaves about
``2 / span`` windows per token (Peng et al., "Near-duplicate sequence search at scale", 2023).
"""

from typing import NamedTuple

import numpy as np

from pagehop.llm.arrays import local_positions

LOW_BITS = np.uint64(2**32 - 1)

# Break ties between equal hashes by position times this odd multiplier. Scrambling the order keeps
# the tree shallow for repetitive text.
HASH_MULTIPLIER = 2654435761
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)


class Windows(NamedTuple):
    """Subsequences of ``text`` starting in ``[first, last]`` share the min-hash at ``center``."""

    text: np.ndarray
    center: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, span: int
) -> Windows:
    """Return windows that cover every subsequence of ``span`` hashes exactly once.

    Text ``i`` consists of ``lengths[i]`` hashes starting at ``offsets[i]``. The trees of all texts
    are built together, top-down, one level at a time.
    """
    tie_breakers = (
        local_positions(np.diff(offsets)).astype(np.uint64) * HASH_MULTIPLIER
    ) & LOW_BITS
    keys = np.append((hashes & ~LOW_BITS) | tie_breakers[: len(hashes)], LOW_BITS)
    text_ids = np.arange(len(lengths))
    start = np.zeros_like(lengths)
    end = lengths
    levels = [(text_ids[:0],) * 4]
    while (long_enough := end - start >= span).any():
        text_ids = text_ids[long_enough]
        start = start[long_enough]
        end = end[long_enough]
        min_keys = np.minimum.reduceat(
            keys, _interleave(start, end) + offsets[text_ids].repeat(2)
        )[::2]
        center = ((min_keys * HASH_MULTIPLIER_INVERSE) & LOW_BITS).astype(np.int64)
        first = np.maximum(start, center - span + 1)
        last = np.minimum(center, end - span)
        levels.append((text_ids, center, first, last))
        text_ids = text_ids.repeat(2)
        start = _interleave(start, center + 1)
        end = _interleave(center, end)
    windows = Windows(*map(np.concatenate, zip(*levels, strict=True)))
    return _merge_adjacent_windows(
        windows, hashes[offsets[windows.text] + windows.center]
    )


def _merge_adjacent_windows(windows: Windows, min_hashes: np.ndarray) -> Windows:
    """Merge a text's adjacent windows that share a min-hash, as happens in repetitive passages."""
    order = np.lexsort((windows.first, windows.text))
    text_ids, center, first, last = (column[order] for column in windows)
    is_start = np.ones(len(order), bool)
    is_start[1:] = (np.diff(text_ids) != 0) | (np.diff(min_hashes[order]) != 0)
    return Windows(
        text_ids[is_start],
        center[is_start],
        first[is_start],
        last[np.roll(is_start, -1)],
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
