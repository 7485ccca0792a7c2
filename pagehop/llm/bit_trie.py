"""Pairwise binary trie traversal within one task, for the lower levels of the Hamming self-join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum node pairs expanded per step. Depth-first traversal holds only a small multiple of this
# in memory.
PAIRS_AT_ONCE = 2**15

NO_CHILD = -1


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries, one per sorted run of fingerprints; run ``i`` has root ``i``.

    A node's fingerprints match ``value`` under the ``prefix`` bitmask. Its children are ``child``
    and ``child + 1``, and ``first`` is the index of its first fingerprint.
    """

    value: np.ndarray
    prefix: np.ndarray
    child: np.ndarray
    first: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "Tries":
        """Build all tries level by level. Each run must be sorted, deduplicated and non-empty."""
        start, end = offsets[:-1], offsets[1:]
        levels, n_nodes = [], 0
        while len(start):
            n_nodes += len(start)
            suffix_mask = _smear_bits_right(fingerprints[start] ^ fingerprints[end - 1])
            is_internal = suffix_mask != 0
            child = np.where(
                is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), NO_CHILD
            )
            levels.append((fingerprints[start], ~suffix_mask, child, start))
            start = start[is_internal]
            end = end[is_internal]
            suffix_mask = suffix_mask[is_internal]
            split = _find_bit_transition(
                fingerprints, start, end, suffix_mask ^ (suffix_mask >> 1)
            )
            start = np.column_stack([start, split])
            end = np.column_stack([split, end])
            start, end = start.ravel(), end.ravel()
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of fingerprints within Hamming distance ``budget``.

        Searches the subtrees of each ``(left, right)`` node pair. A pair is pruned as soon as its
        nodes differ in more than ``budget`` of the bits covered by both prefixes.
        """
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2), strict=True)
                continue
            diff_bits = (
                (self.value[a] ^ self.value[b]) & self.prefix[a] & self.prefix[b]
            )
            within_distance = np.bitwise_count(diff_bits) <= budget
            a, b = a[within_distance], b[within_distance]
            # Expand the node with the shorter prefix. If it is a leaf, both nodes are leaves.
            swap = self.prefix[a] > self.prefix[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            child, is_self = self.child[a], a == b
            is_leaf = child == NO_CHILD
            yield self.first[a[is_leaf & ~is_self]], self.first[b[is_leaf & ~is_self]]

            self_child = child[is_self & ~is_leaf]
            cross_child = child[~is_self & ~is_leaf]
            other = b[~is_self & ~is_leaf]
            if len(self_child) or len(cross_child):
                a = np.concatenate(
                    [
                        self_child,
                        self_child,
                        self_child + 1,
                        cross_child,
                        cross_child + 1,
                    ]
                )
                stack.append(
                    (
                        a,
                        np.concatenate(
                            [self_child, self_child + 1, self_child + 1, other, other]
                        ),
                    )
                )


def find_spanning_links(
    fingerprints: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    budget: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest over near-duplicate fingerprints in the paired runs.

    Pairs are merged with union-find as they are found, giving at most one edge per fingerprint.
    """
    unique_fingerprints, inverse = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(unique_fingerprints))
    for a, b in Tries.build(fingerprints, offsets).close_pairs(left, right, budget):
        _union_sets(parent, inverse[a], inverse[b])
    non_roots = np.flatnonzero(parent != np.arange(len(unique_fingerprints)))
    return (
        unique_fingerprints[non_roots],
        unique_fingerprints[_find_roots(parent, non_roots)],
    )


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> shift)
    return bits


def _find_bit_transition(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the single index at which ``bit`` flips."""
    low, high = start, end - 1
    while (high - low > 1).any():
        mid = (low + high) // 2
        is_flipped = (values[mid] ^ values[start]) & bit != 0
        low = np.where(is_flipped, low, mid)
        high = np.where(is_flipped, mid, high)
    return high


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        parent_ids = parent[nodes]
        grandparent_ids = parent[parent_ids]
        if np.array_equal(parent_ids, grandparent_ids):
            return parent_ids
        parent[nodes] = grandparent_ids


def _union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parent, a)
        b = _find_roots(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parent, a, b)
