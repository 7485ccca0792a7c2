"""Verify candidate duplicate passages by aligning them with their source segments."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from pagehop.llm.arrays import lengths_to_offsets, local_positions, hash_uint64

# Prevents floating-point error from filtering out a range that is exactly at the threshold.
TOLERANCE = 1e-6

# Target number of shingle matches between segments to materialize per batch.
HITS_PER_SLICE = 2**18


class Match(NamedTuple):
    """Two half-open shingle ranges and the Jaccard similarity of their shingle sets."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def find_similar_ranges(
    query: np.ndarray,
    source: np.ndarray,
    shift: int,
    min_length: int,
    threshold: float,
    range_filter: Callable[[int, int], bool] | None = None,
) -> Iterator[Match]:
    """Yield ``query`` ranges of at least ``min_length`` shingles that match a ``source`` range.

    Each range starts and ends on a shared shingle. If its Jaccard similarity is below
    ``threshold``, it is split at its largest gap and both subranges are checked. ``query[i]`` is
    expected near ``source[i + shift]``. If ``range_filter(start, end)`` returns false, the range
    and all its subranges are skipped.
    """
    shared, source_pos = _match_shingles(query, source, shift)
    gaps = (shared[1:] - shared[:-1]).tolist()
    query_pos = shared.tolist()
    source_pos = source_pos.tolist()
    stack = [(0, len(shared) - 1)] if query_pos else []
    while stack:
        first, last = stack.pop()
        start, end = query_pos[first], query_pos[last] + 1
        if end - start < min_length or (range_filter and not range_filter(start, end)):
            continue
        if last - first + 1 >= threshold * (end - start):
            matched_pos = source_pos[first : last + 1]
            low, high = min(matched_pos), max(matched_pos) + 1
            range_pair = query[start:end], source[low:high]
            if (
                high - low >= min_length
                and (similarity := _jaccard(*range_pair)) >= threshold
            ):
                yield Match(start, end, low, high, similarity)
                continue
        if end - start > last - first + 1:
            max_gap = max(gaps[first:last])
            max_gap_indices = [i for i in range(first, last) if gaps[i] == max_gap]
            split_idx = max_gap_indices[len(max_gap_indices) // 2]
            stack += [(first, split_idx), (split_idx + 1, last)]


def find_dense_ranges(
    positions: np.ndarray, min_length: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends of the longest ranges that :func:`find_similar_ranges` could accept.

    ``positions`` contains the sorted positions of all shingles that may occur in a source.
    """
    scores = np.arange(len(positions)) - threshold * positions
    suffix_max = np.maximum.accumulate(scores[::-1])
    ends = (
        positions[::-1][np.searchsorted(suffix_max, scores + threshold - 1 - TOLERANCE)]
        + 1
    )
    long_enough = ends - positions >= min_length
    return positions[long_enough], ends[long_enough]


def find_overlaps(
    shingles: np.ndarray,
    offsets: np.ndarray,
    offered: np.ndarray,
    source_limits: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run :func:`find_dense_ranges` on many segment pairs, yielding ``(query, source, start, end)``.

    Segment ``i`` starts at ``offsets[i]`` in ``shingles`` and is compared with the segments before
    ``source_limits[i]`` that ``offered`` marks as eligible sources. Sources that contain the same
    query shingles at the same relative offsets match identically, so only the first is kept.
    """
    sizes = np.diff(offsets)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    segment_mask = 2 ** len(sizes).bit_length() - 1
    keys = shingles.view(np.int64) & ~segment_mask
    postings, positions, inverse = _fast_unique(keys | segment_ids)
    all_distinct = np.bincount(segment_ids[positions], minlength=len(sizes)) == sizes
    content_hashes = np.add.reduceat(
        hash_uint64(shingles, local_positions(sizes)), offsets[:-1]
    )
    posting_segments = postings & segment_mask
    posting_keys = postings & ~segment_mask
    is_group_start = np.diff(posting_keys, prepend=~posting_keys[:1]) != 0
    shingle_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    max_limits = np.maximum.reduceat(source_limits[posting_segments], group_starts)[
        shingle_ids
    ]
    [candidates] = (
        offered[posting_segments] & (posting_segments < max_limits)
    ).nonzero()
    candidates = candidates[
        _first_equivalent_source_mask(
            postings[candidates],
            positions[candidates],
            posting_segments[candidates],
            content_hashes * ~all_distinct,
        )
    ]
    inverted_index = postings[candidates]
    positions = positions[candidates]
    low = lengths_to_offsets(
        np.bincount(shingle_ids[candidates], minlength=len(group_starts))
    )[shingle_ids]
    [active], high = (source_limits[posting_segments] > 0).nonzero(), low.copy()
    high[active] = inverted_index.searchsorted(
        posting_keys[active] | source_limits[posting_segments[active]]
    )
    low, n_hits = low[inverse], (high - low)[inverse]
    # Duplicate-free ranges each have at least min_length distinct shingles, so they need more hits.
    min_hits = threshold * min_length
    min_hits_distinct = 2 * threshold * min_length / (1 + threshold) - TOLERANCE

    split_indices = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(n_hits)[offsets[:-1]] // HITS_PER_SLICE)
        )
        + 1
    )
    for batch in np.split(np.arange(len(keys)), offsets[split_indices]):
        query_pos = batch.repeat(n_hits[batch])
        hit_offsets = lengths_to_offsets(n_hits[batch])
        source_pos = positions[
            np.arange(len(query_pos))
            + (low[batch] - hit_offsets[:-1]).repeat(n_hits[batch])
        ]
        pair_keys, order = _sort_with_indices(
            (segment_ids[batch] * len(sizes)).repeat(n_hits[batch])
            + segment_ids[source_pos]
        )
        pair_offsets = np.flatnonzero(np.diff(pair_keys, prepend=-1, append=-1) != 0)
        counts, (query_ids, source_ids) = np.diff(pair_offsets), np.divmod(
            pair_keys[pair_offsets[:-1]], len(sizes)
        )
        keep_mask = counts >= np.where(
            all_distinct[query_ids] & all_distinct[source_ids],
            min_hits_distinct,
            min_hits,
        )
        order = order[keep_mask.repeat(counts)]
        counts = counts[keep_mask]
        query_ids = query_ids[keep_mask]
        source_ids = source_ids[keep_mask]

        query_pos = query_pos[order]
        source_pos = source_pos[order]
        pair_starts = lengths_to_offsets(counts)[:-1]
        hit_hashes = hash_uint64(
            query_pos.astype(np.uint64),
            source_pos - source_pos[pair_starts].repeat(counts),
        )
        signatures = (
            np.add.reduceat(hit_hashes, pair_starts)
            + content_hashes[source_ids] * ~all_distinct[source_ids]
        )
        keep_mask = np.zeros(len(counts), bool)
        keep_mask[np.unique(signatures, return_index=True)[1]] = True
        query_pos = query_pos[keep_mask.repeat(counts)]
        counts = counts[keep_mask]
        query_ids = query_ids[keep_mask]
        source_ids = source_ids[keep_mask]

        # Map all pairs onto one axis, padding each on both sides by its query segment's length.
        base_offsets = lengths_to_offsets(3 * sizes[query_ids])[:-1] + sizes[query_ids]
        padded_pos = query_pos + (base_offsets - offsets[query_ids]).repeat(counts)
        starts, ends = find_dense_ranges(padded_pos, min_length, threshold)
        is_maximal = np.diff(ends, prepend=-1) != 0
        starts = starts[is_maximal]
        ends = ends[is_maximal]
        pair_idx = base_offsets.searchsorted(starts, "right") - 1
        yield query_ids[pair_idx], source_ids[pair_idx], starts - base_offsets[
            pair_idx
        ], ends - base_offsets[pair_idx]


def _fast_unique(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return unique values, first indices and inverse without ``np.unique``'s slow stable sort."""
    order = np.argsort(values)
    sorted_values = values[order]
    inverse = np.empty_like(order)
    is_group_start = np.diff(sorted_values, prepend=~sorted_values[:1]) != 0
    inverse[order] = np.cumsum(is_group_start) - 1
    first_indices = order[is_group_start]
    np.minimum.at(
        first_indices, inverse[order[~is_group_start]], order[~is_group_start]
    )
    return sorted_values[is_group_start], first_indices, inverse


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative values and return them with their original indices.

    Uses a fast path when each value and its index can be packed into one 64-bit integer.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.sort(values), np.argsort(values, kind="stable")
    packed = values << index_bits | np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def _first_equivalent_source_mask(
    postings: np.ndarray,
    positions: np.ndarray,
    segment_ids: np.ndarray,
    content_hashes: np.ndarray,
) -> np.ndarray:
    """Return a mask selecting the postings of the first source in each group of equivalent sources.

    Sources are equivalent if they have the same content hash, shingles and relative offsets.
    """
    base_offsets = np.full(len(content_hashes), np.iinfo(np.int64).max)
    signatures = content_hashes.copy()
    np.minimum.at(base_offsets, segment_ids, positions)
    posting_hashes = hash_uint64(
        (postings - segment_ids).view(np.uint64), positions - base_offsets[segment_ids]
    )
    np.add.at(signatures, segment_ids, posting_hashes)
    is_first = np.zeros(len(content_hashes), bool)
    is_first[np.unique(signatures, return_index=True)[1]] = True
    return is_first[segment_ids]


def _match_shingles(
    query: np.ndarray, source: np.ndarray, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of shared shingles in ``query`` and in ``source``.

    If a shingle repeats in ``source``, use the occurrence nearest its query position + ``shift``.
    """
    order = source.argsort(kind="stable")
    sorted_source, size = source[order], len(source)
    if size and (sorted_source[1:] != sorted_source[:-1]).all():
        source_pos = order.take(sorted_source.searchsorted(query), mode="clip")
        [query_pos] = (source[source_pos] == query).nonzero()
        return query_pos, source_pos[query_pos]
    low, high = (
        np.searchsorted(sorted_source, query, side) for side in ("left", "right")
    )
    query_pos = np.flatnonzero(high > low)
    low, high, expected_pos = low[query_pos], high[query_pos], query_pos + shift
    composite_keys = np.searchsorted(sorted_source, sorted_source) * size + order
    insert_idx = np.searchsorted(composite_keys, low * size + expected_pos)
    prev_pos, next_pos = (
        order[np.clip(i, low, high - 1)] for i in (insert_idx - 1, insert_idx)
    )
    return query_pos, np.where(
        expected_pos - prev_pos <= next_pos - expected_pos, prev_pos, next_pos
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if left.tobytes() == right.tobytes():
        return 1.0
    a, b = set(left.tolist()), set(right.tolist())
    n_shared = len(a & b)
    return n_shared / (len(a) + len(b) - n_shared)
