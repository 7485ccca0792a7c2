"""Vectorised split, concatenate and reduce operations on Arrow arrays of byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagehop.llm.words import utf8_bytes

Strings = pa.LargeBinaryArray
Transform = Callable[[Strings], Strings]


def strings_from_offsets(items: np.ndarray, offsets: np.ndarray) -> Strings:
    """Build one byte string from the items between each pair of consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lengths(strings: Strings) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy()


def split_at(strings: Strings, positions: np.ndarray | int) -> tuple[Strings, Strings]:
    """Split each string into a prefix and a suffix. Out-of-range positions are clamped."""
    data, offsets = utf8_bytes(strings)
    split_offsets = offsets.repeat(2)[:-1]
    split_offsets[1::2] += np.clip(positions, 0, np.diff(offsets))
    parts = strings_from_offsets(data, split_offsets)
    prefix_indices = 2 * np.arange(len(strings))
    return parts.take(prefix_indices), parts.take(prefix_indices + 1)


def concatenate(*columns: Strings) -> Strings:
    """Concatenate several string arrays element-wise."""
    return pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary()))


def concatenate_runs(strings: Strings, run_offsets: np.ndarray) -> Strings:
    """Concatenate the strings between each pair of consecutive offsets."""
    data, byte_offsets = utf8_bytes(strings)
    return strings_from_offsets(data, byte_offsets[run_offsets])


def map_distinct(transform: Transform, strings: Strings) -> Strings:
    """Apply ``transform`` to the strings, evaluating each distinct value only once."""
    encoded = strings.dictionary_encode()
    return transform(encoded.dictionary).take(encoded.indices)


def transform_by_length(
    strings: Strings, threshold: int, short_fn: Transform, long_fn: Transform
) -> Strings:
    """Apply ``short_fn`` to strings of at most ``threshold`` bytes and ``long_fn`` to the rest."""
    result = strings
    is_short = byte_lengths(strings) <= threshold
    for mask, transform in ((is_short, short_fn), (~is_short, long_fn)):
        if mask.any():
            result = pc.replace_with_mask(result, mask, transform(strings.filter(mask)))
    return result


def tree_reduce(
    strings: Strings,
    leaf_fn: Transform,
    combine_fn: Callable[[Strings, Strings], Strings],
    max_leaf_items: int,
    item_bytes: int = 1,
) -> Strings:
    """Recursively split strings in half, transform the leaves and combine the results.

    All strings are reduced together, so ``combine_fn`` is called once per tree level.
    """

    def reduce(nodes: Strings) -> Strings:
        return transform_by_length(
            nodes, max_leaf_items * item_bytes, leaf_fn, split_and_combine
        )

    def split_and_combine(parents: Strings) -> Strings:
        midpoints = byte_lengths(parents) // (2 * item_bytes) * item_bytes
        halves = reduce(pa.concat_arrays(split_at(parents, midpoints)))
        return combine_fn(halves[: len(parents)], halves[len(parents) :])

    return reduce(strings)
