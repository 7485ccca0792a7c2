"""NumPy helpers, mostly for variable-length sequences concatenated into one flat array."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def local_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def hash_uint64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Apply a bijective hash to uint64 values. Each seed gives an independent hash function."""
    # The increment and the two multipliers of the SplitMix64 generator.
    mixed = values + np.atleast_1d(seed + 1).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
