"""Louvain local-moving iterations on a block matrix, for levels with many edges.

Each iteration shuffles one label per page and neighbouring block instead of one row per edge. Each
block then scores the candidate communities of its own pages.
"""

from collections.abc import Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from pagehop.operators.link_matrix import (
    Block,
    LinkMatrix,
    Parts,
    Tile,
    sort_by_block,
    map_blocks,
)
from pagehop.sources.scratch import materialize

# The constants of XXH64, and the seed that Spark's xxhash64 uses.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
SPARK_SEED = 42


class MembershipState(NamedTuple):
    """A block's community labels after an iteration.

    ``before`` holds the previous labels, and ``merit`` their contribution to unnormalized modularity.
    """

    label: np.ndarray
    degree: np.ndarray
    before: np.ndarray
    merit: float


class VolumeMessage(NamedTuple):
    """Community labels and their volumes (sums of member degrees), sent by block ``origin``."""

    origin: int
    label: np.ndarray
    volume: np.ndarray


class NeighborMessage(VolumeMessage):
    """The community label and volume of each page in ``origin`` adjacent to the receiving block."""


class BlockMoves:
    """Runs the Louvain local-moving phase over symmetric edges weighted by ``share``."""

    def __init__(self, matrix: LinkMatrix, penalty: float, level: int) -> None:
        self._matrix = matrix
        self._choose = partial(_choose, penalty=penalty, level=level)
        self._members = map_blocks(_init_singleton_communities, matrix.blocks)
        self._turn = 0

    def take_turn(self) -> tuple[RDD, float]:
        """Run one iteration and return the new state and the score of the previous labels."""
        matrix, state = self._matrix, self._members
        partial_volumes = matrix.exchange(
            partial(_compute_partial_volumes, n_blocks=matrix.n_blocks), state
        )
        volumes = matrix.exchange(_aggregate_volumes, partial_volumes)
        neighbor_messages = matrix.exchange(
            _send_neighbor_messages, matrix.blocks, state, volumes
        )
        choose_labels = partial(self._choose, turn=self._turn)
        self._members = map_blocks(
            choose_labels, matrix.blocks, state, volumes, neighbor_messages
        )
        self._turn += 1
        return self._members, matrix.save(self._members, attrgetter("merit"))

    def labels_before(self, state: RDD) -> DataFrame:
        """Return ``(id, label)`` as of the start of the iteration that produced ``state``."""
        return materialize(
            self._matrix.table(_previous_labels, state, "id BIGINT, label BIGINT")
        )


def xxhash64(number: int, ids: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64(number, id)`` in NumPy for a non-negative INT and BIGINT ids."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    def avalanche(values: np.ndarray) -> np.ndarray:
        values = (values ^ values >> 33) * PRIME_2
        values = (values ^ values >> 29) * PRIME_3
        return values ^ values >> 32

    seed = np.array([number], np.uint64) * PRIME_1 ^ (SPARK_SEED + PRIME_5 + 4)
    seed = avalanche(rotate_left(seed, 23) * PRIME_2 + PRIME_3)
    mixed = (seed + PRIME_5 + 8) ^ rotate_left(
        ids.view(np.uint64) * PRIME_2, 31
    ) * PRIME_1
    return avalanche(rotate_left(mixed, 27) * PRIME_1 + PRIME_4).view(np.int64)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _concat_messages(messages: list[VolumeMessage]) -> tuple[np.ndarray, np.ndarray]:
    _, labels, volumes = zip(
        (0, np.empty(0, np.int64), np.empty(0)), *messages, strict=True
    )
    return np.concatenate(labels), np.concatenate(volumes)


def _init_singleton_communities(parts: Parts) -> MembershipState:
    [block] = parts[Block]
    degree = np.zeros(len(block.ids))
    for tile in block.tiles:
        np.add.at(degree, tile.sender, block.shares(tile))
    return MembershipState(block.ids, degree, block.ids, 0)


def _compute_partial_volumes(
    number: int, parts: Parts, n_blocks: int
) -> Iterator[tuple[int, VolumeMessage]]:
    [state] = parts[MembershipState]
    labels, codes = _dictionary_encode(state.label)
    volumes, (order, bounds) = np.bincount(codes, state.degree), sort_by_block(
        labels, n_blocks
    )
    for owner, indices in enumerate(np.split(order, bounds[1:-1])):
        yield owner, VolumeMessage(number, labels[indices], volumes[indices])


def _aggregate_volumes(
    number: int, parts: Parts
) -> Iterator[tuple[int, VolumeMessage]]:
    labels, volumes = _concat_messages(parts[VolumeMessage])
    codes = _dictionary_encode(labels)[1]
    totals = np.bincount(codes, volumes)[codes]
    for origin, requested_labels, _ in parts[VolumeMessage]:
        yield origin, VolumeMessage(
            number, requested_labels, totals[: len(requested_labels)]
        )
        totals = totals[len(requested_labels) :]


def _lookup_member_volumes(parts: Parts) -> np.ndarray:
    labels, volumes = _concat_messages(parts[VolumeMessage])
    return volumes[
        _dictionary_encode(np.concatenate([labels, parts[MembershipState][0].label]))[
            1
        ][len(labels) :]
    ]


def _send_neighbor_messages(
    number: int, parts: Parts
) -> Iterator[tuple[int, NeighborMessage]]:
    [block], [state], volumes = (
        parts[Block],
        parts[MembershipState],
        _lookup_member_volumes(parts),
    )
    for origin, route in block.routes.items():
        yield origin, NeighborMessage(number, state.label[route], volumes[route])


def _choose(parts: Parts, penalty: float, level: int, turn: int) -> MembershipState:
    [block], [state] = parts[Block], parts[MembershipState]
    if not (n_pages := len(block.ids)):
        return state
    neighbor_labels, neighbor_volumes = _concat_messages(
        sorted(parts[NeighborMessage], key=attrgetter("origin"))
    )
    labels, codes = _dictionary_encode(np.concatenate([state.label, neighbor_labels]))
    volumes = np.zeros(len(labels))
    volumes[codes] = np.concatenate([_lookup_member_volumes(parts), neighbor_volumes])

    # The current community is a candidate even with no edge to it. Self-loops add no weight.
    page = np.concatenate([np.arange(n_pages), *(tile.sender for tile in block.tiles)])
    codes_by_tile = np.split(
        codes[n_pages:], np.cumsum([tile.n_targets for tile in block.tiles])[:-1]
    )
    neighbor_codes = map(Tile.per_edge, block.tiles, codes_by_tile)
    packed_keys = page << 32 | np.concatenate([codes[:n_pages], *neighbor_codes])
    weights = np.concatenate([np.zeros(n_pages), *map(block.shares, block.tiles)])
    weights[n_pages + block.loops] = 0
    order = np.argsort(packed_keys)
    starts = np.flatnonzero(np.diff(packed_keys[order], prepend=-1))
    weight = np.add.reduceat(weights[order], starts)
    packed_keys = packed_keys[order[starts]]

    page = packed_keys >> 32
    candidate = packed_keys.astype(np.int32)
    is_current = candidate == codes[page]
    degree = state.degree[page]
    volume = volumes[candidate]
    score = (
        weight[is_current] - penalty * degree[is_current] * volume[is_current]
    ).sum()
    gain = weight - penalty * degree * (volume - is_current * degree)
    gain += (xxhash64(level, labels) % 1000003 * 1e-12)[candidate]
    gain[~is_current & (xxhash64(turn, block.ids) % 3 == 0)[page]] = -np.inf
    is_best = (
        gain == np.maximum.reduceat(gain, page.searchsorted(np.arange(n_pages)))[page]
    )
    new_labels = np.full(n_pages, np.iinfo(np.int64).max)
    np.minimum.at(new_labels, page[is_best], labels[candidate[is_best]])
    return MembershipState(new_labels, state.degree, state.label, float(score))


def _previous_labels(parts: Parts) -> pa.Table:
    return pa.table(
        {"id": parts[Block][0].ids, "label": parts[MembershipState][0].before}
    )
