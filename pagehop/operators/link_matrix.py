"""Block matrix representation of edges, for iterations where most pages of a large graph are active.

Pages are hash-partitioned into blocks, and each block is cached with its outgoing edges. The
targets for each pair of blocks never change, so their ids are shuffled once. An iteration then
shuffles only an array of partial sums per pair of blocks, without ids, rows or page state.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from pagehop.operators.iteration import CHECKPOINT_INTERVAL
from pagehop.operators.skew import HotKeys
from pagehop.session import session_settings
from pagehop.sources.scratch import checkpoint, shared_folder, trigger_driver_gc
from pagehop.sources.shipping import ship_package

# Below this edge count, DataFrame iteration finishes before Python workers would pay off.
MIN_EDGES = 2_000_000

# Edge limits for blocks processed whole and tile by tile. A page receives a partial sum from every
# block that links to it, so fewer blocks mean less shuffle data per iteration.
MAX_EDGES_PER_BLOCK = 6_000_000
MAX_TILED_EDGES_PER_BLOCK = 20_000_000

BATCHES_PER_PACKING, PAGES_PER_PACK = 50, 100_000

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

EDGE = np.dtype([("sender", "i4"), ("dst", "i8"), ("share", "f8")])

Parts = dict[type, list]


class PropagationRule(NamedTuple):
    """Parameters for propagating rank deltas.

    A page sends ``damping`` times its delta if the delta exceeds ``threshold``, and seeds also gain
    ``restart`` in each iteration. With ``backward``, deltas propagate along reversed edges.
    """

    damping: float
    threshold: float = 0.0
    restart: float = 0.0
    backward: bool = False


class PackedLinks(bytes):
    """Arrow-serialized ``(src, dst, share)`` rows."""


class PackedSeeds(bytes):
    """Arrow-serialized ``(id, rank, delta)`` rows."""


class TargetIds(NamedTuple):
    """The page ids in a block that block ``origin`` links to, delta-encoded as byte planes."""

    origin: int
    gaps: np.ndarray


class PartialSums(NamedTuple):
    """Nonzero sums from block ``origin`` in one iteration; ``filled`` is their target bitmask."""

    origin: int
    wave: int
    filled: np.ndarray
    planes: np.ndarray


class Tile(NamedTuple):
    """The edges from one block to another, sorted by target, using just over four bytes each.

    Each edge has a ``sender`` index and a bit in ``opens``, set for the first edge of each target.
    ``odd`` indexes the edges whose share exceeds their sender's minimum; only those shares are
    stored, in ``odd_share``.
    """

    sender: np.ndarray
    opens: np.ndarray
    n_targets: int
    odd: np.ndarray
    odd_share: np.ndarray

    def per_target(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-edge values to one value per target."""
        return reducer.reduceat(values, set_bit_indices(self.opens))

    def per_edge(self, values: np.ndarray) -> np.ndarray:
        """Expand per-target values to one value per edge."""
        return values.repeat(
            np.diff(set_bit_indices(self.opens), append=len(self.sender))
        )


class Block(NamedTuple):
    """A partition of pages, where ``tiles[n]`` holds their outgoing edges to block ``n``.

    ``routes[n]`` holds the indices into ``ids`` of the targets of the incoming tile from block
    ``n``. ``loops`` holds the edge indices of self-loops, numbered across all tiles.
    """

    ids: np.ndarray
    least_share: np.ndarray
    tiles: list[Tile]
    routes: dict[int, np.ndarray]
    loops: np.ndarray

    def shares(self, tile: Tile) -> np.ndarray:
        """Return the share of each edge in a tile."""
        shares = self.least_share.take(tile.sender)
        shares[tile.odd] = tile.odd_share
        return shares


class BlockState(NamedTuple):
    """A block's page state, plus sender count, receiver count and rank gain per recent iteration."""

    seeded: np.ndarray
    rank: np.ndarray
    delta: np.ndarray
    history: np.ndarray


def should_use_matrix(edges: DataFrame, cost_per_edge: int = 1) -> bool:
    """Return whether the graph is large enough and has no hot source key that would skew a block.

    ``cost_per_edge`` is the cost of the DataFrame iteration being replaced, relative to ranking.
    """
    n_edges = edges.count()
    if n_edges * cost_per_edge < MIN_EDGES:
        return False
    shuffle_conf = {
        "spark.sql.shuffle.partitions": math.ceil(n_edges / MAX_EDGES_PER_BLOCK / 2)
    }
    with session_settings(edges.sparkSession, shuffle_conf):
        return not HotKeys.find(edges, ["src"], n_edges)


class LinkMatrix:
    """Cached blocks and their current ranking state. Create one with :func:`link_matrix`."""

    def __init__(
        self, edges: DataFrame, seeds: DataFrame, edges_per_block: int
    ) -> None:
        self._spark = edges.sparkSession
        cores = self._spark.sparkContext.defaultParallelism
        self.n_blocks = cores * max(
            1, math.ceil(edges.count() / (cores * edges_per_block))
        )
        weight_col, build_block = (
            ("share", _build_block)
            if "share" in edges.columns
            else ("n_links", _build_normalized_block)
        )
        weighted = edges.selectExpr(
            "bigint(src)", "bigint(dst)", f"double({weight_col})"
        )
        links = self.deal(weighted, PackedLinks)
        packed_seeds = self.deal(
            seeds.selectExpr("bigint(id)", "double(rank)", "double(delta)"), PackedSeeds
        )
        targets = self.exchange(
            partial(_emit_target_ids, n_blocks=self.n_blocks), links
        )
        self.blocks = map_blocks(
            partial(build_block, n_blocks=self.n_blocks), links, targets, packed_seeds
        )
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._scores = self._saved = map_blocks(
            _init_block_state, self.blocks, packed_seeds
        )

    def run(
        self, rule: PropagationRule, limit: float = math.inf
    ) -> list[tuple[int, int, float]]:
        """Propagate deltas until no page sends any, for at most ``limit`` iterations.

        Returns the sender count, receiver count and total rank gain of each iteration with senders.
        """
        history = []
        while len(history) < limit:
            n_iterations = min(CHECKPOINT_INTERVAL, limit - len(history))
            message_rdds = []
            for iteration in range(n_iterations):
                scores = [self._scores] if rule.restart or not message_rdds else []
                emit_sums = partial(_emit_partial_sums, wave=iteration, rule=rule)
                message_rdds.append(
                    self.exchange(emit_sums, self.blocks, *message_rdds[-1:], *scores)
                )
            apply_sums = partial(_apply_partial_sums, count=n_iterations, rule=rule)
            ordered_inputs = reduce(
                RDD.union, [self.blocks, self._scores, *message_rdds]
            )
            self._scores = ordered_inputs.mapPartitions(
                apply_sums, preservesPartitioning=True
            )
            totals = self.save(self._scores, attrgetter("history"))
            history += [
                (int(n_senders), int(n_receivers), gain)
                for n_senders, n_receivers, gain in totals.tolist()
                if n_senders
            ]
            if not totals[-1, 0]:
                break
        return history

    def rows(self) -> DataFrame:
        """Return ``(id, rank, delta)`` for the seeds and all pages with a nonzero rank."""
        schema = "id BIGINT, rank DOUBLE, delta DOUBLE"
        return checkpoint(self.table(_get_reached_pages, self._scores, schema))

    def table(
        self, func: Callable[[Parts], pa.Table], state: RDD, schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``func`` to each block and its state."""
        packs = map_blocks(func, self.blocks, state).values().flatMap(_split_into_packs)
        return self._spark.createDataFrame(packs, "pack BINARY").mapInArrow(
            _unpack_batches, schema
        )

    def save(self, state: RDD, metric: Callable) -> float | np.ndarray:
        """Checkpoint ``state``, unpersist the previous state and sum ``metric`` over the blocks."""
        state.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        total = state.values().map(metric).sum()
        self._saved.unpersist()
        self._saved = state
        trigger_driver_gc(self._spark)
        return total

    def release(self) -> None:
        """Unpersist the cached blocks and state."""
        self.blocks.unpersist()
        self._saved.unpersist()

    def deal(self, rows: DataFrame, kind: type[bytes]) -> RDD:
        """Hash-partition rows into blocks by their first column, shuffling serialized batches."""
        packs = rows.mapInArrow(
            partial(_pack_by_block, n_blocks=self.n_blocks), "block INT, pack BINARY"
        )
        return packs.rdd.mapValues(kind).partitionBy(self.n_blocks)

    def exchange(self, func: Callable, *inputs: RDD) -> RDD:
        """Call ``func(number, parts)`` per block and shuffle the emitted ``(block, value)`` pairs."""
        messages = map_blocks(lambda parts: parts, *inputs).flatMap(
            lambda item: func(*item)
        )
        return messages.partitionBy(self.n_blocks)


@contextmanager
def link_matrix(
    edges: DataFrame, seeds: DataFrame | None = None, tile_by_tile: bool = True
) -> Iterator[LinkMatrix]:
    """Cache ``(src, dst, share)`` edges as a matrix, seeded with distinct ``(id, rank, delta)`` rows.

    If ``edges`` has ``n_links`` instead of ``share``, each block normalizes the counts into shares.
    Set ``tile_by_tile`` to false to get smaller blocks for work that processes a whole block at once.
    """
    shared_folder(edges.sparkSession)
    ship_package(edges.sparkSession)
    if seeds is None:
        seeds = edges.sparkSession.range(0).selectExpr(
            "id", "0D AS rank", "0D AS delta"
        )
    edges_per_block = MAX_TILED_EDGES_PER_BLOCK if tile_by_tile else MAX_EDGES_PER_BLOCK
    matrix = LinkMatrix(edges, seeds, edges_per_block)
    try:
        yield matrix
    finally:
        matrix.release()


def map_blocks(func: Callable[[Parts], object], *inputs: RDD) -> RDD:
    """Apply ``func`` to each block's values, grouped by type.

    Co-partitioned inputs are unioned without a shuffle.
    """

    def map_partition(items: Iterable[tuple]) -> Iterator[tuple]:
        groups = defaultdict(lambda: defaultdict(list))
        for block, value in items:
            groups[block][type(value)].append(value)
        return ((block, func(parts)) for block, parts in groups.items())

    return reduce(RDD.union, inputs).mapPartitions(
        map_partition, preservesPartitioning=True
    )


def sort_by_block(ids: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ids by block, and the block boundary offsets."""
    hashes = ids.view(np.uint64) * GOLDEN_RATIO
    hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO
    blocks = ((hashes >> 32) % n_blocks).astype(np.min_scalar_type(n_blocks))
    order = np.argsort(blocks, kind="stable")
    return order, blocks[order].searchsorted(np.arange(n_blocks + 1))


def set_bit_indices(bitmask: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in a bitmask created by ``np.packbits``."""
    return np.flatnonzero(np.unpackbits(bitmask).view(bool))


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into one plane per byte position, so similar values compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.copy()


def _from_byte_planes(planes: np.ndarray, kind: type) -> np.ndarray:
    return planes.T.ravel().view(kind)


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _pack_by_block(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_PACKING)):
        rows = pa.Table.from_batches(chunk).combine_chunks()
        order, bounds = sort_by_block(rows.column(0).to_numpy(), n_blocks)
        packs = [
            _serialize_table(rows.take(indices))
            for indices in np.split(order, bounds[1:-1])
        ]
        yield pa.record_batch(
            {"block": np.arange(n_blocks, dtype=np.int32), "pack": packs}
        )


def _split_into_packs(rows: pa.Table) -> Iterator[tuple[bytes]]:
    for start in range(0, rows.num_rows, PAGES_PER_PACK):
        yield (_serialize_table(rows.slice(start, PAGES_PER_PACK)),)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["pack"]:
            yield from pa.ipc.open_stream(pack.as_buffer())


def unpack_columns(packs: list[bytes], *dtypes: type) -> list[np.ndarray]:
    """Deserialize the leading columns of packed rows into one array per entry in ``dtypes``."""
    tables = [pa.ipc.open_stream(pack).read_all() for pack in packs]
    return [
        np.concatenate(
            [np.empty(0, dtype), *(table.column(index).to_numpy() for table in tables)]
        )
        for index, dtype in enumerate(dtypes)
    ]


def _unpack_links(parts: Parts, n_blocks: int) -> Iterator[list[np.ndarray]]:
    """Yield a block's ``src``, ``dst`` and ``share`` in chunks about the size used for packing."""
    for start in range(0, len(parts[PackedLinks]), n_blocks):
        yield unpack_columns(
            parts[PackedLinks][start : start + n_blocks], np.int64, np.int64, np.float64
        )


def _emit_target_ids(
    number: int, parts: Parts, n_blocks: int
) -> Iterator[tuple[int, TargetIds]]:
    targets = _sorted_unique(
        *(_sorted_unique(dst) for _, dst, _ in _unpack_links(parts, n_blocks))
    )
    order, bounds = sort_by_block(targets, n_blocks)
    for block, ids in enumerate(np.split(targets[order], bounds[1:-1])):
        yield block, TargetIds(number, _to_byte_planes(np.diff(ids, prepend=0)))


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values[_run_start_mask(values)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _build_block(parts: Parts, n_blocks: int) -> Block:
    senders = (_sorted_unique(src) for src, _, _ in _unpack_links(parts, n_blocks))
    targets = dict.fromkeys(range(n_blocks), np.empty(0, np.int64))
    targets |= {
        origin: _from_byte_planes(gaps, np.int64).cumsum()
        for origin, gaps in parts[TargetIds]
    }
    ids = _sorted_unique(
        *senders, *unpack_columns(parts[PackedSeeds], np.int64), *targets.values()
    )
    routes = {
        n: ids.searchsorted(targets.pop(n)).astype(np.int32) for n in range(n_blocks)
    }
    get_indices = pd.Index(ids).get_indexer
    min_share = np.full(len(ids), np.inf)
    chunks_by_tile = [[np.empty(0, EDGE)] for _ in range(n_blocks)]
    for src, dst, share in _unpack_links(parts, n_blocks):
        sender = get_indices(src)
        edges = np.empty(len(src), EDGE)
        edges["sender"], edges["dst"], edges["share"] = sender, dst, share
        np.minimum.at(min_share, sender, share)
        order, bounds = sort_by_block(dst, n_blocks)
        for chunks, indices in zip(
            chunks_by_tile, np.split(order, bounds[1:-1]), strict=True
        ):
            chunks.append(edges.take(indices))
    min_share[np.isinf(min_share)] = 0

    tiles, self_loops, n_edges = [], [], 0
    while chunks_by_tile:
        edges = np.concatenate(chunks_by_tile.pop(0))
        edges = edges.take(np.argsort(edges["dst"]))
        tiles.append(_build_tile(edges, min_share))
        self_loops.append(
            n_edges + np.flatnonzero(ids.take(edges["sender"]) == edges["dst"])
        )
        n_edges += len(edges)
    return Block(ids, min_share, tiles, routes, np.concatenate(self_loops))


def _build_tile(edges: np.ndarray, min_share: np.ndarray) -> Tile:
    sender = edges["sender"].copy()
    target_starts = _run_start_mask(edges["dst"])
    override_indices = np.flatnonzero(edges["share"] != min_share.take(sender)).astype(
        np.int32
    )
    return Tile(
        sender,
        np.packbits(target_starts),
        np.count_nonzero(target_starts),
        override_indices,
        edges["share"][override_indices],
    )


def _build_normalized_block(parts: Parts, n_blocks: int) -> Block:
    """Build a block from link counts and normalize them by each sender's out-degree."""
    block = _build_block(parts, n_blocks)
    n_out = np.zeros(len(block.ids))
    for tile in block.tiles:
        np.add.at(n_out, tile.sender, block.shares(tile))
    for tile in block.tiles:
        tile.odd_share[:] /= n_out.take(tile.sender[tile.odd])
    block.least_share[:] /= np.maximum(n_out, 1)
    return block


def _init_block_state(parts: Parts) -> BlockState:
    [block] = parts[Block]
    seed_ids, *values = unpack_columns(
        parts[PackedSeeds], np.int64, np.float64, np.float64
    )
    indices = block.ids.searchsorted(seed_ids)
    dense_values = np.zeros((2, len(block.ids)))
    dense_values[:, indices] = values
    return BlockState(
        np.bincount(indices, minlength=len(block.ids)) > 0, *dense_values, np.empty(0)
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.float64, copy=False)


def _sum_incoming_deltas(
    block: Block, messages: Iterable[PartialSums], rule: PropagationRule
) -> np.ndarray:
    delta = np.zeros(len(block.ids))
    for sums in sorted(messages, key=attrgetter("origin")):
        indices = set_bit_indices(sums.filled)
        values = _from_byte_planes(sums.planes, np.float64)
        if rule.backward:
            tile = block.tiles[sums.origin]
            edge_values = tile.per_edge(_sum_by_index(indices, values, tile.n_targets))
            np.add.at(delta, tile.sender, edge_values * block.shares(tile))
        else:
            delta[block.routes[sums.origin][indices]] += values
    return delta


def _totals(block: Block, sent_deltas: np.ndarray) -> Iterator[np.ndarray]:
    """For each tile, yield the share-weighted sum of ``sent_deltas`` per target."""
    min_contributions = sent_deltas * block.least_share
    for tile in block.tiles:
        contributions = min_contributions.take(tile.sender)
        contributions[tile.odd] = (
            sent_deltas.take(tile.sender[tile.odd]) * tile.odd_share
        )
        yield tile.per_target(np.add, contributions)


def _emit_partial_sums(
    number: int, parts: Parts, wave: int, rule: PropagationRule
) -> Iterator[tuple[int, PartialSums]]:
    [block] = parts[Block]
    delta = (
        _sum_incoming_deltas(block, parts[PartialSums], rule)
        if wave
        else parts[BlockState][0].delta
    )
    if wave and rule.restart:
        delta += rule.restart * parts[BlockState][0].seeded
    sent_deltas = np.where(delta > rule.threshold, rule.damping * delta, 0)
    if not sent_deltas.any():
        return
    if rule.backward:
        outgoing = (
            (target, sent_deltas[route]) for target, route in block.routes.items()
        )
    else:
        outgoing = enumerate(_totals(block, sent_deltas))
    for target, values in outgoing:
        if (nonzero := values != 0).any():
            yield target, PartialSums(
                number, wave, np.packbits(nonzero), _to_byte_planes(values[nonzero])
            )


def _apply_partial_sums(
    items: Iterable[tuple], count: int, rule: PropagationRule
) -> Iterator[tuple[int, BlockState]]:
    """Update a block's state with ``count`` iterations of partial sums.

    ``items`` must yield the block, its state and then its partial sums, grouped by iteration. Only
    one iteration's partial sums are held in memory at a time.
    """
    items = iter(items)
    if not (head := list(islice(items, 2))):
        return
    (number, block), (_, (seeded, rank, delta, _)) = head
    sums_by_iteration = groupby((sums for _, sums in items), attrgetter("wave"))
    incoming_deltas = {
        iteration: _sum_incoming_deltas(block, messages, rule)
        for iteration, messages in sums_by_iteration
    }
    has_links = np.zeros(len(block.ids), bool)
    history = []
    for senders in (
        block.routes.values() if rule.backward else (t.sender for t in block.tiles)
    ):
        has_links[senders] = True
    for iteration in range(count):
        n_senders = np.count_nonzero(has_links & (delta > rule.threshold))
        delta = incoming_deltas.get(iteration, 0.0) + rule.restart * seeded
        rank = rank + delta
        history.append((n_senders, np.count_nonzero(delta), delta.sum()))
    yield number, BlockState(seeded, rank, delta, np.array(history))


def _get_reached_pages(parts: Parts) -> pa.Table:
    [block], [state] = parts[Block], parts[BlockState]
    rows = pa.table({"id": block.ids, "rank": state.rank, "delta": state.delta})
    return rows.filter(state.seeded | (state.rank != 0))
