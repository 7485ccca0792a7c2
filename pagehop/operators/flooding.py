"""Forward and backward breadth-first search (BFS) from a pivot page, on the block matrix.

Most edges of a link graph lie in one giant component. Each BFS level shuffles two bits per page
and neighbouring block. The component is then contracted to a single vertex, so the DataFrame-based
algorithms process only the remaining edges. They also handle paths beyond the BFS depth limit.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pagehop.operators.frames import literal_table
from pagehop.operators.link_matrix import (
    Block,
    Parts,
    PackedSeeds,
    link_matrix,
    map_blocks,
    set_bit_indices,
    unpack_columns,
)
from pagehop.sources.scratch import materialize

# BFS levels per job, and the number of jobs after which shortcutting is faster for the remainder.
LEVELS_PER_STRIDE, MAX_STRIDES = 6, 6

ABOVE = np.uint8(1)
BELOW = np.uint8(2)
BOTH = np.uint8(3)


class ReachabilityResult(NamedTuple):
    """The reachability flags from a pivot search, and the resulting contracted graph.

    ``marks`` is ``(id, above, below)``: whether the forward and the backward search reached a page.
    Pages with both flags are contracted into ``center``, their smallest id, and ``rest`` holds the
    remaining distinct ``(src, dst)`` edges. If the search is ``complete``, the flags are final and
    ``rest`` omits edges whose endpoints have different flags, since these cannot lie on a cycle.
    """

    marks: DataFrame
    center: int
    rest: DataFrame
    complete: bool

    def unmerge(self, components: DataFrame) -> DataFrame:
        """Expand ``(id, component)`` from the contracted graph back to the original graph."""
        is_center = col("id") == self.center
        center_rows = [] if self.complete else components.filter(is_center).take(1)
        component = lit(
            center_rows[0]["component"] if center_rows else self.center
        ).cast("long")
        merged = self.marks.filter("above AND below").select(
            "id", component.alias("component")
        )
        return merged.unionByName(components.filter(~is_center))


class VisitState(NamedTuple):
    """Direction bitmasks for a block's pages: visited (``seen``) and frontier (``fresh``)."""

    seen: np.ndarray
    fresh: np.ndarray


class FrontierMessage(NamedTuple):
    """Bitmaps of the targets reached from block ``origin`` and its pages that reach the pivot."""

    origin: int
    along: np.ndarray
    against: np.ndarray


class TargetMessage(NamedTuple):
    """Visit flags and contracted ids of pages in ``origin`` that the receiving block links to."""

    origin: int
    seen: np.ndarray
    ids: np.ndarray


def search_from_pivot(
    edges: DataFrame, pivots: DataFrame | None = None, directed: bool = True
) -> ReachabilityResult:
    """Run forward and backward BFS over distinct ``(src, dst)`` edges from a high-degree pivot.

    If given, ``pivots`` seeds the search instead. It must hold the distinct ``id`` values of
    mutually reachable pages.
    """
    seeds = (
        None
        if pivots is None
        else pivots.selectExpr("bigint(id) id", "0D rank", "0D delta")
    )
    with link_matrix(edges.withColumn("share", lit(1.0)), seeds) as matrix:
        if seeds is None:
            *_, pivot_id = matrix.blocks.values().flatMap(_find_pivot_candidate).max()
            seeds = literal_table(edges.sparkSession, [(pivot_id,)], "id BIGINT")
        state = map_blocks(
            _init_visit_state,
            matrix.blocks,
            matrix.deal(seeds.select("id"), PackedSeeds),
        )
        for _ in range(MAX_STRIDES):
            for _ in range(LEVELS_PER_STRIDE):
                state = matrix.exchange(
                    partial(_expand_frontier, directed=directed), matrix.blocks, state
                )
            state = map_blocks(
                partial(_receive_frontier, directed=directed), matrix.blocks, state
            )
            if complete := not matrix.save(
                state, lambda visits: np.count_nonzero(visits.fresh)
            ):
                break
        center = map_blocks(_min_merged_id, matrix.blocks, state).values().min()
        messages = matrix.exchange(
            partial(_send_target_messages, center=center), matrix.blocks, state
        )
        select_edges = partial(_remaining_edges, center=center, complete=complete)
        remaining = matrix.table(
            select_edges, state.union(messages), "src BIGINT, dst BIGINT"
        )
        remaining = materialize(remaining if complete else remaining.distinct())
        visited = matrix.table(
            _visited_pages, state, "id BIGINT, above BOOLEAN, below BOOLEAN"
        )
        return ReachabilityResult(materialize(visited), center, remaining, complete)


def _find_pivot_candidate(block: Block) -> Iterator[tuple[int, int, int]]:
    """Yield ``(score, out_degree, id)`` for the block's best pivot candidate.

    The score is the minimum of a page's out-degree and the number of blocks that link to it.
    """
    n_in, n_out = np.zeros((2, len(block.ids)), np.int64)
    for number, tile in enumerate(block.tiles):
        n_in[block.routes[number]] += 1
        np.add.at(n_out, tile.sender, 1)
    if len(scores := np.minimum(n_in, n_out)):
        best_index = np.argmax(scores << 32 | n_out)
        yield int(scores[best_index]), int(n_out[best_index]), int(
            block.ids[best_index]
        )


def _init_visit_state(parts: Parts) -> VisitState:
    [pivots] = unpack_columns(parts[PackedSeeds], np.int64)
    visited = np.isin(parts[Block][0].ids, pivots, assume_unique=True) * BOTH
    return VisitState(visited, visited)


def _receive_frontier(parts: Parts, directed: bool) -> VisitState:
    [block], [(visited, frontier)] = parts[Block], parts[VisitState]
    forward, backward = np.zeros((2, len(block.ids)), bool)
    for origin, forward_bits, backward_bits in parts[FrontierMessage]:
        forward[block.routes[origin][set_bit_indices(forward_bits)]] = True
        if backward_bits.any():
            tile = block.tiles[origin]
            reaches_pivot = tile.per_edge(
                np.unpackbits(backward_bits, count=tile.n_targets).view(bool)
            )
            backward[tile.sender[reaches_pivot]] = True
    reached = (
        forward * ABOVE | backward * BELOW if directed else (forward | backward) * BOTH
    )
    return VisitState(visited | reached, frontier | reached & ~visited)


def _expand_frontier(
    number: int, parts: Parts, directed: bool
) -> Iterator[tuple[int, VisitState | FrontierMessage]]:
    [block], (visited, frontier) = parts[Block], _receive_frontier(parts, directed)
    yield number, VisitState(visited, np.zeros_like(frontier))
    if frontier.any():
        forward = frontier & ABOVE > 0
        backward = frontier & BELOW > 0
        for dst_block, tile in enumerate(block.tiles):
            reached = tile.per_target(np.logical_or, forward.take(tile.sender))
            yield dst_block, FrontierMessage(
                number,
                np.packbits(reached),
                np.packbits(backward[block.routes[dst_block]]),
            )


def _min_merged_id(parts: Parts) -> int:
    merged_ids = parts[Block][0].ids[parts[VisitState][0].seen == BOTH]
    return int(merged_ids.min(initial=np.iinfo(np.int64).max))


def _send_target_messages(
    number: int, parts: Parts, center: int
) -> Iterator[tuple[int, TargetMessage]]:
    [block], [(visited, _)] = parts[Block], parts[VisitState]
    ids = np.where(visited == BOTH, center, block.ids)
    for origin, route in block.routes.items():
        yield origin, TargetMessage(number, visited[route], ids[route])


def _remaining_edges(parts: Parts, center: int, complete: bool) -> pa.Table:
    [block], [(visited, _)] = parts[Block], parts[VisitState]
    ids = np.where(visited == BOTH, center, block.ids)
    remaining = []
    for message in parts[TargetMessage]:
        tile = block.tiles[message.origin]
        src = ids.take(tile.sender)
        dst = tile.per_edge(message.ids)
        keep_mask = src != dst
        if complete:
            keep_mask &= visited.take(tile.sender) == tile.per_edge(message.seen)
        remaining.append(pa.table({"src": src[keep_mask], "dst": dst[keep_mask]}))
    return pa.concat_tables(remaining)


def _visited_pages(parts: Parts) -> pa.Table:
    [block], [(visited, _)] = parts[Block], parts[VisitState]
    table = pa.table(
        {"id": block.ids, "above": visited & ABOVE > 0, "below": visited & BELOW > 0}
    )
    return table.filter(visited > 0)
