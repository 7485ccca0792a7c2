"""Count links within and between components.

Large graphs avoid joining each link to the components of both endpoints. Instead, the links are
partitioned into blocks once, and only the component ids of each block's targets are shuffled to it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagehop.operators.link_matrix import (
    Block,
    Parts,
    link_matrix,
    should_use_matrix,
    unpack_columns,
)
from pagehop.operators.skew import join_ends
from pagehop.sources.scratch import materialize

LINK_COUNT_COLUMNS = ["n_inner", "n_entering", "n_leaving"]


class PackedComponents(bytes):
    """Packed ``(id, component)`` rows."""


class TargetComponents(NamedTuple):
    """Component ids of the pages in block ``origin`` that the receiving block links to."""

    origin: int
    components: np.ndarray


def count_component_links(components: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``LINK_COUNT_COLUMNS`` per ``component``.

    ``components`` must have one ``(id, component)`` row for every link endpoint.
    """
    if should_use_matrix(pairs):
        return _count_in_blocks(components, pairs)
    endpoints = join_ends(pairs, components).selectExpr(
        "n_links",
        "src_component = dst_component AS inside",
        "stack(2, src_component, true, dst_component, false) AS (component, at_src)",
    )
    return endpoints.groupBy("component").agg(
        expr("sum(n_links) FILTER (WHERE inside AND at_src) AS n_inner"),
        expr("sum(n_links) FILTER (WHERE NOT inside AND NOT at_src) AS n_entering"),
        expr("sum(n_links) FILTER (WHERE NOT inside AND at_src) AS n_leaving"),
    )


def _count_in_blocks(components: DataFrame, pairs: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} BIGINT" for name in ("component", *LINK_COUNT_COLUMNS))
    with link_matrix(pairs.withColumnRenamed("n_links", "share")) as matrix:
        packed = matrix.deal(
            components.selectExpr("bigint(id)", "bigint(component)"), PackedComponents
        )
        msgs = matrix.exchange(_emit_target_components, matrix.blocks, packed)
        counts = matrix.table(_count_block_links, packed.union(msgs), schema).groupBy(
            "component"
        )
        return materialize(
            counts.agg(*(F.sum(name).alias(name) for name in LINK_COUNT_COLUMNS))
        )


def _get_block_components(parts: Parts) -> np.ndarray:
    ids, components = unpack_columns(parts[PackedComponents], np.int64, np.int64)
    order = np.argsort(ids)
    return components[order[ids[order].searchsorted(parts[Block][0].ids)]]


def _emit_target_components(
    number: int, parts: Parts
) -> Iterator[tuple[int, TargetComponents]]:
    block_components = _get_block_components(parts)
    for origin, route in parts[Block][0].routes.items():
        yield origin, TargetComponents(number, block_components[route])


def _count_block_links(parts: Parts) -> pa.Table:
    [block], src_components = parts[Block], _get_block_components(parts)
    (n_inner, n_leaving), partial_counts = (
        np.zeros((2, len(src_components)), np.int64),
        [],
    )
    for origin, dst_components in parts[TargetComponents]:
        tile = block.tiles[origin]
        n_links = block.shares(tile).astype(np.int64)
        n_cross = n_links * (
            src_components.take(tile.sender) != tile.per_edge(dst_components)
        )
        np.add.at(n_inner, tile.sender, n_links - n_cross)
        np.add.at(n_leaving, tile.sender, n_cross)
        zeros = np.zeros_like(dst_components)
        partial_counts.append(
            _total(dst_components, zeros, tile.per_target(np.add, n_cross), zeros)
        )
    partial_counts.append(
        _total(src_components, n_inner, np.zeros_like(src_components), n_leaving)
    )
    return _total(*pa.concat_tables(partial_counts).columns)


def _total(*columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
    """Sum ``LINK_COUNT_COLUMNS`` by component (the first column), omitting those with no links."""
    table = pa.table(list(columns), ["component", *LINK_COUNT_COLUMNS])
    nonzero = table.filter(
        sum(table[name].to_numpy() for name in LINK_COUNT_COLUMNS) > 0
    )
    groups = nonzero.group_by("component", use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in LINK_COUNT_COLUMNS])
    return sums.rename_columns(table.column_names)
