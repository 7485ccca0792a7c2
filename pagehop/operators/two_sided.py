"""Shortest distances between two sets of pages, using bidirectional breadth-first search.

Each query is assigned a lane (one bit of a 64-bit block) and expands the smaller of its two
frontiers at each level. It stops when the searches meet or either frontier is empty, so a query
with one side disconnected never traverses the rest of the graph. Small frontiers are joined to the
stored edges without shuffling the edges.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagehop.operators.breadth_first import LANES_PER_BLOCK
from pagehop.operators.frames import union_all
from pagehop.operators.iteration import loop_settings
from pagehop.operators.skew import join_skewed, measure_size
from pagehop.operators.structure import add_reverse_edges


class BidirectionalSearchResult(NamedTuple):
    """``(block, lane, steps)`` for searches that met, and the page ids in the final state."""

    steps: DataFrame
    visited: DataFrame


def bidirectional_search(
    edges: DataFrame, seeds: DataFrame
) -> BidirectionalSearchResult:
    """Search forward and backward from the ``(block, id, forward, lanes)`` rows in ``seeds``."""
    directed = add_reverse_edges(edges).withColumnRenamed("src", "id")
    distances = []
    updates = seeds.selectExpr("*", "lanes AS heard", "0L AS seen", "0L AS front")
    with loop_settings(edges.sparkSession, measure_size(edges).n_rows):
        for level in count():
            state = _merge(updates).checkpoint()
            plan = _plan_next_expansion(state).checkpoint()
            distances.append(
                plan.selectExpr("block", "explode(met) AS lane", f"{level} AS steps")
            )
            active_blocks = plan.filter("(ahead | behind) != 0").drop("met")
            if not measure_size(active_blocks).n_rows:
                return BidirectionalSearchResult(
                    union_all(distances), state.select("id")
                )
            by_direction = join_skewed(state, active_blocks, "block").selectExpr(
                "block",
                "id",
                "ahead | behind AS open",
                "stack(2, true, seen_ahead, front_ahead, ahead, false, seen_behind, front_behind,"
                " behind) AS (forward, seen, front, growing)",
            )
            frontier = by_direction.selectExpr(
                "block", "id", "forward", "front & growing AS heard"
            )
            expanded = join_skewed(
                directed, frontier.filter("heard != 0"), ["id", "forward"]
            )
            active_state = by_direction.filter("(seen & open) != 0").selectExpr(
                "block",
                "id",
                "forward",
                "seen & open AS seen",
                "front & open & ~growing AS front",
            )
            msgs = expanded.selectExpr("block", "dst AS id", "forward", "heard")
            updates = active_state.unionByName(msgs, allowMissingColumns=True)


def _merge(updates: DataFrame) -> DataFrame:
    """Compute visited (``seen``) and frontier (``front``) masks per block, page and direction."""
    masks = []
    for direction, cond in (("ahead", "forward"), ("behind", "NOT forward")):
        visited, frontier, received = (
            f"coalesce(bit_or(if({cond}, {name}, NULL)), 0L)"
            for name in ("seen", "front", "heard")
        )
        masks.append(f"{visited} | {received} AS seen_{direction}")
        masks.append(f"{frontier} | ({received} & ~{visited}) AS front_{direction}")
    return updates.groupBy("block", "id").agg(*map(expr, masks))


def _plan_next_expansion(state: DataFrame) -> DataFrame:
    """Return the lanes to finish or expand in each block.

    ``met`` lists the lanes whose searches have met. ``ahead`` and ``behind`` are bitmasks of the
    lanes to expand forward and backward.
    """
    mask_counts = (
        state.filter("(front_ahead | front_behind) != 0")
        .groupBy(
            "block",
            "front_ahead",
            "front_behind",
            expr("seen_ahead & seen_behind AS both"),
        )
        .count()
    )
    lane_stats = (
        mask_counts.selectExpr(
            "*", f"explode(sequence(0, {LANES_PER_BLOCK - 1})) AS bit"
        )
        .groupBy("block", expr("shiftleft(1L, bit) AS lane"))
        .agg(
            expr("sum(count * bit_get(front_ahead, bit)) AS n_ahead"),
            expr("sum(count * bit_get(front_behind, bit)) AS n_behind"),
            expr("max(bit_get(both, bit)) = 1 AS met"),
        )
    )
    is_active = "NOT met AND n_ahead > 0 AND n_behind > 0"
    return lane_stats.groupBy("block").agg(
        expr("collect_list(if(met, lane, NULL)) AS met"),
        expr(f"bit_or(if({is_active} AND n_ahead <= n_behind, lane, 0L)) AS ahead"),
        expr(f"bit_or(if({is_active} AND n_ahead > n_behind, lane, 0L)) AS behind"),
    )
