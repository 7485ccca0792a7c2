"""Community detection by multilevel modularity optimization.

This is the Louvain method (Blondel et al., 2008) with moves made in parallel. Modularity discounts
the links expected from a page's degree alone, so a high-degree hub does not merge the whole graph
into one community, as it does under plain label propagation.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pagehop.operators.block_moves import BlockMoves
from pagehop.operators.iteration import Adjacency, adjacency
from pagehop.operators.link_matrix import link_matrix, should_use_matrix
from pagehop.operators.skew import join_ends, join_skewed
from pagehop.operators.structure import induced_subgraph, drop_self_loops, reverse_edges
from pagehop.operators.weak_components import (
    fill_singleton_components,
    relabel_by_min_id,
)
from pagehop.sources.scratch import checkpoint, materialize, temporary_tables

# Iterations without gain before a level ends, as only some vertices may move in each iteration.
PATIENCE = 2

# Approximate cost of one DataFrame-based iteration, in ranking iterations on the same edges.
ITERATION_COST = 20

State = TypeVar("State")


def find_communities(
    vertices: DataFrame,
    pairs: DataFrame,
    resolution: float = 1.0,
    min_gain: float = 0.001,
) -> DataFrame:
    """Return ``(id, community)`` for each vertex, labelling each community by its smallest id.

    Edge direction and duplicates are ignored, but a reciprocal link counts double. A higher
    ``resolution`` gives smaller communities. Local moves and further levels continue for as long
    as modularity improves by more than ``min_gain``.
    """
    edges = induced_subgraph(drop_self_loops(pairs), vertices).withColumn(
        "weight", lit(1)
    )
    symmetric_edges = _sum_weights(edges.unionByName(reverse_edges(edges)))
    total = symmetric_edges.agg(F.sum("weight")).first()[0] or 1
    assignments = symmetric_edges.selectExpr("src AS id", "src AS label").distinct()
    modularity = _modularity(symmetric_edges, total, resolution)
    for level in count():
        moves = _move_vertices(
            symmetric_edges, resolution / total, level, min_gain * total
        )
        symmetric_edges = _sum_weights(
            join_ends(symmetric_edges, moves).selectExpr(
                "src_label AS src", "dst_label AS dst", "weight"
            )
        )
        gain = _modularity(symmetric_edges, total, resolution) - modularity
        if gain > 0:
            relabeled = join_skewed(assignments, moves.toDF("label", "moved"), "label")
            assignments = materialize(relabeled.selectExpr("id", "moved AS label"))
            modularity += gain
        if gain <= min_gain:
            return fill_singleton_components(
                vertices, relabel_by_min_id(assignments)
            ).toDF("id", "community")


def _sum_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _modularity(edges: DataFrame, total: int, resolution: float) -> float:
    """Compute the modularity of symmetric ``edges``, treating each vertex as its own community."""
    fractions = edges.groupBy("src").agg(
        expr(f"sum(if(src = dst, weight, 0)) / {total} AS inside"),
        expr(f"sum(weight) / {total} AS volume"),
    )
    return (
        fractions.agg(F.sum(col("inside") - resolution * col("volume") ** 2)).first()[0]
        or 0.0
    )


def _move_vertices(
    symmetric_edges: DataFrame, penalty: float, level: int, min_gain: float
) -> DataFrame:
    """Repeatedly move vertices to their highest-gain community and return ``(id, label)``.

    Only a random subset of the vertices may move in each iteration; otherwise neighbours would
    swap communities indefinitely. Each iteration also scores its input labels, as modularity
    times the total weight, and the highest-scoring labels are returned.
    """
    if should_use_matrix(symmetric_edges, ITERATION_COST):
        with link_matrix(
            symmetric_edges.withColumnRenamed("weight", "share"), tile_by_tile=False
        ) as matrix:
            moves = BlockMoves(matrix, penalty, level)
            return moves.labels_before(
                _iterate_until_plateau(moves.take_turn, min_gain)
            )

    degrees = symmetric_edges.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("degree")
    )
    degrees = materialize(degrees)
    edges = join_skewed(
        symmetric_edges.filter("src != dst"), degrees.toDF("dst", "dst_degree"), "dst"
    )
    # The tiny last term breaks ties in the same way for all vertices.
    gain_expr = (
        f"weight - {penalty}D * degree * (volume - if(own, degree, 0))"
        f" + pmod(xxhash64({level}, label), 1000003) * 1e-12"
    )
    candidate_filter = "own OR pmod(xxhash64(turn, id), 3) > 0"

    def update_labels(links: Adjacency, state: DataFrame) -> DataFrame:
        # A checkpoint would inherit the state's size estimate, which the join would then square
        # in every iteration, until query planning spends minutes multiplying huge numbers.
        volumes = materialize(
            state.groupBy("label").agg(F.sum("degree").alias("volume"))
        )
        with_volume = join_skewed(state, volumes, "label")
        shared_cols = ["label", "volume", "turn"]
        current = with_volume.selectExpr(
            "id", *shared_cols, "degree", "0L AS weight", "true AS own"
        )
        messages = links.follow(with_volume).selectExpr(
            "dst", *shared_cols, "dst_degree", "weight", "false"
        )
        candidates = (
            current.union(messages)
            .groupBy("id", *shared_cols, "degree")
            .agg(expr("sum(weight) AS weight"), expr("max(own) AS own"))
        )
        return candidates.groupBy("id").agg(
            expr(
                f"max_by(label, {gain_expr}) FILTER (WHERE {candidate_filter}) AS label"
            ),
            expr("max(degree) AS degree"),
            expr("max(turn) + 1 AS turn"),
            expr("max(label) FILTER (WHERE own) AS before"),
            expr(
                f"sum(weight - {penalty}D * degree * volume) FILTER (WHERE own) AS merit"
            ),
        )

    with adjacency(materialize(edges)) as links:
        state = degrees.selectExpr("id", "id AS label", "degree", "0 AS turn")

        def run_iteration() -> tuple[DataFrame, float]:
            nonlocal state
            with temporary_tables():
                state = checkpoint(update_labels(links, state))
            return state, state.agg(F.sum("merit")).first()[0] or 0.0

        return _iterate_until_plateau(run_iteration, min_gain).selectExpr(
            "id", "before AS label"
        )


def _iterate_until_plateau(
    run_iteration: Callable[[], tuple[State, float]], min_gain: float
) -> State:
    """Iterate until the score stops improving, and return the highest-scoring state."""
    best_scores = [-math.inf] * PATIENCE
    while True:
        state, score = run_iteration()
        if score > best_scores[-1]:
            best_state = state
        best_scores.append(max(score, best_scores[-1]))
        if best_scores[-1] - best_scores[-1 - PATIENCE] <= min_gain:
            return best_state
