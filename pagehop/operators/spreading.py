"""Bidirectional minimum-label propagation that converges in few iterations, even on chains.

Labels first propagate one hop per iteration. If they have not converged after that, propagation is
restricted to edges that can still change a label, and pointer jumping adds shortcuts along their
chains. A shortcut only links vertices already connected by a path, so results are unaffected.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from pagehop.operators.frames import union_all
from pagehop.operators.iteration import (
    LABEL_EDGES_PER_TASK,
    Adjacency,
    adjacency,
    truncate_lineage,
    has_active_rows,
    iterate,
    loop_settings,
)
from pagehop.operators.numbering import top_per_group
from pagehop.operators.structure import add_reverse_edges
from pagehop.sources.scratch import materialize

# Iterations on the full graph, and on the unconverged subgraph between shortcut extensions.
PLAIN_ITERATIONS, ITERATIONS_PER_STAGE = 12, 8
SHORT_BATCH_ITERATIONS = 4

# Each stage multiplies the shortcut length by 2 ** DOUBLING_ROUNDS.
DOUBLING_ROUNDS = 3

# Maximum shortcuts of each length into or out of a vertex. Two suffice for a bidirectional chain.
SHORTCUTS_PER_VERTEX = 2


class PropagationResult(NamedTuple):
    """The ``(id, above, below)`` labels and the ``(src, dst)`` shortcuts added during propagation.

    ``loose`` includes at least every edge whose ``src`` lacks matching final labels in ``above``
    and ``below``.
    """

    labels: DataFrame
    shortcuts: list[DataFrame]
    loose: DataFrame


def propagate_labels_bidirectionally(
    edges: DataFrame, init_labels: Callable[[Adjacency], DataFrame]
) -> PropagationResult:
    """Propagate the ``(id, label)`` rows from ``init_labels`` along edges in both directions.

    ``above`` is the minimum label that reaches a vertex; ``below`` is the minimum it can reach.
    """
    with adjacency(
        add_reverse_edges(edges), edges_per_task=LABEL_EDGES_PER_TASK
    ) as links:
        labels = init_labels(links)
        state = labels.selectExpr(
            "id", "label AS above", "label AS below", "true AS active"
        )
        state = iterate(
            state,
            partial(_propagation_step, links),
            PLAIN_ITERATIONS,
            stride=SHORT_BATCH_ITERATIONS,
        )
        unconverged_edges = materialize(_unconverged_edges(links, state))
    unresolved_edges = unconverged_edges.filter("loose").selectExpr("id AS src", "dst")
    if not has_active_rows(state):
        return PropagationResult(state.drop("active"), [], unresolved_edges)

    reverse_exprs = ("dst AS src", "id AS dst", "NOT forward AS forward")
    subgraph_edges = longest_shortcuts = unconverged_edges.filter("open").selectExpr(
        *reverse_exprs
    )
    targets = subgraph_edges.selectExpr("dst AS id", "true AS open").distinct()
    flagged_state = (
        state.join(targets, "id", "left").fillna(False, ["open"]).checkpoint()
    )
    state, shortcuts, n_subgraph_edges = (
        flagged_state.filter("active OR open").drop("open"),
        [],
        subgraph_edges.count(),
    )
    while has_active_rows(state):
        with loop_settings(edges.sparkSession, n_subgraph_edges):
            new_shortcuts, longest_shortcuts = _extend_shortcuts(longest_shortcuts)
        shortcuts.append(new_shortcuts)
        with adjacency(union_all([subgraph_edges, *shortcuts])) as links:
            state = iterate(
                state,
                partial(_propagation_step, links),
                ITERATIONS_PER_STAGE,
                stride=SHORT_BATCH_ITERATIONS,
            )
    converged_state = flagged_state.filter("NOT (active OR open)").drop("open")
    forward_exprs = ("if(forward, src, dst) AS src", "if(forward, dst, src) AS dst")
    shortcuts = [df.selectExpr(*forward_exprs) for df in shortcuts]
    return PropagationResult(
        converged_state.unionByName(state).drop("active"), shortcuts, unresolved_edges
    )


def _propagation_step(links: Adjacency, state: DataFrame) -> DataFrame:
    messages = links.send(
        state,
        from_above=("min", "if(forward, above, NULL)"),
        from_below=("min", "if(forward, NULL, below)"),
    )
    return messages.selectExpr(
        "id",
        "least(above, from_above) AS above",
        "least(below, from_below) AS below",
        "NOT (above <=> least(above, from_above) AND below <=> least(below, from_below)) AS active",
    )


def _unconverged_edges(links: Adjacency, state: DataFrame) -> DataFrame:
    """Return the cached edges flagged ``loose`` or ``open``, without shuffling them.

    An edge is ``open`` if ``id`` may still receive a smaller label from ``dst``, because its own
    label is null or greater than the minimum active label.
    """
    min_active_label = (
        state.filter("active").agg(least(F.min("above"), F.min("below"))).first()[0]
    )

    def can_decrease(label: Column) -> Column:
        return (
            lit(False)
            if min_active_label is None
            else label.isNull() | (label > min_active_label)
        )

    labels_differ = expr("coalesce(above != below, true)")
    flags = {
        "open": can_decrease(expr("if(forward, below, above)")),
        "loose": col("forward") & (labels_differ | can_decrease(col("above"))),
    }
    flagged_edges = links.follow(state.drop("active"), "left").withColumns(flags)
    return flagged_edges.filter("open OR loose").select("id", "dst", "forward", *flags)


def _extend_shortcuts(shortcuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend ``shortcuts`` by pointer jumping and return all new shortcuts and the longest ones."""
    levels = []
    for level in range(DOUBLING_ROUNDS):
        incoming = _limit_shortcuts_per_vertex(
            shortcuts.withColumnRenamed("dst", "via"), "src"
        )
        outgoing = _limit_shortcuts_per_vertex(
            shortcuts.withColumnRenamed("src", "via"), "dst"
        )
        doubled = incoming.join(outgoing, ["via", "forward"]).filter("src != dst")
        shortcuts = truncate_lineage(doubled.select("src", "dst", "forward"))
        levels.append(
            shortcuts.withColumn("longest", lit(level == DOUBLING_ROUNDS - 1))
        )
    new_shortcuts = union_all(levels).checkpoint()
    return new_shortcuts.drop("longest"), new_shortcuts.filter("longest").drop(
        "longest"
    )


def _limit_shortcuts_per_vertex(
    shortcuts: DataFrame, endpoint_column: str
) -> DataFrame:
    return top_per_group(
        shortcuts, ["via", "forward"], [endpoint_column], SHORTCUTS_PER_VERTEX
    )
