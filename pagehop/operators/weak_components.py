"""Weakly connected components: connected components with link direction ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from pagehop.operators.flooding import search_from_pivot
from pagehop.operators.iteration import (
    LABEL_EDGES_PER_TASK,
    adjacency,
    has_active_rows,
    iterate,
)
from pagehop.operators.link_matrix import should_use_matrix
from pagehop.operators.skew import join_ends, join_skewed
from pagehop.operators.structure import drop_self_loops, reverse_edges
from pagehop.sources.scratch import materialize

# Number of hops to propagate labels before contracting vertices with the same label.
HOPS_PER_LEVEL = 6


def weak_components(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every vertex, labelling each component by its minimum id."""
    return fill_singleton_components(vertices, find_weak_components(pairs))


def find_weak_components(pairs: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for vertices connected to another vertex by distinct ``pairs``."""
    edges = drop_self_loops(pairs)
    if not should_use_matrix(edges):
        return relabel_by_min_id(_labels(edges, level=0))
    giant = search_from_pivot(edges, directed=False)
    return giant.unmerge(relabel_by_min_id(_labels(giant.rest, level=0)))


def _labels(edges: DataFrame, level: int) -> DataFrame:
    """Return ``(id, label)`` with one arbitrary label per component.

    Each vertex takes the minimum label within a few hops, vertices with the same label are
    contracted, and the contracted graph is solved recursively. Labels are one-to-one hashes of the
    ids, so a chain shrinks by a constant factor per level regardless of id order (based on
    Bögeholz et al., "In-database connected component analysis", 2020).
    """
    with adjacency(
        edges.unionByName(reverse_edges(edges)), edges_per_task=LABEL_EDGES_PER_TASK
    ) as links:

        def step(labels: DataFrame) -> DataFrame:
            return links.send(labels, heard=("min", "label")).selectExpr(
                "id", "least(label, heard) AS label", "heard < label AS active"
            )

        ids = links.edges.select("id").distinct()
        initial = ids.selectExpr(
            "id", f"xxhash64({level}, id) AS label", "true AS active"
        )
        state = iterate(initial, step, limit=HOPS_PER_LEVEL)
        labels = state.select("id", "label")
        if not has_active_rows(state):
            return labels
        # Neighbours can have different labels only if one has not propagated its label yet.
        pending = links.follow(state.filter("active")).selectExpr(
            "label AS src", "dst AS id"
        )
        pending = materialize(pending.distinct())

    label_edges = join_skewed(pending, labels, "id").selectExpr("src", "label AS dst")
    contracted_edges = materialize(label_edges.filter("src < dst").distinct())
    label_mapping = _labels(contracted_edges, level + 1).toDF("label", "merged")
    relabelled = join_skewed(labels, label_mapping, "label", "left")
    return materialize(
        relabelled.select("id", coalesce("merged", "label").alias("label"))
    )


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Map endpoints through ``(id, label)`` and return the distinct edges between different labels.

    A vertex missing from ``labels`` uses its own id as its label.
    """
    endpoint_exprs = (
        "coalesce(src_label, src) AS src",
        "coalesce(dst_label, dst) AS dst",
    )
    label_edges = join_ends(edges, labels, "left").selectExpr(*endpoint_exprs)
    return drop_self_loops(label_edges).distinct()


def relabel_by_min_id(labels: DataFrame) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, component)``, replacing each label with its minimum id."""
    min_ids = materialize(labels.groupBy("label").agg(F.min("id").alias("component")))
    return join_skewed(labels, min_ids, "label").select("id", "component")


def fill_singleton_components(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for all vertices; any not in ``components`` become singletons."""
    joined = vertices.select("id").join(components, "id", "left")
    return joined.select("id", coalesce("component", "id").alias("component"))


def with_member_counts(labels: DataFrame, label: str = "component") -> DataFrame:
    """Add the group size ``n_members`` to rows with an ``id`` and a ``label`` column."""
    labels = materialize(labels)
    sizes = materialize(labels.groupBy(label).agg(count("*").alias("n_members")))
    return join_skewed(labels, sizes, label).select("id", label, "n_members")
