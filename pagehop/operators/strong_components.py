"""Strongly connected components (SCCs): sets of mutually reachable pages."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    struct,
    when,
)

from pagehop.functions.ordering import comparable
from pagehop.operators.flooding import search_from_pivot
from pagehop.operators.frames import literal_table, union_all
from pagehop.operators.iteration import (
    LABEL_EDGES_PER_TASK,
    Adjacency,
    adjacency,
    iterate,
)
from pagehop.operators.link_matrix import should_use_matrix
from pagehop.operators.skew import join_ends, join_skewed
from pagehop.operators.spreading import (
    SHORT_BATCH_ITERATIONS,
    propagate_labels_bidirectionally,
)
from pagehop.operators.structure import (
    add_reverse_edges,
    induced_subgraph,
    drop_self_loops,
)
from pagehop.operators.traffic import LINK_COUNT_COLUMNS, count_component_links
from pagehop.operators.weak_components import (
    fill_singleton_components,
    relabel_by_min_id,
)
from pagehop.sources.scratch import materialize


def validate_iteration_limit(max_iterations: int | None) -> None:
    """Raise ``ValueError`` if ``max_iterations`` is less than 1."""
    if max_iterations is not None and max_iterations < 1:
        raise ValueError(
            f"the iteration limit must be at least 1, got {max_iterations}"
        )


def strong_components(
    vertices: DataFrame, pairs: DataFrame, max_iterations: int | None = None
) -> DataFrame:
    """Return ``(id, component)`` for every vertex, labelling each SCC by its minimum id.

    Without a limit the result is exact. A limit of ``k`` allows ``k - 1`` colouring passes, and
    any vertices still unassigned become singleton components.
    """
    validate_iteration_limit(max_iterations)
    if max_iterations is None:
        return fill_singleton_components(
            vertices, _exact_components(drop_self_loops(pairs))
        )
    edges = pairs.select("src", "dst")
    return fill_singleton_components(
        vertices, _components_by_colouring(edges, max_iterations - 1)
    )


def _compute_degrees(links: Adjacency) -> DataFrame:
    return links.edges.groupBy("id").agg(
        count_if(~col("forward")).alias("n_in"), count_if("forward").alias("n_out")
    )


def _assign_hashed_labels(pass_number: int, links: Adjacency) -> DataFrame:
    candidates = _compute_degrees(links).filter("n_in > 0 AND n_out > 0")
    if pass_number == 0:
        candidates = candidates.orderBy(least("n_in", "n_out").desc(), "id").limit(1)
    return candidates.selectExpr("id", f"xxhash64({pass_number}, id) AS label")


def _exact_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` covering at least every vertex that lies on a cycle."""
    if not should_use_matrix(edges):
        return _components_in_passes(edges, first_pass=0)
    giant = search_from_pivot(edges)
    return giant.unmerge(
        _components_in_passes(giant.rest, first_pass=1 if giant.complete else 0)
    )


def _components_in_passes(edges: DataFrame, first_pass: int) -> DataFrame:
    """Find SCCs by label propagation, starting at pass 1 if the giant SCC is already removed.

    A vertex that both reaches and is reached by the same labelled vertex belongs to its SCC. An
    edge whose endpoints receive different labels lies in no SCC and is dropped. Pass 0 labels only
    the best-connected vertex, which removes the giant component at the cost of two searches.
    Later passes give all vertices hashed labels, so a chain of components is split at random
    points and takes a logarithmic number of passes. Shortcut edges are retained for later passes.
    """
    assignments = []
    for pass_number in count(first_pass):
        labels, shortcuts, residual_edges = propagate_labels_bidirectionally(
            edges, partial(_assign_hashed_labels, pass_number)
        )
        edges = union_all([residual_edges, *shortcuts])
        label = struct(lit(pass_number), "above").alias("label")
        assignments.append(labels.filter("above = below").select("id", label))
        edges = materialize(
            _unresolved_edges(edges, labels, everyone_labelled=pass_number > 0)
        )
        if edges.isEmpty():
            return relabel_by_min_id(union_all(assignments))


def _unresolved_edges(
    edges: DataFrame, seen: DataFrame, everyone_labelled: bool
) -> DataFrame:
    """Return the edges that may lie inside an SCC that has not been found yet."""
    labelled_edges = join_ends(edges, seen.select("id", "above", "below"), "left")
    same_label = labelled_edges.filter(
        "src_above <=> dst_above AND src_below <=> dst_below"
    )
    # If every cycle candidate was seeded with a label, a vertex missing one is not on a cycle.
    unresolved = coalesce(
        col("src_above") != col("src_below"), lit(not everyone_labelled)
    )
    return same_label.filter(unresolved).select("src", "dst")


def _components_by_colouring(edges: DataFrame, n_passes: int) -> DataFrame:
    """Return ``(id, component)`` for the SCCs found in ``n_passes`` trim-and-colour passes."""
    assignments = [literal_table(edges.sparkSession, [], "id BIGINT, component BIGINT")]
    for pass_number in range(1, n_passes + 1):
        with adjacency(
            add_reverse_edges(edges), edges_per_task=LABEL_EDGES_PER_TASK
        ) as links:
            coloured = _mark_rooted_vertices(
                links, _propagate_colours(links, _trim(links))
            )
        assignments.append(
            coloured.filter("rooted").selectExpr("id", "colour AS component")
        )
        remaining = coloured.filter("NOT rooted")
        if pass_number == n_passes or remaining.isEmpty():
            break
        edges = materialize(induced_subgraph(edges, remaining))
    return union_all(assignments)


def _trim(links: Adjacency) -> DataFrame:
    """Iteratively remove vertices with zero in-degree or out-degree; return the remaining ids."""
    should_trim = "n_in = 0 OR n_out = 0 AS active"

    def step(state: DataFrame) -> DataFrame:
        decrements = links.send(
            state, lost_in=("count_if", "forward"), lost_out=("count_if", "NOT forward")
        )
        return (
            decrements.filter("NOT active")
            .selectExpr("id", "n_in - lost_in AS n_in", "n_out - lost_out AS n_out")
            .selectExpr("*", should_trim)
        )

    initial = _compute_degrees(links).selectExpr("*", should_trim)
    return iterate(initial, step, stride=SHORT_BATCH_ITERATIONS).select("id")


def _propagate_colours(links: Adjacency, remaining: DataFrame) -> DataFrame:
    """Return ``(id, colour)`` with the minimum remaining id that reaches each remaining vertex."""
    forward = links.where("forward")

    def step(state: DataFrame) -> DataFrame:
        msgs = forward.send(state, heard=("min", "colour")).filter("colour IS NOT NULL")
        return msgs.selectExpr(
            "id", "least(colour, heard) AS colour", "heard < colour AS active"
        )

    return iterate(remaining.selectExpr("id", "id AS colour", "true AS active"), step)


def _mark_rooted_vertices(links: Adjacency, colours: DataFrame) -> DataFrame:
    """Add ``rooted``: whether a vertex reaches its colour's root through same-colour vertices."""
    backward = links.where("NOT forward")

    def step(state: DataFrame) -> DataFrame:
        # Colours never increase along an edge, so a vertex's own is the largest it can receive.
        msgs = backward.send(state, heard=("max", "colour")).filter(
            "colour IS NOT NULL"
        )
        return msgs.selectExpr(
            "id",
            "colour",
            "rooted OR heard <=> colour AS rooted",
            "NOT rooted AND heard <=> colour AS active",
        )

    initial = colours.selectExpr(
        "id", "colour", "id = colour AS rooted", "id = colour AS active"
    )
    return iterate(initial, step)


def component_members(components: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the ``(id, component)`` rows of every component containing an ``id`` in ``seeds``."""
    seed_components = (
        components.join(seeds, "id", "left_semi").select("component").distinct()
    )
    members = join_skewed(
        components, materialize(seed_components), "component", "left_semi"
    )
    return members.select("id", "component")


def largest_component(components: DataFrame) -> DataFrame:
    """Return the largest component's ``(id, component)`` rows, breaking ties by smallest label."""
    sizes = components.groupBy("component").count()
    largest = [
        row["component"] for row in sizes.orderBy(desc("count"), "component").take(1)
    ]
    return components.filter(col("component").isin(largest))


def summarize_components(
    components: DataFrame, pairs: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return one row per component with its size, link counts, top-ranked page and total rank."""
    grouped = components.join(ranks, "id").groupBy("component")
    vertex_stats = grouped.agg(
        F.count("*").alias("n_vertices"),
        F.min(struct(-comparable("rank"), "id"))["id"].alias("top_id"),
        F.sum("rank").alias("total_rank"),
    )
    link_counts = count_component_links(components, pairs)
    summary = vertex_stats.join(link_counts, "component", "left").fillna(
        0, LINK_COUNT_COLUMNS
    )
    return summary.select(
        "component", "n_vertices", *LINK_COUNT_COLUMNS, "top_id", "total_rank"
    )


def assign_core_zones(
    strong: DataFrame, weak: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``(id, zone)``, classifying each vertex relative to the largest SCC (the core).

    The zones are ``core``, ``upstream`` (reaches the core), ``downstream`` (reachable from it),
    ``attached`` (only weakly connected to it) and ``apart`` (disconnected from it).
    """
    core = largest_component(strong).toDF("id", "label")
    core_wcc = [
        row["component"] for row in weak.join(core.filter("id = label"), "id").take(1)
    ]
    edges = drop_self_loops(pairs)
    reachability = (
        _reachability_by_bfs(edges, core)
        if should_use_matrix(edges)
        else _reachability_by_labels(edges, core)
    )
    zone = (
        when(col("above") & col("below"), "core")
        .when(col("below"), "upstream")
        .when(col("above"), "downstream")
        .when(col("component").isin(core_wcc), "attached")
        .otherwise("apart")
    )
    return weak.join(reachability, "id", "left").select("id", zone.alias("zone"))


def _reachability_by_labels(edges: DataFrame, core: DataFrame) -> DataFrame:
    """Return ``id``, ``above`` (reachable from ``core``) and ``below`` (reaches ``core``)."""
    labels = propagate_labels_bidirectionally(edges, lambda _: core).labels
    return labels.selectExpr(
        "id", "above IS NOT NULL AS above", "below IS NOT NULL AS below"
    )


def _reachability_by_bfs(edges: DataFrame, core: DataFrame) -> DataFrame:
    """Compute large-graph reachability by BFS, propagating labels only if long chains remain."""
    result = search_from_pivot(edges, core)
    if result.complete:
        return result.marks
    pivot = literal_table(
        edges.sparkSession, [(result.center, 0)], "id BIGINT, label BIGINT"
    )
    non_core = _reachability_by_labels(result.rest, pivot).filter(
        col("id") != result.center
    )
    return result.marks.filter("above AND below").unionByName(non_core)
