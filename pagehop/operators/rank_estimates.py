"""Approximate PageRank with a guaranteed error bound, using residual push.

Both jobs track an estimate and a residual per page. A residual above the threshold is added to the
page's estimate and propagated with damping, so the work stays local to the initial residuals
(Andersen et al., "Local Computation of PageRank Contributions", 2007).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from pagehop.operators.frames import union_all
from pagehop.operators.iteration import (
    CHECKPOINT_INTERVAL,
    Adjacency,
    adjacency,
    has_active_rows,
    iterate,
)
from pagehop.operators.link_matrix import (
    PropagationRule,
    link_matrix,
    should_use_matrix,
)
from pagehop.operators.pagerank import (
    DAMPING_FACTOR,
    RESTART_PROBABILITY,
    scale_to_mean,
    init_delta_state,
)
from pagehop.operators.skew import join_skewed
from pagehop.operators.structure import (
    distinct_endpoints,
    drop_self_loops,
    reverse_edges,
)
from pagehop.sources.scratch import materialize


def _validate_max_error(max_error: float) -> None:
    if not 0 < max_error < 1:
        raise ValueError(
            f"the relative error must lie between 0 and 1, got {max_error}"
        )


def _push_residuals(
    links: Adjacency, state: DataFrame, threshold: float, limit: int | None = None
) -> DataFrame:
    """Add each ``residual`` to ``estimate`` and propagate it until none exceeds ``threshold``."""
    group_keys = [
        name
        for name in state.columns
        if name not in ("id", "estimate", "residual", "active")
    ]
    residual_expr = "if(active, 0D, coalesce(residual, 0D)) + coalesce(arrived, 0D)"

    def step(df: DataFrame) -> DataFrame:
        return links.send(
            df, group_keys, arrived=("sum", f"{DAMPING_FACTOR}D * residual * share")
        ).selectExpr(
            *group_keys,
            "id",
            "coalesce(estimate, 0D) + if(active, residual, 0D) AS estimate",
            f"{residual_expr} AS residual",
            f"abs({residual_expr}) > {threshold}D AS active",
        )

    return iterate(
        state.withColumn("active", F.abs("residual") > threshold), step, limit
    )


def refine_ranks(
    vertices: DataFrame,
    shares: DataFrame,
    initial_ranks: DataFrame,
    max_error: float = 0.01,
) -> DataFrame:
    """Refine a similar graph's ``(id, rank)`` until each relative error is within ``max_error``.

    Residuals of at most ``e * RESTART_PROBABILITY`` bound each unscaled rank's relative error by
    ``e``, and normalisation at most doubles that. The more accurate ``initial_ranks`` is, the fewer
    pages become active.
    """
    _validate_max_error(max_error)
    vertex_ranks = (
        vertices.select("id")
        .join(initial_ranks, "id", "left")
        .fillna(RESTART_PROBABILITY, ["rank"])
    )
    active_ranks = vertex_ranks.withColumn("active", lit(True))
    with adjacency(shares) as links:
        implied_restarts = (
            links.send(
                active_ranks, arrived=("sum", f"{DAMPING_FACTOR}D * rank * share")
            )
            .selectExpr("id", "rank", "rank - coalesce(arrived, 0D) AS own")
            .checkpoint()
        )
        # Rescale so that rank minus incoming contributions averages RESTART_PROBABILITY.
        scale = RESTART_PROBABILITY / (
            implied_restarts.agg(avg("own")).first()[0] or 1.0
        )
        initial_state = implied_restarts.selectExpr(
            "id",
            f"{scale}D * rank AS estimate",
            f"{RESTART_PROBABILITY}D - {scale}D * own AS residual",
        )
        converged_state = _push_residuals(
            links, initial_state, RESTART_PROBABILITY * max_error / (2 + max_error)
        )
    return scale_to_mean(converged_state.selectExpr("id", "estimate AS rank"))


def estimate_self_ranks(
    sources: DataFrame, shares: DataFrame, max_error: float = 0.04
) -> DataFrame:
    """Return ``(id, score)``, estimating each source's rank in its own personalised PageRank.

    The score is a random walk's expected visits to its source divided by its total expected visits.
    Each is underestimated by at most ``max_error``, so the error in their ratio is at most
    ``max_error / (1 - max_error)``. No source needs a full-graph ranking: return visits come from a
    local reverse push, and a single loop computes the total visits for all pages.
    """
    _validate_max_error(max_error)
    sources = materialize(sources.select("id").distinct())
    max_hops = math.ceil(math.log(max_error, DAMPING_FACTOR))
    visits = _visits_by_matrix(shares, max_hops) if should_use_matrix(shares) else None
    with adjacency(reverse_edges(shares), sources.count()) as backlinks:
        return_visits = _expected_returns(
            backlinks, sources, RESTART_PROBABILITY * max_error
        )
        if visits is None:
            visits = _expected_visits(backlinks, max_hops)
    linking_pages = drop_self_loops(shares).select(col("src").alias("id")).distinct()
    visit_stats = return_visits.join(
        visits.join(linking_pages, "id", "left_semi"), "id", "left"
    )
    return visit_stats.selectExpr("id", "least(returns / visits, 1D) AS score")


def _expected_returns(
    backlinks: Adjacency, sources: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(id, returns)``: a walk's expected visits to its source ``id``, including the start.

    Most sources converge within a few hops, after which their rows are dropped from the state.
    """
    state = sources.selectExpr("id AS source", "id", "0D AS estimate", "1D AS residual")
    snapshots = []
    while True:
        state = _push_residuals(backlinks, state, threshold, limit=CHECKPOINT_INTERVAL)
        snapshots.append(state.filter("source = id"))
        if not has_active_rows(state):
            break
        active_sources = state.filter("active").select("source").distinct()
        state = join_skewed(state, active_sources, "source", "left_semi")
    return (
        union_all(snapshots)
        .groupBy("id")
        .agg(expr("max(estimate + residual) AS returns"))
    )


def _visits_by_matrix(shares: DataFrame, n_links: int) -> DataFrame:
    """Compute :func:`_expected_visits` with the block matrix by summing the visits at each hop."""
    with link_matrix(
        shares, init_delta_state(distinct_endpoints(shares), 1.0)
    ) as matrix:
        matrix.run(PropagationRule(DAMPING_FACTOR, backward=True), n_links)
        return matrix.rows().selectExpr("id", "rank AS visits")


def _expected_visits(backlinks: Adjacency, n_links: int) -> DataFrame:
    """Return ``(id, visits)``: expected visits by a walk from ``id`` within ``n_links`` hops."""

    def step(df: DataFrame) -> DataFrame:
        downstream_visits = backlinks.send(
            df, onward=("sum", f"{DAMPING_FACTOR}D * visits * share")
        )
        return downstream_visits.selectExpr(
            "id", "1D + coalesce(onward, 0D) AS visits", "true AS active"
        )

    targets = backlinks.edges.select("id").distinct()
    return iterate(
        targets.selectExpr("id", "1D AS visits", "true AS active"), step, limit=n_links
    )
