"""Global, personalised and topic PageRank, run to a tolerance or for a fixed iteration count.

A page distributes 85% of its rank equally over its out-links, including duplicates and self-loops.
Rank that reaches a dangling page is not redistributed; the final normalisation restores the total.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from pagehop.operators.frames import literal_table, union_all
from pagehop.operators.iteration import (
    CHECKPOINT_INTERVAL,
    Adjacency,
    adjacency,
    truncate_lineage,
    iterate,
    loop_settings,
)
from pagehop.operators.link_matrix import (
    PropagationRule,
    link_matrix,
    should_use_matrix,
)
from pagehop.operators.skew import SizeStats, join_skewed
from pagehop.sources.parts import broadcast_join, prune_partitions
from pagehop.sources.scratch import checkpoint, materialize, temporary_tables

# Probabilities that the random walk restarts or follows a link, respectively.
RESTART_PROBABILITY = 0.15
DAMPING_FACTOR = 0.85

# A page is near-active if a recent delta exceeded this fraction of the tolerance. Once the ratio of
# near-active pages to all edges is within the maximum, only the edges of those pages are cached.
NEAR_TOLERANCE_FRACTION = 0.25
MAX_NEAR_PAGES_PER_EDGE = 0.02

# Number of batches, and iterations per batch, that use broadcast lookups before caching edges.
LOOK_UP_STRIDES, LOOK_UP_STRIDE = 3, 6

# Upper bound on the broadcast size of one active page's row, in bytes.
SENDER_BYTES = 64

PropagateFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Tolerance:
    """Run until no page's rank delta exceeds ``value`` in the last iteration.

    A smaller delta is added to the page's own rank but is neither propagated nor carried over.
    With 0, deltas propagate until they underflow, which takes thousands of iterations on a cycle.
    """

    value: float

    def __post_init__(self) -> None:
        if not self.value >= 0:
            raise ValueError(f"the tolerance must not be negative, got {self.value}")

    @property
    def label(self) -> str:
        """Label identifying results computed with this stop rule."""
        return f"tolerance-{float(self.value)!r}"

    @property
    def limit(self) -> float:
        """The tolerance, floored at the underflow threshold, where rounding may cancel damping."""
        return max(self.value, sys.float_info.min)

    def is_exceeded(self) -> Column:
        """Return a predicate for rows whose ``delta`` is large enough to propagate."""
        return col("delta") > self.limit


@dataclass(frozen=True)
class Iterations:
    """Run exactly ``count`` iterations."""

    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(
                f"the number of iterations must be at least 1, got {self.count}"
            )

    @property
    def label(self) -> str:
        """Label identifying results computed with this stop rule."""
        return f"iterations-{self.count}"


StopRule = Tolerance | Iterations

DEFAULT_TOLERANCE = Tolerance(0.001)
FINE_TOLERANCE = Tolerance(0.0000001)


def pagerank(
    vertices: DataFrame, shares: DataFrame, stop: StopRule = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``(id, rank)`` for every vertex, normalised to a mean rank of 1.

    ``shares`` is ``(src, dst, share)``, or ``(src, dst, n_links)`` if suited to the block matrix.
    """
    start = RESTART_PROBABILITY if isinstance(stop, Tolerance) else 1.0
    compute_ranks = _unscaled_ranks if "share" in shares.columns else _ranks_by_matrix
    return scale_to_mean(compute_ranks(vertices.select("id"), start, shares, stop))


def personalized_pagerank(
    sources: DataFrame, shares: DataFrame, stop: StopRule = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``(source, id, rank)`` personalised to each ``id`` in ``sources``, using one loop.

    Each source's ranks sum to 1. Vertices that it does not reach are omitted.
    """
    seeds = materialize(sources.select(col("id").alias("source"), "id").distinct())
    ranks = _unscaled_ranks(seeds, 1.0, shares, stop)
    totals = materialize(ranks.groupBy("source").agg(F.sum("rank").alias("total")))
    normalized_rank = (col("rank") / col("total")).alias("rank")
    return join_skewed(ranks, totals, "source").select("source", "id", normalized_rank)


def group_pagerank(
    members: DataFrame, shares: DataFrame, stop: StopRule = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``(id, rank)`` with ``members`` as a single seed set, normalised to sum to 1."""
    ranks = _unscaled_ranks(
        materialize(members.select("id").distinct()), 1.0, shares, stop
    )
    return _normalize_ranks(ranks, F.sum("rank"))


def scale_to_mean(ranks: DataFrame) -> DataFrame:
    """Scale ``(id, rank)`` by a constant factor so that the mean rank is 1."""
    return _normalize_ranks(ranks, avg("rank"))


def _normalize_ranks(ranks: DataFrame, aggregate: Column) -> DataFrame:
    divisor = ranks.agg(aggregate).first()[0] or 1.0
    return ranks.select("id", (col("rank") / divisor).alias("rank"))


def _unscaled_ranks(
    seeds: DataFrame, start: float, shares: DataFrame, stop: StopRule
) -> DataFrame:
    """Propagate rank from ``seeds``, whose non-``id`` columns identify independent rankings."""
    n_rankings = seeds.count() if "source" in seeds.columns else 1
    if isinstance(stop, Tolerance):
        state = push_deltas(
            shares, init_delta_state(seeds, start), stop, n_rankings=n_rankings
        )
    elif seeds.columns == ["id"] and should_use_matrix(shares):
        state = _ranks_by_matrix(seeds, start, shares, stop)
    else:
        with adjacency(shares, n_rankings) as links:
            state = _run_power_iterations(links, seeds, start, stop.count)
    return state.select(*seeds.columns, "rank")


def _ranks_by_matrix(
    seeds: DataFrame, start: float, edges: DataFrame, stop: StopRule
) -> DataFrame:
    with link_matrix(edges, init_delta_state(seeds, start)) as matrix:
        if isinstance(stop, Tolerance):
            matrix.run(PropagationRule(DAMPING_FACTOR, stop.limit))
            return matrix.rows().select("id", "rank")
        matrix.run(
            PropagationRule(DAMPING_FACTOR, restart=RESTART_PROBABILITY), stop.count
        )
        return matrix.rows().selectExpr("id", "delta AS rank")


def _run_power_iterations(
    links: Adjacency, seeds: DataFrame, start: float, count: int
) -> DataFrame:
    keys = seeds.columns
    restarts = seeds.withColumn("rank", lit(RESTART_PROBABILITY))
    contribution_columns = [
        *_target_key_columns(keys),
        expr(f"{DAMPING_FACTOR}D * rank * share AS rank"),
    ]
    agg_exprs = [F.sum("rank").alias("rank"), lit(True).alias("active")]

    def step(ranks: DataFrame) -> DataFrame:
        contributions = links.follow(ranks).select(*contribution_columns)
        return contributions.unionByName(restarts).groupBy(*keys).agg(*agg_exprs)

    return iterate(seeds.withColumn("rank", lit(start)), step, limit=count)


def init_delta_state(
    seeds: DataFrame, initial_rank: float = RESTART_PROBABILITY
) -> DataFrame:
    """Build the initial state for :func:`push_deltas`."""
    return seeds.withColumns({"rank": lit(initial_rank), "delta": lit(initial_rank)})


def push_deltas(
    shares: DataFrame,
    state: DataFrame,
    tolerance: Tolerance,
    limit: int | None = None,
    n_rankings: int = 1,
) -> DataFrame:
    """Resume PageRank from its unscaled ``rank`` and last ``delta`` for up to ``limit`` iterations.

    Cost scales with the number of active pages. While many are active, all edges are cached. Once
    few remain, only the edges of near-active pages are. A small frontier that keeps reaching new
    pages, as at the start of personalised PageRank, is broadcast-joined to the stored edge table
    instead. A single ranking that may have many active pages on a large graph uses a block matrix.
    """
    propagation = _DeltaPropagation(
        state, tolerance, math.inf if limit is None else limit
    )
    n_edges = shares.count()

    def should_cache_all_edges() -> bool:
        return propagation.n_near > MAX_NEAR_PAGES_PER_EDGE * n_edges

    def look_up_edges(senders: DataFrame) -> DataFrame:
        return broadcast_join(shares, senders.withColumnRenamed("id", "src"), ["src"])

    has_large_frontier = propagation.goes_on and (
        should_cache_all_edges() or not propagation.senders_fit_broadcast
    )
    if has_large_frontier and propagation.keys == ["id"] and should_use_matrix(shares):
        with link_matrix(shares, state) as matrix:
            matrix.run(
                PropagationRule(DAMPING_FACTOR, tolerance.limit),
                math.inf if limit is None else limit,
            )
            return matrix.rows().withColumn("active", tolerance.is_exceeded())

    while propagation.goes_on:
        if should_cache_all_edges():
            with adjacency(shares, n_rankings) as links:
                while propagation.goes_on and should_cache_all_edges():
                    propagation.advance(links.follow)
        elif propagation.senders_fit_broadcast:
            with loop_settings(shares.sparkSession, 0):
                for _ in range(LOOK_UP_STRIDES):
                    if propagation.goes_on:
                        propagation.advance(look_up_edges, stride=LOOK_UP_STRIDE)
        if propagation.goes_on:
            with temporary_tables():
                near_active_pages = materialize(
                    propagation.state.filter("near").selectExpr("id AS src").distinct()
                )
                near_active_edges = join_skewed(
                    prune_partitions(shares, near_active_pages),
                    near_active_pages,
                    "src",
                    "left_semi",
                )
                with adjacency(materialize(near_active_edges), n_rankings) as links:
                    cache_covers_frontier = True
                    while propagation.goes_on and cache_covers_frontier:
                        cache_covers_frontier = propagation.advance(
                            links.follow, served=near_active_pages.toDF("id")
                        )
    return propagation.state.drop("near")


class _DeltaPropagation:
    """State of a PageRank run that propagates deltas and adds them to ranks at each checkpoint."""

    def __init__(
        self, state: DataFrame, tolerance: Tolerance, max_iterations: float
    ) -> None:
        self.keys = [
            name for name in state.columns if name not in ("rank", "delta", "active")
        ]
        self._tolerance = tolerance
        self._remaining = max_iterations
        self._is_near = f"delta > {NEAR_TOLERANCE_FRACTION * tolerance.value!r}D"
        self._take(state.withColumn("near", expr(self._is_near)))

    def _take(self, state: DataFrame) -> None:
        self.state = state.withColumn("active", self._tolerance.is_exceeded())
        totals = self.state.selectExpr(
            "count_if(near)", "sum(delta) FILTER (WHERE active)"
        )
        self.n_near, self._moving_rank = totals.first()

    @property
    def goes_on(self) -> bool:
        return self._remaining > 0 and self._moving_rank is not None

    @property
    def senders_fit_broadcast(self) -> bool:
        """Whether the active pages are guaranteed to stay within the broadcast threshold.

        Their count is bounded: the total active delta only shrinks, and each exceeds the tolerance.
        """
        max_senders = self._moving_rank / self._tolerance.limit
        return SizeStats(max_senders, max_senders * SENDER_BYTES).fits_broadcast

    def advance(
        self,
        propagate: PropagateFn,
        served: DataFrame | None = None,
        stride: int = CHECKPOINT_INTERVAL,
    ) -> bool:
        """Run a batch of up to ``stride`` iterations and return whether all were applied.

        If ``propagate`` covers only the edges of the pages in ``served``, iterations are discarded
        starting at the first one with a sender outside that set.
        """
        keys = self.keys
        n_iterations = min(stride, self._remaining)
        delta_dfs = _deltas_per_iteration(
            propagate, self.state, keys, self._tolerance, n_iterations
        )
        if served is not None:
            delta_dfs = delta_dfs[: self._first_stray(delta_dfs, served)]
        previous_near_expr = "false" if served is None else "near"
        state_dfs = [self.state.selectExpr(*keys, "rank", "0D", previous_near_expr)]
        for iteration, delta_df in enumerate(delta_dfs, start=1):
            delta_expr = "delta" if iteration == len(delta_dfs) else "0D"
            near_expr = self._is_near if 2 * iteration > len(delta_dfs) else "false"
            state_dfs.append(delta_df.selectExpr(*keys, "delta", delta_expr, near_expr))
        grouped = (
            reduce(DataFrame.union, state_dfs)
            .toDF(*keys, "rank", "delta", "near")
            .groupBy(*keys)
        )
        agg_exprs = ("sum(rank) AS rank", "sum(delta) AS delta", "max(near) AS near")
        self._take(checkpoint(grouped.agg(*map(expr, agg_exprs))))
        self._remaining -= len(delta_dfs)
        return len(delta_dfs) == n_iterations

    def _first_stray(self, delta_dfs: list[DataFrame], served: DataFrame) -> int | None:
        """Return the first iteration (1-based) that activates a page outside ``served``, if any."""
        senders = union_all(
            delta_df.filter(self._tolerance.is_exceeded()).selectExpr(
                "id", f"{iteration} AS number"
            )
            for iteration, delta_df in enumerate(delta_dfs, start=1)
        )
        first_activations = senders.groupBy("id").agg(F.min("number").alias("number"))
        return (
            first_activations.join(served, "id", "left_anti")
            .agg(F.min("number"))
            .checkpoint()
            .first()[0]
        )


def _deltas_per_iteration(
    propagate: PropagateFn,
    wave: DataFrame,
    keys: list[str],
    tolerance: Tolerance,
    count: int,
    *extra_aggs: Column,
) -> list[DataFrame]:
    """Return the ``delta`` that pages receive in each of the next ``count`` iterations."""
    is_active = tolerance.is_exceeded()
    target_keys = _target_key_columns(keys)
    incoming_delta = expr(f"sum({DAMPING_FACTOR}D * delta * share) AS delta")
    delta_dfs = []
    for _ in range(count):
        wave = truncate_lineage(
            propagate(wave.filter(is_active))
            .groupBy(*target_keys)
            .agg(incoming_delta, *extra_aggs)
        )
        delta_dfs.append(wave)
    return delta_dfs


def _target_key_columns(keys: list[str]) -> list[Column]:
    return [expr("dst AS id" if key == "id" else key) for key in keys]


def convergence_history(
    shares: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``(round_no, n_senders, n_receivers, added_rank)`` per global PageRank iteration."""
    if should_use_matrix(shares):
        senders = shares.selectExpr("src AS id").distinct()
        with link_matrix(shares, init_delta_state(senders)) as matrix:
            iteration_stats = matrix.run(
                PropagationRule(DAMPING_FACTOR, tolerance.limit)
            )
        schema = "round_no INT, n_senders BIGINT, n_receivers BIGINT, added_rank DOUBLE"
        numbered = (
            (iteration, *stats)
            for iteration, stats in enumerate(iteration_stats, start=1)
        )
        return literal_table(shares.sparkSession, numbered, schema)

    # Each sender's shares sum to 1, so summing all shares used gives the number of senders.
    shares_used = F.sum("share").alias("shares_used")
    summary_aggs = [
        F.round(F.sum("shares_used")).cast("long").alias("n_senders"),
        F.count("*").alias("n_receivers"),
        F.sum("delta").alias("added_rank"),
    ]
    history = []
    with adjacency(shares) as links:
        delta_df = init_delta_state(links.edges.select("id").distinct())
        while not history or not delta_df.filter(tolerance.is_exceeded()).isEmpty():
            delta_dfs = _deltas_per_iteration(
                links.follow,
                delta_df,
                ["id"],
                tolerance,
                CHECKPOINT_INTERVAL,
                shares_used,
            )
            numbered = (
                df.selectExpr("*", f"{iteration} AS round_no")
                for iteration, df in enumerate(
                    delta_dfs, start=1 + CHECKPOINT_INTERVAL * len(history)
                )
            )
            history.append(
                union_all(numbered).groupBy("round_no").agg(*summary_aggs).checkpoint()
            )
            delta_df = delta_dfs[-1].checkpoint()
    return union_all(history)
