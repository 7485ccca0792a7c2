"""The loop shared by the graph algorithms: join active pages to their edges, then aggregate.

The edges are partitioned and cached once and never reshuffled. An iteration shuffles only its
messages, pre-aggregated per target on the map side. Several iterations run as one Spark job that
ends in a reliable checkpoint, which bounds both the recomputation after an executor is lost and the
shuffle files that have to stay on disk.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from pagehop.operators import skew
from pagehop.operators.skew import RIGHT_SALT_COLUMN, SALT_COLUMN, HotKeys
from pagehop.session import session_settings
from pagehop.sources.parts import whole
from pagehop.sources.scratch import checkpoint, shared_folder

# Iterations per job. Any that run after convergence have no active rows and are no-ops.
CHECKPOINT_INTERVAL = 8

# Edges per task: the minimum to justify a core, the minimum to justify one of the session's
# shuffle partitions, and the maximum regardless of the session configuration.
MIN_EDGES_PER_TASK = 150_000
USUAL_EDGES_PER_TASK = 1_000_000
MAX_EDGES_PER_TASK = 8_000_000

# Target edges per task for label propagation, where most iterations use few of the edges.
LABEL_EDGES_PER_TASK = 4_000_000

# With fewer salts, hash collisions can put most sender rows of a hot key into one partition.
MIN_SENDER_SALTS = 32

LOOP_SETTINGS = {
    # Adaptive execution or broadcast joins would lose the partitioning of the cached edges.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Each iteration is planned separately and starts many short tasks, so minimize fixed overhead.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

Step = Callable[[DataFrame], DataFrame]
Advance = Callable[[DataFrame, int], DataFrame]
StopCondition = Callable[[DataFrame], bool]


@dataclass(frozen=True)
class Adjacency:
    """Cached edges ``(id, dst, ...)``, partitioned and sorted by ``id``.

    Edges of ``hubs`` (hot keys with many outgoing edges) are salted across partitions. Edges of
    ``crowded`` pages (hot keys with many sender rows) are replicated across partitions.
    """

    edges: DataFrame
    hubs: HotKeys
    crowded: HotKeys

    def where(self, condition: str) -> "Adjacency":
        """Filter the edges by ``condition``, reusing the same cache."""
        return replace(self, edges=self.edges.filter(condition))

    def follow(self, senders: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row of ``senders`` to the outgoing edges of its ``id``.

        This is a sort-merge join, so it spills if the senders do not fit in memory.
        ``how="left"`` keeps edges without a sender, and requires ``crowded`` to be empty.
        """
        if self.crowded:
            senders = self.crowded.scatter(senders, RIGHT_SALT_COLUMN)
        if self.hubs:
            senders = self.hubs.replicate(senders)
        return self.edges.join(senders, _join_keys(self.edges), how)

    def send(
        self, state: DataFrame, per: Sequence[str] = (), **values: tuple[str, str]
    ) -> DataFrame:
        """Send messages from the ``active`` rows of ``state`` along their outgoing edges.

        ``name=(aggregate, expression)`` adds a column aggregating the incoming messages, null if
        there are none (0 for counts). A recipient missing from ``state`` gets a row with null state.
        ``state`` has one row per combination of ``id`` and the ``per`` columns.
        """
        keys = [*per, "id"]
        messages = self.follow(state.filter("active")).selectExpr(
            *per,
            "dst AS id",
            *(f"{value} AS {name}" for name, (_, value) in values.items()),
        )
        aggregated = messages.groupBy(*keys).agg(
            *(
                expr(f"{aggregate}({name}) AS {name}")
                for name, (aggregate, _) in values.items()
            )
        )
        merge_exprs = {
            name: F.max(name) for name in (*state.columns, *values) if name not in keys
        }
        for name, (aggregate, _) in values.items():
            if aggregate.startswith("count"):
                merge_exprs[name] = coalesce(merge_exprs[name], lit(0))
        # Both sides are partitioned by the keys, so the state is not shuffled.
        grouped = state.unionByName(aggregated, allowMissingColumns=True).groupBy(*keys)
        return grouped.agg(*(value.alias(name) for name, value in merge_exprs.items()))


@contextmanager
def adjacency(
    edges: DataFrame,
    rows_per_page: int = 1,
    uses_per_edge: float = 1,
    edges_per_task: int = USUAL_EDGES_PER_TASK,
) -> Iterator[Adjacency]:
    """Partition and cache ``(src, dst, ...)`` edges for the duration of a ``with`` block.

    ``edges`` should be a table or a cheap view of one. ``rows_per_page`` is the maximum number of
    sender rows per page, such as one per source. If that is too many for a task, the pages with the
    highest in-degree, which most sources reach, are treated as hot keys.
    ``uses_per_edge`` is how often one iteration may traverse each edge, which adds partitions.
    """
    edges = whole(edges).withColumnRenamed("src", "id")
    n_edges = edges.count()
    hubs = HotKeys.find(edges, ["id"], n_edges)
    hot_senders = HotKeys(("id",))
    if rows_per_page > skew.MIN_HOT_ROWS:
        hot_senders = HotKeys.find(edges.selectExpr("dst AS id"), ["id"], n_edges)
        hot_senders = replace(
            hot_senders, n_salts=max(hot_senders.n_salts, MIN_SENDER_SALTS)
        )
    salted = hubs.scatter(edges) if hubs else edges
    salted = hot_senders.replicate(salted, RIGHT_SALT_COLUMN) if hot_senders else salted
    with loop_settings(
        edges.sparkSession, math.ceil(n_edges * uses_per_edge), edges_per_task
    ):
        keys = _join_keys(salted)
        cached_edges = salted.repartition(*keys).sortWithinPartitions(*keys).persist()
        try:
            yield Adjacency(cached_edges, hubs, hot_senders)
        finally:
            cached_edges.unpersist()


def _join_keys(edges: DataFrame) -> list[str]:
    return [
        name for name in ("id", SALT_COLUMN, RIGHT_SALT_COLUMN) if name in edges.columns
    ]


def loop_settings(
    spark: SparkSession, n_edges: int, edges_per_task: int = USUAL_EDGES_PER_TASK
) -> AbstractContextManager[None]:
    """Temporarily size shuffle partitions by edge count and disable AQE and broadcast joins.

    Each iteration's output then joins to the edges in the next without another shuffle. Work in
    other threads should use its own session, as provided by ``run_concurrently``.
    """
    shared_folder(spark)
    cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_edges / MIN_EDGES_PER_TASK)
    )
    target_partitions = min(
        skew.get_shuffle_partitions(spark), math.ceil(n_edges / edges_per_task)
    )
    partitions = max(
        2, cores, target_partitions, math.ceil(n_edges / MAX_EDGES_PER_TASK)
    )
    return session_settings(
        spark, LOOP_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
    )


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Truncate the query plan with a lazy checkpoint, so that plans do not grow with iterations.

    Nothing is written: the job's final checkpoint supersedes all earlier ones.
    """
    return df.checkpoint(eager=False)


def has_active_rows(state: DataFrame) -> bool:
    """Return whether any row of ``state`` is still ``active``."""
    return not state.filter("active").isEmpty()


def never_stop(_state: DataFrame) -> bool:
    """Always return False. This is the default ``until`` condition, with no early stopping."""
    return False


def iterate_in_batches(
    state: DataFrame,
    run_batch: Advance,
    limit: int | None = None,
    until: StopCondition = never_stop,
    stride: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Run ``n`` iterations at a time with ``run_batch(state, n)``, and return the final state.

    The loop ends when no row is ``active``, after ``limit`` iterations, or once ``until(state)``
    is true. Call it inside an :func:`adjacency` block.
    """
    state = truncate_lineage(state)
    remaining = math.inf if limit is None else limit
    while remaining > 0:
        n_iterations = min(stride, remaining)
        state = checkpoint(run_batch(state, n_iterations))
        remaining = remaining - n_iterations
        if remaining > 0 and (not has_active_rows(state) or until(state)):
            break
    return state


def iterate(
    state: DataFrame,
    step: Step,
    limit: int | None = None,
    until: StopCondition = never_stop,
    stride: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Apply ``step`` repeatedly, with the same stop conditions as :func:`iterate_in_batches`."""

    def run_batch(df: DataFrame, n_iterations: int) -> DataFrame:
        for _ in range(n_iterations - 1):
            df = truncate_lineage(step(df))
        return step(df)

    return iterate_in_batches(state, run_batch, limit, until, stride)
