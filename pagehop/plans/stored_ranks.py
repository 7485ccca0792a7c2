"""Persisted PageRank jobs: resumable runs and incremental refreshes."""

from pyspark.sql import DataFrame

from pagehop.graph import LinkGraph
from pagehop.operators.iteration import CHECKPOINT_INTERVAL, has_active_rows
from pagehop.operators.pagerank import (
    DEFAULT_TOLERANCE,
    FINE_TOLERANCE,
    StopRule,
    Tolerance,
    push_deltas,
    scale_to_mean,
    init_delta_state,
)
from pagehop.operators.rank_estimates import refine_ranks
from pagehop.sources.versions import Version, VersionedFolder

ITERATIONS_PER_SAVE = 3 * CHECKPOINT_INTERVAL


class ResumableRanking:
    """A long-running PageRank job that checkpoints its progress so a later run can resume it.

    Checkpoints are written to ``progress`` and final ranks to ``ranks``, both under ``folder``.
    A partially written checkpoint is ignored, and one for a different graph or tolerance raises
    ``ValueError``.
    """

    def __init__(
        self, graph: LinkGraph, folder: str, tolerance: Tolerance = FINE_TOLERANCE
    ) -> None:
        self._graph = graph
        self._tolerance = tolerance
        self._progress = VersionedFolder(graph.spark, f"{folder}/progress")
        self._ranks = VersionedFolder(graph.spark, f"{folder}/ranks")
        self._identity = {"graph": graph.digest(), "tolerance": tolerance.value}

    def advance(self, stop_after: int | None = None) -> DataFrame:
        """Run until iteration ``stop_after`` or convergence; return the unscaled ``(id, rank)``."""
        version = self._last_save()
        if version is None:
            version = self._save(
                init_delta_state(self._graph.vertices.select("id")), 0, finished=False
            )
        while not version.facts["finished"]:
            completed = version.facts["iterations"]
            n_iters = ITERATIONS_PER_SAVE
            if stop_after is not None:
                n_iters = min(n_iters, stop_after - completed)
            if n_iters <= 0:
                break
            saved_state = self._progress.read_table(version)
            state = push_deltas(
                self._graph.shares(), saved_state, self._tolerance, n_iters
            )
            version = self._save(
                state, completed + n_iters, finished=not has_active_rows(state)
            )
        return self._progress.read_table(version).select("id", "rank")

    def finish(self) -> DataFrame:
        """Run to convergence, then write and return the final ``(id, rank)`` rows."""
        ranks = scale_to_mean(self.advance())
        return self._ranks.read_table(self._ranks.write_table(ranks, **self._identity))

    def _last_save(self) -> Version | None:
        version = self._progress.latest()
        for key, expected in self._identity.items():
            if version and version.facts[key] != expected:
                raise ValueError(
                    f"the progress in {version.path} was saved for another {key}"
                )
        return version

    def _save(self, state: DataFrame, iterations: int, finished: bool) -> Version:
        version = self._progress.write_table(
            state.select("id", "rank", "delta"),
            iterations=iterations,
            finished=finished,
            **self._identity,
        )
        self._progress.discard_own_versions(keep=[version.name])
        return version


def store_ranks(
    graph: LinkGraph, folder: str, stop: StopRule = DEFAULT_TOLERANCE
) -> None:
    """Write a graph's ``(id, rank)`` rows to ``folder``, replacing any previously stored ranks."""
    VersionedFolder(graph.spark, folder).write_table(graph.ranks(stop))


def refresh_ranks(graph: LinkGraph, folder: str, max_error: float = 0.01) -> DataFrame:
    """Incrementally update the ranks stored in ``folder`` for a modified graph and return them.

    Warm-starts from the stored ranks and propagates updates only from where they are stale. Every
    rank ends within ``max_error`` of its exact value, regardless of the number of prior refreshes.
    """
    store = VersionedFolder(graph.spark, folder)
    refined = refine_ranks(
        graph.vertices, graph.shares(), store.read_table(), max_error
    )
    return store.read_table(store.write_table(refined))
