"""A graph of titled pages and its cached derived tables."""

from collections.abc import Callable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from pagehop.operators.communities import find_communities
from pagehop.operators.link_matrix import should_use_matrix
from pagehop.operators.neighbors import mutual_links
from pagehop.operators.pagerank import DEFAULT_TOLERANCE, StopRule, pagerank
from pagehop.operators.strong_components import largest_component, strong_components
from pagehop.operators.structure import aggregate_link_pairs, shares_of, build_vertices
from pagehop.operators.weak_components import weak_components
from pagehop.session import run_concurrently
from pagehop.sources.filesystem import files_fingerprint
from pagehop.sources.link_files import read_links
from pagehop.sources.scratch import scratch_path, shared_folder, temporary_tables
from pagehop.sources.tables import LINKS_SCHEMA, TITLES_SCHEMA
from pagehop.sources.title_files import read_titles
from pagehop.sources.versions import VersionedFolder, resolve


class LinkGraph:
    """An immutable graph whose tables are stored in one folder.

    Ranks, components and mutual links are computed lazily and cached in the same folder, one table
    per parameter set, so all queries on a graph reuse them. Each graph has its own folder, so a
    cached result is never served for a different graph.

    Get an instance from :func:`open_graph`, a ``GraphStore`` or :meth:`from_rows`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_rows(
        cls, titles: DataFrame, links: DataFrame, folder: str | None = None
    ) -> Self:
        """Build a graph from ``(page_id, page_title)`` and ``(src, dst)`` rows, in a new folder."""
        return cls.from_pairs(titles, aggregate_link_pairs(links), folder)

    @classmethod
    def from_pairs(
        cls, titles: DataFrame, pairs: DataFrame, folder: str | None = None
    ) -> Self:
        """Build a graph from links that are already aggregated into ``(src, dst, n_links)``."""
        graph = cls(
            titles.sparkSession, folder or scratch_path(titles.sparkSession, "graph")
        )
        graph._table("pairs").write_table(pairs)
        graph._table("vertices").write_table(build_vertices(titles, graph.pairs))
        return graph

    def is_built(self) -> bool:
        """Check whether the folder contains a complete graph."""
        return self._table("vertices").latest() is not None

    @cached_property
    def vertices(self) -> DataFrame:
        """``(id, title, listed, linked)`` for every page id and link endpoint."""
        return self._table("vertices").read_table()

    @cached_property
    def pairs(self) -> DataFrame:
        """``(src, dst, n_links)`` for every linked pair."""
        return self._table("pairs").read_table()

    @property
    def titles(self) -> DataFrame:
        """``(id, title)`` for every vertex; ``title`` is null for untitled vertices."""
        return self.vertices.select("id", "title")

    def shares(self) -> DataFrame:
        """Return PageRank transition weights as ``(src, dst, share)``, partitioned by ``src``."""
        return self._kept("shares", lambda: shares_of(self.pairs))

    def ranks(self, stop_rule: StopRule = DEFAULT_TOLERANCE) -> DataFrame:
        """Return global PageRank as ``(id, rank)``, normalized to a mean of 1."""

        def compute_ranks() -> DataFrame:
            edges = self.pairs if should_use_matrix(self.pairs) else self.shares()
            return pagerank(self.vertices, edges, stop_rule)

        return self._kept(f"ranks-{stop_rule.label}", compute_ranks)

    def mutual_links(self) -> DataFrame:
        """Return ``(id, neighbor_id, n_mutual)`` for pages that link to each other."""
        return self._kept("mutual-links", lambda: mutual_links(self.pairs))

    def weak_components(self) -> DataFrame:
        """Return weakly connected components as ``(id, component)``."""
        return self._kept(
            "weak-components", lambda: weak_components(self.vertices, self.pairs)
        )

    def strong_components(self, max_iterations: int | None = None) -> DataFrame:
        """Return strongly connected components as ``(id, component)``.

        The result is exact unless ``max_iterations`` is set.
        """
        return self._kept(
            f"strong-components-{'exact' if max_iterations is None else max_iterations}",
            lambda: strong_components(self.vertices, self.pairs, max_iterations),
        )

    def communities(self) -> DataFrame:
        """Return ``(id, community)`` assignments for the largest strongly connected component."""
        return self._kept(
            "communities",
            lambda: find_communities(
                largest_component(self.strong_components()), self.pairs
            ),
        )

    def prepare(self, *getters: Callable[[Self], DataFrame]) -> list[DataFrame]:
        """Return several derived tables, computing any uncached ones concurrently."""
        run_concurrently(
            self.spark,
            lambda session, getter: getter(self.in_session(session)),
            getters,
        )
        return [getter(self) for getter in getters]

    def in_session(self, spark: SparkSession) -> Self:
        """Return this graph bound to another session, sharing the same cached tables."""
        return type(self)(spark, self.folder)

    def digest(self) -> str:
        """Return a checksum of vertex ids and links, independent of file layout and row order."""
        checksum_dfs = (
            df.agg(concat_ws(":", count("*"), F.hex(bit_xor(xxhash64(*df.columns)))))
            for df in (self.vertices.select("id"), self.pairs)
        )
        return "/".join(checksum_df.first()[0] for checksum_df in checksum_dfs)

    def _table(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")

    def _kept(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = self._table(name)
        with temporary_tables():
            return table.read_table(table.latest() or table.write_table(compute()))


def open_graph(spark: SparkSession, titles_path: str, links_path: str) -> LinkGraph:
    """Open a graph from a titles path and a links path.

    Paths ending in ``.parquet`` are read as Parquet, all others as text. Reopening unchanged files
    within one Spark application returns the same graph, including its cached tables. To persist
    these across applications, load the files into a ``GraphStore``.
    """
    titles_files = resolve(spark, titles_path)
    links_files = resolve(spark, links_path)
    fingerprint = files_fingerprint(spark, titles_files, links_files)
    graph = LinkGraph(spark, f"{shared_folder(spark)}/graph-{fingerprint}")
    if graph.is_built():
        return graph
    titles = _read_table(spark, titles_files, TITLES_SCHEMA, read_titles)
    links = _read_table(spark, links_files, LINKS_SCHEMA, read_links)
    return LinkGraph.from_rows(titles, links, graph.folder)


def _read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    read_text: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return read_text(spark, path)
