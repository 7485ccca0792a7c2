"""Incrementally maintain weakly connected component labels from a stream of links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from pagehop.operators.frames import union_all
from pagehop.operators.skew import join_skewed
from pagehop.operators.structure import (
    distinct_endpoints,
    build_pages,
    aggregate_link_pairs,
)
from pagehop.operators.weak_components import find_weak_components, contract_edges
from pagehop.sources.scratch import materialize_and_clean_up, materialize
from pagehop.sources.upsert_table import UpsertTable
from pagehop.streaming.running import for_each_batch, start


class IncrementalComponents:
    """Maintains ``(id, component)`` for every page seen so far, using union-find.

    Earlier links are not stored. Each page points to a ``parent``, and each root stores its
    component's size and minimum id. Each batch computes components over the affected roots, then
    points the smaller roots to the largest (union by size). Merging two components therefore
    writes two rows regardless of their size, and tree depth stays logarithmic.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._progress = f"{folder}/progress"
        self._labels = UpsertTable(spark, f"{folder}/labels", ["id"])

    def start(
        self, links: DataFrame, titles: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of links. The first run seeds one component per page in ``titles``."""
        singleton_exprs = ("id", "id AS parent", "1L AS n_members", "id AS smallest")
        self._labels.create_if_absent(build_pages(titles).selectExpr(*singleton_exprs))
        writer = for_each_batch(links, self._absorb)
        return [start(links.sparkSession, writer, self._progress, interval)]

    def _absorb(self, links: DataFrame) -> None:
        edges = materialize(
            aggregate_link_pairs(links.select("src", "dst")).drop("n_links")
        )
        endpoint_roots = self._find_roots(materialize(distinct_endpoints(edges)))
        non_root_labels = endpoint_roots.filter("id != label").select("id", "label")
        if not non_root_labels.isEmpty():
            edges = materialize(contract_edges(edges, non_root_labels))
        components = find_weak_components(edges)
        roots = materialize(
            endpoint_roots.drop("id")
            .distinct()
            .join(components.toDF("label", "group"), "label", "left")
            .filter("group IS NOT NULL OR parent IS NULL")
            .withColumn("group", coalesce("group", "label"))
            .fillna(1, ["n_members"])
        )
        merged_roots = roots.groupBy("group").agg(
            max_by("label", struct("n_members", "label")).alias("parent"),
            F.sum("n_members").alias("n_members"),
            F.min(coalesce("smallest", "label")).alias("smallest"),
        )
        updates = join_skewed(
            roots.selectExpr("label AS id", "group"), materialize(merged_roots), "group"
        )
        self._labels.merge(updates.drop("group"))

    def _find_roots(self, pages: DataFrame) -> DataFrame:
        """Return each ``id`` with its root as ``label`` and the root's row (null for new pages)."""
        pending = pages.selectExpr("id", "id AS label")
        resolved = []
        is_root = expr("parent IS NULL OR parent = label")
        while not resolved or not pending.isEmpty():
            stored = self._labels.lookup(
                materialize(pending.selectExpr("label AS id").distinct())
            )
            nodes = materialize(stored.withColumnRenamed("id", "label"))
            joined = materialize(join_skewed(pending, nodes, "label", "left"))
            resolved.append(joined.filter(is_root))
            pending = joined.filter(~is_root).selectExpr("id", "parent AS label")
        return union_all(resolved)

    @materialize_and_clean_up
    def read(self) -> DataFrame:
        """Return ``(id, component)``, where ``component`` is the minimum id connected to ``id``."""
        page_ids = materialize(self._labels.read().select("id"))
        return self._find_roots(page_ids).selectExpr("id", "smallest AS component")
