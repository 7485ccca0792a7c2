"""Incrementally maintain mutually linked page pairs from a stream of link edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pagehop.operators.neighbors import find_mutual_pairs, to_undirected_links
from pagehop.plans.link_edits import LinkTable, usable_edits
from pagehop.sources.scratch import materialize
from pagehop.sources.upsert_table import UpsertTable
from pagehop.streaming.running import for_each_batch, start

PAIR_KEY_COLUMNS = ["low_id", "high_id"]


class IncrementalMutualLinks:
    """Tracks which page pairs are mutually linked now and which were in the initial snapshot.

    Each batch is first merged into the link table, and the affected pairs are then recomputed from
    that table. Both steps are idempotent, so a batch can safely be replayed after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._progress = f"{folder}/progress"
        self._links = LinkTable(spark, folder)
        self._ties = UpsertTable(spark, f"{folder}/mutual", PAIR_KEY_COLUMNS)

    def start(
        self, changes: DataFrame, links: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of link edits. The first run seeds the tables from ``links``."""
        self._links.create_if_absent(links)
        self._ties.create_if_absent(
            find_mutual_pairs(links).selectExpr(
                *PAIR_KEY_COLUMNS, "true AS at_start", "true AS mutual"
            )
        )
        writer = for_each_batch(changes, self._apply)
        return [start(changes.sparkSession, writer, self._progress, interval)]

    def _apply(self, changes: DataFrame) -> None:
        self._links.apply(changes)
        affected_pairs = materialize(
            to_undirected_links(usable_edits(changes))
            .select(*PAIR_KEY_COLUMNS)
            .distinct()
        )
        link_keys = affected_pairs.selectExpr(
            "stack(2, low_id, high_id, high_id, low_id) AS (src, dst)"
        )
        current = find_mutual_pairs(self._links.lookup(link_keys)).withColumn(
            "mutual", lit(True)
        )
        previous = self._ties.lookup(affected_pairs).drop("mutual")
        self._ties.merge(
            affected_pairs.join(previous, PAIR_KEY_COLUMNS, "left")
            .join(current, PAIR_KEY_COLUMNS, "left")
            .fillna(False)
        )

    def read(self) -> DataFrame:
        """Return ``(low_id, high_id)`` for the pairs that are currently mutual."""
        return self._ties.read().filter("mutual").select(*PAIR_KEY_COLUMNS)

    def shifts(self) -> DataFrame:
        """Return ``(low_id, high_id, outcome)`` for pairs ``gained`` or ``lost`` since seeding."""
        changed = self._ties.read().filter("mutual != at_start")
        return changed.selectExpr(
            *PAIR_KEY_COLUMNS, "if(mutual, 'gained', 'lost') AS outcome"
        )
