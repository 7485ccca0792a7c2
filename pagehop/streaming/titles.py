"""Incrementally maintain searchable titles from page creation, rename and deletion events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pagehop.operators.structure import build_pages
from pagehop.sources.upsert_table import UpsertTable
from pagehop.streaming.running import for_each_batch, start


class IncrementalTitles:
    """Maintains each page's latest title by event time, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._progress = f"{folder}/progress"
        self._titles = UpsertTable(
            spark, f"{folder}/titles", ["id"], ["changed_at", "change_id"]
        )

    def start(
        self, changes: DataFrame, titles: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of title changes. The first run seeds the table from ``titles``."""
        self._titles.create_if_absent(
            build_pages(titles).selectExpr(
                "id",
                "title",
                "false AS deleted",
                "timestamp(NULL) AS changed_at",
                "bigint(NULL) AS change_id",
            )
        )
        updates = changes.filter(col("page_id").isNotNull()).selectExpr(
            "page_id AS id",
            "lower(page_title) AS title",
            "deleted",
            "changed_at",
            "change_id",
        )
        writer = for_each_batch(updates, self._titles.merge)
        return [start(updates.sparkSession, writer, self._progress, interval)]

    def read(self) -> DataFrame:
        """Return non-deleted ``(id, title, change_id)`` rows. ``change_id`` is null if unchanged."""
        return (
            self._titles.read()
            .filter(~col("deleted"))
            .select("id", "title", "change_id")
        )
