"""Streaming jobs over name search events, ``(search_id, searched_at, name_text)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.streaming import StreamingQuery

from pagehop.graph import LinkGraph
from pagehop.operators.frames import literal_table
from pagehop.operators.numbering import top_per_group
from pagehop.plans.searches import SearchIndex, with_names
from pagehop.sources.scratch import materialize
from pagehop.sources.upsert_table import UpsertTable
from pagehop.streaming.running import for_each_batch, start

ANSWERS_SCHEMA = (
    "search_id BIGINT, searched_at TIMESTAMP, status STRING, id BIGINT, title STRING"
)
TOP_NAMES_SCHEMA = "search_date DATE, position INT, name STRING, n_searches BIGINT"

# The UTC calendar date, independent of the session time zone.
UTC_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(searched_at) / 86400)))"


class SearchAnswers:
    """Stores the top-ranked page for each name search, deduplicating redelivered events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._progress = f"{folder}/progress"
        self._answers = UpsertTable(spark, f"{folder}/answers", ["search_id"])

    def start(
        self,
        searches: DataFrame,
        graph: LinkGraph,
        interval: str | None = None,
        separator: str = " ",
    ) -> list[StreamingQuery]:
        """Rank and index the graph, then consume a stream of searches."""
        index = SearchIndex(graph, separator)
        self._answers.create_if_absent(literal_table(graph.spark, [], ANSWERS_SCHEMA))

        def upsert_answers(batch: DataFrame) -> None:
            self._answers.merge(index.answer(batch))

        writer = for_each_batch(searches, upsert_answers)
        return [start(searches.sparkSession, writer, self._progress, interval)]

    def read(self) -> DataFrame:
        """Return ``(search_id, searched_at, status, id, title)`` for every processed search."""
        return self._answers.read()


class DailyTopNames:
    """Maintains the most searched names for each day.

    There is no watermark, because a search counts toward its event date however late it arrives.
    The streaming state therefore retains every search id and every count.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int = 10) -> None:
        self._progress = f"{folder}/progress"
        self._count = count
        self._top = UpsertTable(
            spark, f"{folder}/top_names", ["search_date", "position"]
        )

    def start(
        self, searches: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of searches."""
        self._top.create_if_absent(
            literal_table(searches.sparkSession, [], TOP_NAMES_SCHEMA)
        )
        counts = (
            with_names(searches)
            .filter(col("name").isNotNull())
            .dropDuplicates(["search_id"])
            .groupBy(expr(UTC_DATE_EXPR).alias("search_date"), "name")
            .agg(F.count("*").alias("n_searches"))
        )
        writer = for_each_batch(counts, self._revise)
        return [start(counts.sparkSession, writer, self._progress, interval)]

    def _revise(self, updated_counts: DataFrame) -> None:
        """Re-rank each day's stored top N and updated names. Counts only grow, so these suffice."""
        batch_top = materialize(self._leaders(updated_counts))
        stored_top = self.read().join(batch_top, "search_date", "left_semi")
        candidates = batch_top.unionByName(stored_top).groupBy("search_date", "name")
        self._top.merge(
            self._leaders(candidates.agg(F.max("n_searches").alias("n_searches")))
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        top = top_per_group(
            counts, ["search_date"], [desc("n_searches"), "name"], self._count
        )
        return top.select("search_date", "position", "name", "n_searches")

    def read(self) -> DataFrame:
        """Return ``(search_date, position, name, n_searches)`` for every day seen so far."""
        return self._top.read()
