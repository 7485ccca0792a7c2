"""Batch and streaming jobs that incrementally update stored tables.

The streaming jobs process all available data and then stop. When rerun with the same ``folder``,
they process only the data that has arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from pagehop.operators.weak_components import with_member_counts
from pagehop.plans.link_edits import LinkTable
from pagehop.queries.inputs import load_main_graph
from pagehop.sources.scratch import scratch_path
from pagehop.sources.tables import read_table, stream_table
from pagehop.streaming.components import IncrementalComponents
from pagehop.streaming.link_ingest import LinkIngest
from pagehop.streaming.mutual_links import IncrementalMutualLinks
from pagehop.streaming.running import await_queries
from pagehop.streaming.searches import DailyTopNames, SearchAnswers
from pagehop.streaming.titles import IncrementalTitles

NAMES_PER_DAY = 10


def merge_link_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create the link table if needed, merge the link changes into it, and return its rows."""
    table = LinkTable(spark, folder or scratch_path(spark, "link-table"))
    table.create_if_absent(read_table(spark, data_dir, "page_links"))
    table.apply(read_table(spark, data_dir, "link_changes"))
    return table.read()


def stream_title_upserts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply a stream of title upserts and deletes, and return the current pages."""
    job = IncrementalTitles(spark, folder or scratch_path(spark, "live-titles"))
    changes = stream_table(spark, data_dir, "title_changes")
    await_queries(job.start(changes, read_table(spark, data_dir, "page_titles")))
    return job.read()


def stream_link_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest streamed link lines, quarantine malformed ones, and return link counts per page."""
    job = LinkIngest(spark, folder or scratch_path(spark, "link-ingest"))
    await_queries(job.start(stream_table(spark, data_dir, "link_lines")))
    return job.read()


def stream_mutual_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply a stream of link changes and return the pairs that became or stopped being mutual."""
    job = IncrementalMutualLinks(
        spark, folder or scratch_path(spark, "live-mutual-links")
    )
    changes = stream_table(spark, data_dir, "link_changes")
    await_queries(job.start(changes, read_table(spark, data_dir, "page_links")))
    return job.shifts()


def stream_weak_components(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest streamed links and return each page's weakly connected component and its size."""
    job = IncrementalComponents(spark, folder or scratch_path(spark, "live-components"))
    links = stream_table(spark, data_dir, "page_links")
    await_queries(job.start(links, read_table(spark, data_dir, "page_titles")))
    return with_member_counts(job.read())


def stream_name_searches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the highest-ranked matching page for each name search in the stream."""
    job = SearchAnswers(spark, folder or scratch_path(spark, "search-answers"))
    await_queries(
        job.start(
            stream_table(spark, data_dir, "name_searches"),
            load_main_graph(spark, data_dir),
        )
    )
    return job.read()


def stream_daily_top_names(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the ten most searched names per day to identify results worth precomputing."""
    job = DailyTopNames(
        spark, folder or scratch_path(spark, "top-names"), NAMES_PER_DAY
    )
    await_queries(job.start(stream_table(spark, data_dir, "name_searches")))
    return job.read()
