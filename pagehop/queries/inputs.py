"""Input loaders and default parameters shared by the built-in jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pagehop.graph import LinkGraph, open_graph
from pagehop.operators.frames import literal_table
from pagehop.operators.structure import build_pages, aggregate_link_pairs
from pagehop.plans.loading import GraphStore
from pagehop.sources.dumps import DumpFiles, unpack_dumps
from pagehop.sources.link_files import MalformedLinksError
from pagehop.sources.scratch import materialize, scratch_path
from pagehop.sources.tables import LINKS_SCHEMA, TITLES_SCHEMA, read_table, table_path

LOGGER = logging.getLogger(__name__)

# Default names, topic and dumps that the jobs query.
COMMON_NAME = "orvyth tandrik"
RARE_NAME = "ysmira quellorn"
OTHER_RARE_NAME = "brenvyk oxtavel"
TOPIC = "zelk"
OLD_DUMP = "2024-01"
NEW_DUMP = "2024-02"

# Words in dump titles are separated by underscores.
DUMP_SEPARATOR = "_"


def load_main_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Load the graph from ``page_titles`` and ``page_links``."""
    titles_path = table_path(data_dir, "page_titles")
    links_path = table_path(data_dir, "page_links")
    return open_graph(spark, titles_path, links_path)


def load_main_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(id, title)`` from ``page_titles``, for jobs that do not need links."""
    return build_pages(read_table(spark, data_dir, "page_titles"))


def load_main_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(src, dst, n_links)`` from ``page_links``, for jobs that do not need titles."""
    return materialize(aggregate_link_pairs(read_table(spark, data_dir, "page_links")))


def dump_files(
    spark: SparkSession, data_dir: str, *dump_names: str
) -> tuple[DumpFiles, DumpFiles]:
    """Unpack the title and link files of the given dumps, or of all dumps by default."""
    return (
        unpack_dumps(read_table(spark, data_dir, "title_lines"), *dump_names),
        unpack_dumps(read_table(spark, data_dir, "link_lines"), *dump_names),
    )


def load_dump_graph(
    spark: SparkSession,
    files: tuple[DumpFiles, DumpFiles],
    dump_name: str,
    store: GraphStore | None = None,
) -> LinkGraph:
    """Load a dump into ``store`` or a new store. Return an empty graph if links are malformed."""
    title_files, link_files = files
    store = store or GraphStore(spark, scratch_path(spark, "store"))
    try:
        store.load(title_files.path(dump_name), link_files.path(dump_name))
    except MalformedLinksError as error:
        LOGGER.warning("Dump %s was not loaded: %s", dump_name, error)
        return LinkGraph.from_rows(
            literal_table(spark, [], TITLES_SCHEMA),
            literal_table(spark, [], LINKS_SCHEMA),
        )
    return store.open()
