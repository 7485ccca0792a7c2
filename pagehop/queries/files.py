"""Jobs that read, validate, export and generate title and link files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagehop.operators.frames import literal_table, union_all
from pagehop.operators.structure import diff_link_counts, aggregate_link_pairs
from pagehop.queries.inputs import NEW_DUMP, OLD_DUMP
from pagehop.sources import generators, link_files, title_files
from pagehop.sources.dumps import unpack_dumps
from pagehop.sources.scratch import scratch_path
from pagehop.sources.tables import LINKS_SCHEMA, read_table
from pagehop.sources.versions import VersionedFolder

LOGGER = logging.getLogger(__name__)


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every dump's title file into typed, lowercased rows; invalid fields become null."""
    files = unpack_dumps(read_table(spark, data_dir, "title_lines"))
    titles = title_files.read_titles(spark, files.folder, partition_column="dump_name")
    return titles.select("dump_name", "page_id", "page_title")


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every dump's link file, logging and skipping any file that has a malformed line."""
    files = unpack_dumps(read_table(spark, data_dir, "link_lines"))
    valid_dfs = [literal_table(spark, [], f"dump_name STRING, {LINKS_SCHEMA}")]
    for name, path in files.paths.items():
        try:
            valid_dfs.append(
                link_files.read_links(spark, path).withColumn("dump_name", lit(name))
            )
        except link_files.MalformedLinksError as error:
            LOGGER.warning("The links of dump %s were refused: %s", name, error)
    return union_all(valid_dfs)


def link_file_errors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the malformed link lines, each with its rejection reason."""
    errors = link_files.malformed_lines(read_table(spark, data_dir, "link_lines"))
    output = VersionedFolder(spark, folder or scratch_path(spark, "link-errors"))
    return output.read_table(output.write_table(errors))


def dump_link_diff(
    spark: SparkSession,
    data_dir: str,
    old_dump: str = OLD_DUMP,
    new_dump: str = NEW_DUMP,
) -> DataFrame:
    """Return the pairs whose link counts differ between two dumps, to preview a reload."""
    links = link_files.valid_links(read_table(spark, data_dir, "link_lines"))
    old, new = (links.filter(col("dump_name") == name) for name in (old_dump, new_dump))
    return diff_link_counts(old, new)


def export_titles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the titles table to a title file and read it back."""
    titles = read_table(spark, data_dir, "page_titles")
    path = title_files.write_titles(titles, folder or scratch_path(spark, "titles"))
    return title_files.read_titles(spark, path)


def export_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the links table to a link file and read it back as link counts per pair."""
    links = read_table(spark, data_dir, "page_links")
    path = link_files.write_links(links, folder or scratch_path(spark, "links"))
    return aggregate_link_pairs(link_files.read_links(spark, path))


def generate_numbered_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a file with one numbered page per ``page_titles`` row and return its rows."""
    pages = generators.numbered_pages(spark, _count_title_rows(spark, data_dir))
    path = title_files.write_titles(pages, folder or scratch_path(spark, "titles"))
    return title_files.read_title_fields(spark, path)


def generate_named_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a file with one randomly named page per ``page_titles`` row and return its rows."""
    words = read_table(spark, data_dir, "name_words")
    pages = generators.named_pages(words, _count_title_rows(spark, data_dir))
    path = title_files.write_titles(pages, folder or scratch_path(spark, "titles"))
    return title_files.read_title_fields(spark, path)


def generate_random_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a file with three random links per five ``page_titles`` rows and return its rows."""
    n_pages = _count_title_rows(spark, data_dir)
    n_links = n_pages * generators.DEFAULT_LINKS // generators.DEFAULT_PAGES
    links = generators.random_links(spark, n_pages, n_links)
    path = link_files.write_links(links, folder or scratch_path(spark, "links"))
    return link_files.read_links(spark, path)


def _count_title_rows(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "page_titles").count()
