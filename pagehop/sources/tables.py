"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

TITLES_SCHEMA = "page_id BIGINT, page_title STRING"
LINKS_SCHEMA = "src BIGINT, dst BIGINT"
DUMP_LINES_SCHEMA = "line_id BIGINT, dump_name STRING, line STRING"
REQUESTS_SCHEMA = "request_id BIGINT, command STRING, first_text STRING, second_text STRING, n_results INT"
SEARCHES_SCHEMA = "search_id BIGINT, searched_at TIMESTAMP, name_text STRING"
LINK_CHANGES_SCHEMA = (
    "change_id BIGINT, changed_at TIMESTAMP, src BIGINT, dst BIGINT, link_count INT"
)
TITLE_CHANGES_SCHEMA = "change_id BIGINT, changed_at TIMESTAMP, page_id BIGINT, page_title STRING, deleted BOOLEAN"
NAME_WORDS_SCHEMA = "word STRING, kind STRING"

SCHEMAS = {
    "page_titles": TITLES_SCHEMA,
    "page_links": LINKS_SCHEMA,
    "title_lines": DUMP_LINES_SCHEMA,
    "link_lines": DUMP_LINES_SCHEMA,
    "explore_requests": REQUESTS_SCHEMA,
    "name_searches": SEARCHES_SCHEMA,
    "link_changes": LINK_CHANGES_SCHEMA,
    "title_changes": TITLE_CHANGES_SCHEMA,
    "name_words": NAME_WORDS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return stream_files(
        spark, table_path(data_dir, f"{{{table_name}}}"), SCHEMAS[table_name]
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
