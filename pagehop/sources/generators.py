"""Generators for sample titles and links. The same seed produces the same rows on any cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from pagehop.functions.draws import uniform_random_int
from pagehop.operators.numbering import number_rows
from pagehop.operators.skew import join_skewed
from pagehop.sources.scratch import materialize

DEFAULT_PAGES = 500
DEFAULT_LINKS = 300


def _row_numbers(spark: SparkSession, count: int, column_name: str) -> DataFrame:
    if count < 0:
        raise ValueError(f"a size must not be negative, got {count}")
    return spark.range(count).toDF(column_name)


def numbered_pages(spark: SparkSession, n_pages: int = DEFAULT_PAGES) -> DataFrame:
    """Generate ``(page_id, page_title)`` rows titled ``page0``, ``page1`` and so on."""
    ids = _row_numbers(spark, n_pages, "page_id")
    return ids.withColumn("page_title", concat(lit("page"), "page_id"))


def named_pages(
    words: DataFrame, n_pages: int = DEFAULT_PAGES, seed: int = 0, separator: str = "_"
) -> DataFrame:
    """Generate ``(page_id, page_title)`` rows with a random first and last name as each title.

    ``words`` holds both word lists as ``(word, kind)``, with kind ``first`` or ``last``. The
    distinct words of each list are sampled uniformly. If either list is empty, so is the result.
    """
    indexed_words = materialize(
        number_rows(words.select("kind", "word").distinct(), ["kind"], ["word"])
    )
    pages = _row_numbers(words.sparkSession, n_pages, "page_id")
    for kind in ("first", "last"):
        choices = indexed_words.filter(col("kind") == kind).selectExpr(
            "position", f"word AS {kind}"
        )
        random_position = 1 + uniform_random_int(
            max(choices.count(), 1), seed, kind, "page_id"
        )
        pages = join_skewed(
            pages.withColumn("position", random_position), choices, "position"
        )
    return pages.select(
        "page_id", concat_ws(separator, "first", "last").alias("page_title")
    )


def random_links(
    spark: SparkSession,
    n_pages: int = DEFAULT_PAGES,
    n_links: int = DEFAULT_LINKS,
    seed: int = 0,
) -> DataFrame:
    """Generate uniformly sampled ``(src, dst)`` rows. Self-loops and duplicates can occur."""
    if n_links > 0 and n_pages < 1:
        raise ValueError("links need at least one page")
    endpoints = (
        uniform_random_int(n_pages, seed, name, "link").alias(name)
        for name in ("src", "dst")
    )
    return _row_numbers(spark, n_links, "link").select(*endpoints)
