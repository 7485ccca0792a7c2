"""Build pages, vertices and link pairs from raw titles and links, and report on data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, explode, lit, lower

from pagehop.operators.skew import aggregate_small_groups, join_ends, join_skewed
from pagehop.sources.parts import get_partition_columns, hash_partition
from pagehop.sources.scratch import materialize


def _title_rows(titles: DataFrame) -> DataFrame:
    rows = titles.select(col("page_id").alias("id"), lower("page_title").alias("title"))
    return rows.filter(col("id").isNotNull())


def build_pages(titles: DataFrame) -> DataFrame:
    """Return one ``(id, title)`` row per page id, with its minimum lowercased title or null."""
    return _title_rows(titles).groupBy("id").agg(F.min("title").alias("title"))


def aggregate_link_pairs(links: DataFrame) -> DataFrame:
    """Aggregate duplicate links into ``(src, dst, n_links)``."""
    return aggregate_small_groups(links, ["src", "dst"], F.count("*").alias("n_links"))


def distinct_endpoints(links: DataFrame) -> DataFrame:
    """Return each distinct ``id`` that appears as a link source or destination."""
    return links.select(explode(array("src", "dst")).alias("id")).distinct()


def drop_self_loops(pairs: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` pairs without self-loops, which do not affect reachability."""
    return pairs.filter(col("src") != col("dst")).select("src", "dst")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every ``(src, dst)`` edge and its reverse, distinguished by a ``forward`` flag."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )


def build_vertices(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Return one ``(id, title, listed, linked)`` row per page id or link endpoint.

    ``listed`` is true if the id has a title row, and ``linked`` if it is an endpoint of any link.
    """
    pages = build_pages(titles).withColumn("listed", lit(True))
    endpoints = distinct_endpoints(links).withColumn("linked", lit(True))
    return pages.join(endpoints, "id", "full").fillna(False, ["listed", "linked"])


def shares_of(pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, share)`` with the fraction of links from ``src`` that point to ``dst``.

    The output is partitioned by ``src``, and the same shuffle is reused to sum the link counts.
    """
    partitioned = hash_partition(
        pairs.select("src", "dst", "n_links"), ["src"], pairs.count()
    )
    part_cols = get_partition_columns(partitioned)
    n_out = F.sum("n_links").over(Window.partitionBy(*part_cols, "src"))
    return partitioned.select(
        "src", "dst", (col("n_links") / n_out).alias("share"), *part_cols
    )


def induced_subgraph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints among the distinct ids in ``vertices``."""
    return join_ends(edges, vertices.select("id"), "left_semi").select(*edges.columns)


def compute_graph_stats(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row of graph sizes and counts of data issues that affect search and ranking."""
    from_titles = titles.selectExpr(
        "page_id AS id", "1 AS title_rows", "page_title IS NOT NULL AS titled"
    )
    from_links = aggregate_link_pairs(links).selectExpr(
        "stack(2, src, n_links, if(src = dst, n_links, NULL), dst, NULL, NULL)"
        " AS (id, n_out, n_loops)",
        "true AS linked",
    )
    stats_by_id = (
        from_titles.unionByName(from_links, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("title_rows").alias("title_rows"),
            (count_if("titled") > 0).alias("titled"),
            (F.count("linked") > 0).alias("linked"),
            F.sum("n_out").alias("n_out"),
            F.count("n_out").alias("n_targets"),
            F.sum("n_loops").alias("n_loops"),
        )
    )
    return stats_by_id.selectExpr(
        "sum(title_rows) AS n_pages",
        "sum(n_out) AS n_links",
        "sum(title_rows) FILTER (WHERE id IS NULL) AS n_null_ids",
        "count(id) AS n_vertices",
        "count(id) FILTER (WHERE NOT titled) AS n_untitled",
        "count(id) FILTER (WHERE NOT linked) AS n_isolated",
        "count_if(linked AND n_targets = 0) AS n_dead_ends",
        "sum(n_loops) AS n_self_loops",
        "sum(n_out - n_targets) AS n_repeated_links",
    ).fillna(0)


def find_hidden_titles(titles: DataFrame) -> DataFrame:
    """Return ``(id, hidden_title, kept_title, n_rows)`` for titles dropped by deduplicating ids."""
    titled = _title_rows(titles).filter(col("title").isNotNull())
    variants = materialize(
        titled.groupBy("id", "title").agg(F.count("*").alias("n_rows"))
    )
    conflicts = (
        variants.groupBy("id")
        .agg(F.min("title").alias("kept_title"), F.count("*").alias("n_titles"))
        .filter(col("n_titles") > 1)
    )
    return (
        join_skewed(variants, materialize(conflicts), "id")
        .filter(col("title") != col("kept_title"))
        .select("id", col("title").alias("hidden_title"), "kept_title", "n_rows")
    )


def find_untitled_targets(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(id, listed, n_links, n_linkers)`` for every link target that has no title."""
    incoming = pairs.groupBy(col("dst").alias("id")).agg(
        F.sum("n_links").alias("n_links"), F.count("*").alias("n_linkers")
    )
    return (
        vertices.filter(col("title").isNull())
        .select("id", "listed")
        .join(incoming, "id")
    )


def diff_link_counts(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_old, n_new)`` for the pairs whose link count changed."""
    combined = old_links.selectExpr("src", "dst", "true AS old").unionByName(
        new_links.selectExpr("src", "dst", "false AS old")
    )
    counts = combined.groupBy("src", "dst").agg(
        count_if("old").alias("n_old"), count_if(~col("old")).alias("n_new")
    )
    return counts.filter(col("n_old") != col("n_new"))


def most_linked_pages(pairs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` page ids by distinct linking pages, breaking ties by smallest id."""
    in_degrees = pairs.groupBy(col("dst").alias("id")).count()
    return in_degrees.orderBy(desc("count"), "id").limit(count).select("id")
