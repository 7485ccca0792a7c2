"""Top-k co-citation: the pages that share the most linkers (in-neighbours) with a query page.

Joining each query page to all targets of its linkers would be quadratic for a list page, which
links to many of both. Lists are therefore never expanded: their targets are grouped into
equivalence classes with equal scores. Where overlapping lists produce many classes, these are
compared by matrix multiplication in fixed-size tiles, each emitting only its top candidates. The
result is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from pagehop.operators.numbering import number_rows, top_per_group
from pagehop.operators.skew import join_skewed
from pagehop.operators.structure import drop_self_loops
from pagehop.sources.scratch import materialize_and_clean_up, materialize
from pagehop.sources.shipping import ship_package

# A linker of at most this many query pages is joined directly, which bounds the fan-out per link.
MAX_DIRECT_PAGES = 8

# A page on more lists than this is a hub. It is joined directly, which bounds the size of a class.
MAX_LISTS_PER_PAGE = 2048

# Number of classes per tile dimension, and number of lists per matrix multiplication.
TILE_SIZE = 1024


@materialize_and_clean_up
def top_by_shared_linkers(pairs: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``(id, position, related_id, n_shared)`` for each of ``pages``.

    ``n_shared`` counts the other pages that link to both. Ties go to the smaller ``related_id``.
    """
    query_pages = materialize(pages.selectExpr("id", "true AS given").distinct())
    edges = materialize(
        join_skewed(drop_self_loops(pairs).toDF("src", "id"), query_pages, "id", "left")
    )
    links = materialize(join_skewed(edges, _get_linker_lists(edges), "src"))
    list_counts = links.groupBy("id").agg(count("list").alias("n_lists"))
    hubs = materialize(list_counts.filter(col("n_lists") > MAX_LISTS_PER_PAGE))
    links = join_skewed(links, hubs, "id", "left")
    is_direct = expr("list IS NULL OR n_lists IS NOT NULL")
    direct_links = materialize(links.filter(is_direct))
    list_links = materialize(links.filter(~is_direct))

    direct_pairs = _join_on_linker(
        direct_links, direct_links.unionByName(list_links)
    ).unionByName(_join_on_linker(list_links, direct_links))
    counts = direct_pairs.groupBy("id", "related_id").agg(count("*").alias("n_shared"))
    if not list_links.isEmpty():
        sorted_lists = sort_array(collect_list("list")).alias("lists")
        list_memberships = materialize(
            list_links.groupBy("id", "given").agg(sorted_lists)
        )
        candidates = _add_shared_list_counts(counts, list_memberships).unionByName(
            _candidates_from_shared_lists(list_memberships, k)
        )
        counts = candidates.groupBy("id", "related_id").agg(
            F.max("n_shared").alias("n_shared")
        )
    top_pairs = _top_k_by_shared_count(counts.filter("id != related_id"), "id", k)
    return top_pairs.select("id", "position", "related_id", "n_shared")


def _get_linker_lists(edges: DataFrame) -> DataFrame:
    """Return ``(src, list)`` for linkers of query pages, numbering lists by descending cost."""
    link_counts = edges.groupBy("src").agg(
        count("given").alias("n_given"), count("*").alias("n_all")
    )
    linkers = materialize(link_counts.filter("n_given > 0"))
    list_pages = linkers.filter(col("n_given") > MAX_DIRECT_PAGES)
    numbered_lists = number_rows(
        list_pages, [], [expr("double(n_given) * n_all").desc(), "src"]
    )
    return materialize(
        linkers.join(numbered_lists, "src", "left").selectExpr(
            "src", "position AS list"
        )
    )


def _join_on_linker(links: DataFrame, candidate_links: DataFrame) -> DataFrame:
    related = candidate_links.selectExpr("src", "id AS related_id")
    return join_skewed(related, links.filter("given").select("src", "id"), "src")


def _top_k_by_shared_count(counts: DataFrame, group_key: str, k: int) -> DataFrame:
    return top_per_group(counts, [group_key], [desc("n_shared"), "related_id"], k)


def _add_shared_list_counts(
    counts: DataFrame, list_memberships: DataFrame
) -> DataFrame:
    """Add the number of lists containing both pages to each directly joined pair's count."""
    joined = counts = materialize(counts)
    for join_key in ("id", "related_id"):
        page_lists = list_memberships.selectExpr(
            f"id AS {join_key}", f"lists AS {join_key}_lists"
        )
        joined = join_skewed(joined, page_lists, join_key, "left", keys_like=counts)
    shared_list_count_expr = (
        "coalesce(array_size(array_intersect(id_lists, related_id_lists)), 0)"
    )
    return joined.selectExpr(
        "id", "related_id", f"n_shared + {shared_list_count_expr} AS n_shared"
    )


def _candidates_from_shared_lists(list_memberships: DataFrame, k: int) -> DataFrame:
    """Return ``(id, related_id, n_shared)`` for top-k candidates based on shared lists alone.

    Within a list, a page's class is its list memberships up to and including that list, so the most
    expensive list has one class and the next has two. Comparing classes gives a pair's full count
    in its last shared list and an undercount in the others. Members of a class tie, so only its
    smallest ids qualify. Each top-k step keeps ``k + 1`` rows, as one may be the query page itself.
    """
    members = list_memberships.selectExpr(
        "*", "posexplode(lists) AS (index, list)"
    ).selectExpr("id", "given", "list", "slice(lists, 1, index + 1) AS class")
    query_members = members.filter("given")
    query_classes = materialize(query_members.select("list", "class").distinct())
    candidates = materialize(
        top_per_group(members.drop("given"), ["class"], ["id"], k + 1)
    )
    ship_package(list_memberships.sparkSession)
    query_tiles = _group_by_tile(query_classes, candidates, "row", "column")
    tiles = query_tiles.cogroup(
        _group_by_tile(candidates, query_classes, "column", "row")
    )
    schema = "class ARRAY<BIGINT>, related_id BIGINT, n_shared BIGINT"
    scored_candidates = tiles.applyInArrow(
        lambda left, right: _compare_classes(left, right, k + 1), schema
    )
    top_candidates = materialize(
        _top_k_by_shared_count(scored_candidates, "class", k + 1)
    )
    return join_skewed(query_members, top_candidates, "class").select(
        "id", "related_id", "n_shared"
    )


def _group_by_tile(
    df: DataFrame, other_df: DataFrame, axis: str, other_axis: str
) -> GroupedData:
    """Group by list and tile, hashing rows along ``axis`` and replicating along ``other_axis``."""
    for axis_df, axis_name in ((df, axis), (other_df, other_axis)):
        bucket_counts = axis_df.groupBy("list").agg(
            ceil(count("*") / TILE_SIZE).alias(axis_name)
        )
        df = join_skewed(df, materialize(bucket_counts), "list")
    bucketed = df.withColumn(axis, pmod(xxhash64("class"), axis))
    replicated = bucketed.withColumn(
        other_axis, explode(sequence(lit(0), col(other_axis) - 1))
    )
    return replicated.groupBy("list", "row", "column")


def _compare_classes(query_classes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` candidate pages that share the most lists with each query class."""
    candidates = candidates.sort_by("id")
    class_arrays = [
        table["class"].combine_chunks() for table in (query_classes, candidates)
    ]
    common_lists = np.intersect1d(*(classes.flatten() for classes in class_arrays))
    n_shared = np.zeros((query_classes.num_rows, candidates.num_rows), np.float32)
    for start in range(0, len(common_lists), TILE_SIZE):
        left, right = (
            _build_membership_matrix(classes, common_lists[start : start + TILE_SIZE])
            for classes in class_arrays
        )
        n_shared += left @ right.T
    top_indices = np.argsort(-n_shared, axis=1, kind="stable")[:, :k]
    return pa.table(
        {
            "class": query_classes["class"].take(
                np.arange(len(top_indices)).repeat(top_indices.shape[1])
            ),
            "related_id": candidates["id"].take(top_indices.ravel()),
            "n_shared": np.take_along_axis(n_shared, top_indices, axis=1)
            .ravel()
            .astype(np.int64),
        }
    )


def _build_membership_matrix(classes: pa.ListArray, list_ids: np.ndarray) -> np.ndarray:
    """Build a binary class-by-list membership matrix. ``list_ids`` must be sorted."""
    row_indices = pc.list_parent_indices(classes).to_numpy()
    flat_list_ids = classes.flatten().to_numpy()
    mask = np.isin(flat_list_ids, list_ids)
    matrix = np.zeros((len(classes), len(list_ids)), np.float32)
    matrix[row_indices[mask], np.searchsorted(list_ids, flat_list_ids[mask])] = 1
    return matrix
