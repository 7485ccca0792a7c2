"""Neighbor lists, mutual links and degrees.

Lists are stored as rows rather than arrays, and duplicate links stay aggregated as counts until the
last step, so even the list of the most linked page is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from pagehop.operators.numbering import Order, expand_runs, number_rows, split_runs
from pagehop.operators.skew import aggregate_small_groups, join_skewed

DIRECTIONS = ("out", "in", "either")


def _link_counts(pairs: DataFrame) -> DataFrame:
    """Return ``(id, neighbor_id, n_out, n_in)`` for both endpoints of each linked pair of pages."""
    endpoint_exprs = "least(src, dst) AS low", "greatest(src, dst) AS high"
    pair_counts = aggregate_small_groups(
        pairs.selectExpr(
            *endpoint_exprs, "src <= dst AS up", "src >= dst AS down", "n_links"
        ),
        ["low", "high"],
        expr("sum(if(up, n_links, 0)) AS n_up"),
        expr("sum(if(down, n_links, 0)) AS n_down"),
    )
    endpoint_counts = pair_counts.selectExpr(
        "stack(2, low, high, n_up, n_down, false, high, low, n_down, n_up, low = high)"
        " AS (id, neighbor_id, n_out, n_in, same_again)"
    )
    return endpoint_counts.filter("NOT same_again").drop("same_again")


def mutual_links(pairs: DataFrame) -> DataFrame:
    """Return ``(id, neighbor_id, n_mutual)`` in both directions for pages that link to each other.

    ``n_mutual`` is the smaller of the two link counts. A self-loop makes a page its own neighbor.
    """
    # Encode direction in the sign (negative toward the smaller id) so each link is shuffled once.
    endpoint_exprs = ("least(src, dst) AS low", "greatest(src, dst) AS high")
    signed_counts = pairs.selectExpr(
        *endpoint_exprs, "if(src <= dst, n_links, -n_links) AS n"
    )
    forward_sum = "sum(greatest(n, 0))"
    reverse_sum = "sum(greatest(-n, 0))"
    n_mutual = expr(
        f"if(low = high, {forward_sum}, least({forward_sum}, {reverse_sum})) AS n_mutual"
    )
    mutual_pairs = aggregate_small_groups(
        signed_counts, ["low", "high"], n_mutual
    ).filter("n_mutual > 0")
    both_directions = mutual_pairs.withColumn(
        "id", explode(array_distinct(array("low", "high")))
    )
    return both_directions.selectExpr(
        "id", "if(id = low, high, low) AS neighbor_id", "n_mutual"
    )


def to_undirected_links(links: DataFrame) -> DataFrame:
    """Return ``(low_id, high_id, upward)`` for each link, excluding self-loops."""
    return links.filter("src != dst").selectExpr(
        "least(src, dst) AS low_id",
        "greatest(src, dst) AS high_id",
        "src < dst AS upward",
    )


def find_mutual_pairs(links: DataFrame) -> DataFrame:
    """Return one ``(low_id, high_id)`` row per pair of distinct pages that link to each other."""
    links_by_pair = to_undirected_links(links).groupBy("low_id", "high_id")
    return (
        links_by_pair.agg(expr("min(upward) != max(upward) AS tied"))
        .filter("tied")
        .drop("tied")
    )


def compute_degrees(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute link and neighbor counts for every link endpoint and every ``id`` in ``pages``.

    ``n_out`` and ``n_in`` count links; ``n_targets``, ``n_linkers`` and ``n_mutual`` count pages.
    """
    zero_counts = pages.selectExpr("id", "0L AS n_out", "0L AS n_in")
    counts = _link_counts(pairs).drop("neighbor_id").unionByName(zero_counts)
    return counts.groupBy("id").agg(
        expr("sum(n_out) AS n_out"),
        expr("sum(n_in) AS n_in"),
        expr("count_if(n_out > 0) AS n_targets"),
        expr("count_if(n_in > 0) AS n_linkers"),
        expr("count_if(n_out > 0 AND n_in > 0) AS n_mutual"),
    )


def neighbor_entries(pairs: DataFrame, direction: str) -> DataFrame:
    """Return ``(id, neighbor_id, copies)`` for ``direction``, where ``copies`` is the link count."""
    if direction not in DIRECTIONS:
        raise ValueError(
            f"the direction must be one of {DIRECTIONS}, got {direction!r}"
        )
    outgoing = pairs.selectExpr("src AS id", "dst AS neighbor_id", "n_links AS copies")
    incoming = pairs.selectExpr("dst AS id", "src AS neighbor_id", "n_links AS copies")
    return {"out": outgoing, "in": incoming, "either": outgoing.unionByName(incoming)}[
        direction
    ]


def list_neighbors(
    pages: DataFrame,
    entries: DataFrame,
    attributes: DataFrame,
    order_by: Order | None = None,
) -> DataFrame:
    """Return one row per copy of each entry, with the neighbor's ``attributes`` as ``neighbor_*``.

    ``attributes`` must have one row per ``id``. With ``order_by``, each page's rows get a 1-based
    ``position``. An ``id`` in ``pages`` without entries gets one row with nulls and position 0.
    """
    neighbor_attrs = attributes.toDF(
        *(f"neighbor_{name}" for name in attributes.columns)
    )
    runs = join_skewed(
        split_runs(entries, "copies"), neighbor_attrs, "neighbor_id", "left"
    )
    unmatched_pages = pages.select("id").join(
        entries.select("id").distinct(), "id", "left_anti"
    )
    if order_by is not None:
        runs = number_rows(
            runs, ["id"], [*order_by, "run"], copies="copies", keys_like=entries
        )
        unmatched_pages = unmatched_pages.withColumn("position", lit(0))
    return unmatched_pages.unionByName(
        expand_runs(runs, "copies"), allowMissingColumns=True
    )


def neighbor_lists(df: DataFrame) -> DataFrame:
    """Aggregate numbered rows from :func:`list_neighbors` into one ``(id, neighbors)`` row per page.

    ``neighbors`` is an array of neighbor ids and attributes, empty for a page without neighbors.
    Use :func:`chunk_neighbor_lists` if a high-degree page's list may be too large for one row.
    """
    return _collect_neighbors(df, "id")


def chunk_neighbor_lists(df: DataFrame, max_length: int) -> DataFrame:
    """Like :func:`neighbor_lists`, but return ``(id, part, neighbors)`` chunks numbered from 0."""
    if max_length < 1:
        raise ValueError(f"a part must hold at least one neighbour, got {max_length}")
    return _collect_neighbors(
        df, "id", expr(f"greatest(position - 1, 0) div {max_length} AS part")
    )


def _collect_neighbors(df: DataFrame, *keys: Column | str) -> DataFrame:
    fields = [name for name in df.columns if name.startswith("neighbor_")]
    neighbor = struct(
        *(col(name).alias(name.removeprefix("neighbor_")) for name in fields)
    )
    entry = when(col("position") > 0, struct("position", neighbor.alias("neighbor")))
    sorted_neighbors = sort_array(collect_list(entry))["neighbor"]
    return df.groupBy(*keys).agg(sorted_neighbors.alias("neighbors"))
