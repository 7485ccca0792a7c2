"""Per-page triangle counts, which distinguish densely linked topics from list pages and hubs.

Each undirected edge is oriented towards its higher-degree endpoint (Suri and Vassilvitskii,
"Counting triangles and the curse of the last reducer", 2011). With ``m`` edges, this bounds the
out-degree by ``sqrt(2m)``, so a hub's full neighbour list is never collected or expanded to pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    count,
    explode,
    expr,
)

from pagehop.operators.neighbors import to_undirected_links
from pagehop.operators.skew import join_ends
from pagehop.sources.scratch import materialize_and_clean_up, materialize


@materialize_and_clean_up
def count_triangles(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return exact ``(id, n_neighbors, n_triangles, clustering)`` values for every vertex.

    Direction, duplicate links and self-loops are ignored. ``clustering`` is the local clustering
    coefficient: the fraction of a page's neighbour pairs that are themselves adjacent, or 0 for a
    page with fewer than two neighbours.
    """
    edges = materialize(
        to_undirected_links(pairs)
        .selectExpr("low_id AS src", "high_id AS dst")
        .distinct()
    )
    endpoints = edges.select(explode(array("src", "dst")).alias("id"))
    degrees = materialize(endpoints.groupBy("id").agg(count("*").alias("n_neighbors")))
    in_degree_order = "src_n_neighbors <= dst_n_neighbors"
    oriented = materialize(
        join_ends(edges, degrees).selectExpr(
            f"if({in_degree_order}, src, dst) AS src",
            f"if({in_degree_order}, dst, src) AS dst",
        )
    )
    adjacency = materialize(
        oriented.groupBy("src").agg(collect_list("dst")).toDF("id", "higher")
    )

    # Each triangle is found once, on the edge between its first two vertices in degree order.
    third_vertex = explode(array_intersect("src_higher", "dst_higher")).alias("third")
    triangles = join_ends(oriented, adjacency).select("src", "dst", third_vertex)
    triangle_vertices = triangles.select(
        explode(array("src", "dst", "third")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(count("*").alias("n_triangles"))
    vertex_stats = (
        vertices.select("id").join(degrees, "id", "left").join(counts, "id", "left")
    )
    coefficient = (
        "if(n_neighbors < 2, 0D, 2D * n_triangles / (n_neighbors * (n_neighbors - 1D)))"
    )
    return vertex_stats.fillna(0).withColumn("clustering", expr(coefficient))
