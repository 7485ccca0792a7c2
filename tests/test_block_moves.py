"""Tests that block-matrix community detection matches the DataFrame implementation."""

import numpy as np

from pagehop.operators import communities, link_matrix
from pagehop.operators.block_moves import xxhash64
from tests.comparing import rows
from tests.graphs import make_clustered_links, make_graph


def test_xxhash64_matches_spark(spark):
    ids, expected = zip(
        *rows(spark.range(-5, 5).selectExpr("id", "xxhash64(7, id)")), strict=True
    )
    assert xxhash64(7, np.array(ids)).tolist() == list(expected)


def test_matrix_communities_match_dataframe_implementation(spark, monkeypatch):
    graph = make_graph(spark, make_clustered_links(seed=1, n_clusters=4, size=8))
    expected = rows(communities.find_communities(graph.vertices, graph.pairs))
    monkeypatch.setattr(link_matrix, "MIN_EDGES", 1)
    monkeypatch.delattr(communities, "adjacency")
    assert rows(communities.find_communities(graph.vertices, graph.pairs)) == expected
