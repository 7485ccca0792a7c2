"""Tests for neighbor lists and mutual links."""

import pytest

from pagehop.operators import neighbors
from pagehop.operators.neighbors import list_neighbors, neighbor_entries, neighbor_lists
from tests.comparing import rows


def list_numbered_neighbors(graph, direction):
    entries = neighbor_entries(graph.pairs, direction)
    return list_neighbors(graph.vertices, entries, graph.titles, ["neighbor_id"])


def test_large_neighbor_list_stays_in_one_row(spark):
    entries = spark.range(1, 150_001).selectExpr(
        "id AS position", "id AS neighbor_id", "7 AS id"
    )
    assert rows(neighbor_lists(entries).selectExpr("id", "size(neighbors)")) == [
        (7, 150_000)
    ]


def test_splits_neighbor_list_into_chunks(small_graph):
    chunks = neighbors.chunk_neighbor_lists(
        list_numbered_neighbors(small_graph, "in"), 2
    ).filter("id = 1")
    assert rows(chunks, "part", "neighbors.id") == [(0, [2, 2]), (1, [2, 3]), (2, [8])]


def test_rejects_unknown_direction(small_graph):
    with pytest.raises(ValueError, match="direction"):
        neighbor_entries(small_graph.pairs, "up")


def test_mutual_links_use_min_count_of_both_directions_and_include_self_loops(
    small_graph,
):
    forward_links = [(1, 2, 2), (1, 3, 1), (4, 5, 1)]
    expected = [
        *forward_links,
        *((dst, src, n) for src, dst, n in forward_links),
        (7, 7, 1),
    ]
    assert rows(small_graph.mutual_links()) == sorted(expected)
