"""Tests that edges of a resolved strongly connected component are not shuffled again."""

from pagehop.operators import strong_components
from pagehop.operators.skew import join_ends
from tests.comparing import rows
from tests.graphs import make_graph


def test_joins_only_edges_from_outside_resolved_component(spark, monkeypatch):
    joined_edges = []

    def join_spy(edges, *args):
        joined_edges.extend(rows(edges))
        return join_ends(edges, *args)

    monkeypatch.setattr(strong_components, "join_ends", join_spy)
    graph = make_graph(spark, [(1, 2), (2, 1), (0, 1), (2, 3)])
    assert rows(graph.strong_components()) == [(0, 0), (1, 1), (2, 1), (3, 3)]
    assert joined_edges == [(0, 1)]
