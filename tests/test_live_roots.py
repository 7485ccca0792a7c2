"""Tests that edge contraction relabels only non-root vertices."""

from pagehop.operators.frames import literal_table
from pagehop.operators.weak_components import contract_edges
from tests.comparing import rows


def test_contract_edges_treats_unlabeled_vertices_as_roots(spark):
    edges = literal_table(spark, [(1, 2), (2, 3), (3, 4)], "src BIGINT, dst BIGINT")
    non_root_labels = literal_table(spark, [(2, 1)], "id BIGINT, label BIGINT")
    assert rows(contract_edges(edges, non_root_labels)) == [(1, 3), (3, 4)]
