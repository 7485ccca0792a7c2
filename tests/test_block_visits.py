"""Tests that self-rank estimates are unchanged when visits are summed on the block matrix."""

import pytest

from pagehop.operators import link_matrix, rank_estimates
from tests.comparing import collect_as_dict


def test_matrix_self_ranks_match_dataframe_implementation(small_graph, monkeypatch):
    def compute_scores():
        self_ranks = rank_estimates.estimate_self_ranks(
            small_graph.vertices, small_graph.shares(), 0.5
        )
        return collect_as_dict(self_ranks, "id", "score")

    expected = compute_scores()
    monkeypatch.setattr(link_matrix, "MIN_EDGES", 1)
    monkeypatch.delattr(rank_estimates, "_expected_visits")
    assert compute_scores() == pytest.approx(expected, rel=1e-12)
