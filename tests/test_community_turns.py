"""Tests that query planning stays cheap across community detection iterations."""

from pagehop.operators import communities
from pagehop.operators.skew import join_skewed
from tests.graphs import make_graph, make_cycle_links


def test_plan_size_estimates_stay_bounded_across_iterations(spark, monkeypatch):
    estimate_bit_lengths = []

    def join_spy(left, right, *args):
        if "volume" in right.columns:
            statistics = right._jdf.queryExecution().optimizedPlan().stats()
            estimate_bit_lengths.append(int(statistics.sizeInBytes()).bit_length())
        return join_skewed(left, right, *args)

    monkeypatch.setattr(communities, "join_skewed", join_spy)
    graph = make_graph(spark, make_cycle_links(list(range(6))))
    communities.find_communities(graph.vertices, graph.pairs)
    assert len(estimate_bit_lengths) > 3 and max(estimate_bit_lengths) < 20
