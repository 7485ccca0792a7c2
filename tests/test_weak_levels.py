"""Test that weakly connected components builds its next level from unconverged labels."""

from itertools import combinations

from pagehop.operators import skew, weak_components
from tests.comparing import collect_as_dict
from tests.graphs import make_path_links, make_graph


def test_edges_of_converged_pages_are_not_joined(spark, monkeypatch):
    left_row_counts = []
    original_join = skew.join_skewed

    def spy_join(left_df, *args, **kwargs):
        left_row_counts.append(left_df.count())
        return original_join(left_df, *args, **kwargs)

    for module in (skew, weak_components):
        monkeypatch.setattr(module, "join_skewed", spy_join)
    graph = make_graph(
        spark, [*combinations(range(30), 2), *make_path_links(range(100, 120))]
    )
    expected = dict.fromkeys(range(30), 0) | dict.fromkeys(range(100, 120), 100)
    assert collect_as_dict(graph.weak_components(), "id", "component") == expected
    assert max(left_row_counts) <= len(expected)
