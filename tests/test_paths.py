"""Tests for shortest paths and reachability against a pure-Python breadth-first search."""

import pytest
from pagehop.operators.frames import literal_table
from pagehop.operators.two_sided import bidirectional_search
from pagehop.sources.tables import read_table
from tests.brute_force import shortest_path_lengths, reverse_links, get_vertex_ids
from tests.comparing import rows
from tests.graphs import make_graph, make_cycle_links


def pages(spark, *ids):
    return literal_table(spark, zip(ids), "id BIGINT")


@pytest.mark.parametrize("forward", [True, False])
def test_bidirectional_search_stops_early_when_one_frontier_is_exhausted(
    spark, forward
):
    giant_component_links = [
        link for page in range(1, 1000) for link in make_cycle_links([page, page // 3])
    ]
    edges = make_graph(
        spark, giant_component_links + make_cycle_links([5000, 5001])
    ).pairs
    seed_rows = [(0, 5000, forward, 1), (0, 1, not forward, 1)]
    seeds = literal_table(
        spark, seed_rows, "block BIGINT, id BIGINT, forward BOOLEAN, lanes BIGINT"
    )
    result = bidirectional_search(edges, seeds)
    assert result.steps.isEmpty()
    assert result.visited.count() < 10


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def all_distances(request, spark):
    data_dir = request.getfixturevalue(request.param)
    links = rows(read_table(spark, data_dir, "page_links"))
    return data_dir, {
        page: shortest_path_lengths(links, [page]).values()
        for page in get_vertex_ids(links)
    }
