"""Tests for weakly and strongly connected components against reference implementations."""

import pytest

from pagehop.operators.iteration import Adjacency
from pagehop.operators.strong_components import assign_core_zones
from pagehop.sources.tables import read_table
from tests import brute_force
from tests.comparing import collect_as_dict, rows
from tests.graphs import (
    SMALL_IDS,
    make_path_links,
    make_graph,
    make_cycle_links,
    make_skewed_links,
)


def labels(df) -> dict[int, int]:
    return collect_as_dict(df, "id", "component")


def make_chained_cycles(start_ids) -> list[tuple[int, int]]:
    return make_path_links(start_ids) + [
        link for start in start_ids for link in make_cycle_links([start, start + 1])
    ]


@pytest.mark.parametrize(
    ("limit", "merged"), [(1, {}), (2, {2: 1, 3: 1}), (3, {2: 1, 3: 1, 5: 4})]
)
def test_each_iteration_finds_more_strong_components(small_graph, limit, merged):
    expected = {page: merged.get(page, page) for page in SMALL_IDS}
    assert labels(small_graph.strong_components(limit)) == expected


def test_rejects_iteration_limit_below_one(small_graph):
    with pytest.raises(ValueError, match="at least 1"):
        small_graph.strong_components(0)


def test_strong_components_match_brute_force(spark):
    links = (
        make_skewed_links(seed=1)
        + make_chained_cycles(range(1000, 1020, 2))
        + make_cycle_links(range(2000, 2018))
    )
    assert labels(
        make_graph(spark, links).strong_components()
    ) == brute_force.label_strong_components(links)


@pytest.fixture
def iterations(monkeypatch):
    """Count message-passing iterations by recording one entry per `Adjacency.send` call."""
    calls, original_send = [], Adjacency.send

    def send_spy(*args, **kwargs):
        calls.append(1)
        return original_send(*args, **kwargs)

    monkeypatch.setattr(Adjacency, "send", send_spy)
    return calls


def test_strong_components_converge_quickly_on_long_paths_and_cycles(spark, iterations):
    one_way_ids, cycle_ids, two_way_ids = (
        range(start, start + 2001) for start in (0, 10_000, 20_000)
    )
    links = (
        make_path_links(one_way_ids)
        + make_cycle_links(cycle_ids)
        + make_path_links(two_way_ids)
        + make_path_links(reversed(two_way_ids))
    )
    expected = {page: page for page in one_way_ids} | dict.fromkeys(cycle_ids, 10_000)
    assert labels(
        make_graph(spark, links).strong_components()
    ) == expected | dict.fromkeys(two_way_ids, 20_000)
    assert len(iterations) <= 200


def test_zone_assignment_converges_quickly_on_long_paths(spark, iterations):
    graph = make_graph(spark, [*make_path_links(range(-2000, 2002)), (1, 0)])
    strong_labels = graph.vertices.selectExpr("id", "if(id = 1, 0, id) AS component")
    weak_labels = graph.vertices.selectExpr("id", "-2000L AS component")
    zone_counts = (
        assign_core_zones(strong_labels, weak_labels, graph.pairs)
        .groupBy("zone")
        .count()
    )
    assert rows(zone_counts) == [("core", 2), ("downstream", 2000), ("upstream", 2000)]
    assert len(iterations) <= 50


def test_weak_components_handle_very_long_path(spark):
    links = make_skewed_links(seed=3, n_links=20)
    path_ids = range(10_000, 12_000)
    expected = (
        brute_force.label_weak_components(links)
        | dict.fromkeys(path_ids, 10_000)
        | {5000: 5000}
    )
    graph = make_graph(spark, links + make_path_links(path_ids), [(5000, "isolated")])
    assert labels(graph.weak_components()) == expected


def test_zone_assignment_breaks_core_ties_by_smallest_id(spark):
    graph = make_graph(
        spark,
        [*make_cycle_links([5, 6]), (1, 5), (6, 2), (1, 3), *make_cycle_links([7, 8])],
    )
    zones = assign_core_zones(
        graph.strong_components(), graph.weak_components(), graph.pairs
    )
    non_core_zones = {
        1: "upstream",
        2: "downstream",
        3: "attached",
        7: "apart",
        8: "apart",
    }
    assert (
        collect_as_dict(zones, "id", "zone") == {5: "core", 6: "core"} | non_core_zones
    )
