"""Tests that large-graph components are correct and DataFrame loops skip the giant component."""

from collections import Counter
from itertools import permutations

import pytest

from pagehop.operators import iteration, link_matrix, skew
from pagehop.operators.frames import literal_table
from pagehop.operators.strong_components import assign_core_zones, summarize_components
from tests import brute_force
from tests.comparing import collect_as_dict, rows
from tests.graphs import (
    make_path_links,
    make_graph,
    make_cycle_links,
    make_skewed_links,
)

GIANT_COMPONENT_LINKS = list(permutations(range(1000, 1050), 2))
PERIPHERAL_LINKS = [
    (900, 1000),
    (1001, 901),
    (900, 902),
    *make_cycle_links([901, 903]),
    (904, 904),
    (900, 1000),
]
LINKS = [
    *GIANT_COMPONENT_LINKS,
    *PERIPHERAL_LINKS,
    *make_cycle_links([-(2**63), 2**63 - 1]),
]

# A path out of the giant component and back that exceeds the search depth and includes a smaller ID.
LONG_PATH_LINKS = [
    *make_path_links([1002, *range(1100, 1140), 600, *range(1140, 1180), 1003]),
    (600, 5),
    (6, 600),
]


@pytest.fixture
def looped_edges(monkeypatch):
    """Force the large-graph code path and record the input edge count of each DataFrame loop."""
    edge_counts, original_whole = [0], iteration.whole

    def whole_spy(edges):
        edge_counts.append(edges.count())
        return original_whole(edges)

    monkeypatch.setattr(link_matrix, "MIN_EDGES", 1)
    monkeypatch.setattr(iteration, "whole", whole_spy)
    return edge_counts


@pytest.mark.parametrize(
    "links", [LINKS, LINKS + LONG_PATH_LINKS], ids=["shallow", "deep"]
)
def test_strong_components_iterate_only_over_peripheral_edges(
    spark, looped_edges, links
):
    actual = collect_as_dict(
        make_graph(spark, links).strong_components(), "id", "component"
    )
    assert actual == brute_force.label_strong_components(links)
    assert max(looped_edges) < len(GIANT_COMPONENT_LINKS)


def test_component_summary_counts_links_without_skew_join(
    spark, looped_edges, monkeypatch
):
    links = [*make_skewed_links(seed=4), *PERIPHERAL_LINKS]
    graph = make_graph(spark, links)
    labels = brute_force.label_strong_components(links) | {9999: 9999}
    components = literal_table(spark, labels.items(), "id BIGINT, component BIGINT")
    label_pairs = [(labels[src], labels[dst]) for src, dst in links]
    internal_counts = Counter(src for src, dst in label_pairs if src == dst)
    out_counts, in_counts = (
        Counter(pair[n] for pair in label_pairs if pair[0] != pair[1]) for n in (0, 1)
    )
    monkeypatch.delattr(skew, "join_skewed")
    summary = summarize_components(
        components, graph.pairs, components.selectExpr("id", "1D rank")
    )
    assert rows(summary, "component", "n_inner", "n_entering", "n_leaving") == [
        (label, internal_counts[label], in_counts[label], out_counts[label])
        for label in sorted(set(labels.values()))
    ]


@pytest.mark.parametrize(
    "links", [GIANT_COMPONENT_LINKS, LINKS + LONG_PATH_LINKS], ids=["connected", "deep"]
)
def test_weak_components_iterate_only_over_peripheral_edges(spark, looped_edges, links):
    actual = collect_as_dict(
        make_graph(spark, links).weak_components(), "id", "component"
    )
    assert actual == brute_force.label_weak_components(links)
    assert max(looped_edges) < len(GIANT_COMPONENT_LINKS)


@pytest.mark.parametrize(
    "links",
    [LINKS, LINKS + LONG_PATH_LINKS, [(0, 0), (1, 2)]],
    ids=["shallow", "deep", "unlinked core"],
)
def test_zone_assignment_iterates_only_over_peripheral_edges(
    spark, looped_edges, links
):
    strong_labels = brute_force.label_strong_components(links)
    weak_labels = brute_force.label_weak_components(links)
    component_sizes = Counter(strong_labels.values())
    core_id = min(component_sizes, key=lambda label: (-component_sizes[label], label))
    expected = {
        page: "attached" if weak_labels[page] == weak_labels[core_id] else "apart"
        for page in weak_labels
    }
    for zone, edges in (
        ("downstream", links),
        ("upstream", brute_force.reverse_links(links)),
    ):
        expected |= dict.fromkeys(
            brute_force.shortest_path_lengths(edges, [core_id]), zone
        )
    expected |= {
        page: "core" for page in strong_labels if strong_labels[page] == core_id
    }
    schema = "id BIGINT, component BIGINT"
    component_dfs = (
        literal_table(spark, labels.items(), schema)
        for labels in (strong_labels, weak_labels)
    )
    assert (
        collect_as_dict(
            assign_core_zones(*component_dfs, make_graph(spark, links).pairs),
            "id",
            "zone",
        )
        == expected
    )
    assert max(looped_edges) < len(GIANT_COMPONENT_LINKS)
