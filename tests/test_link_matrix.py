"""Tests that block-matrix algorithms match the reference and DataFrame implementations."""

import pickle

import pytest

from pagehop.operators import link_matrix, pagerank
from pagehop.operators.pagerank import DEFAULT_TOLERANCE, push_deltas, init_delta_state
from tests import brute_force
from tests.comparing import collect_as_dict
from tests.graphs import make_graph, make_skewed_links

LINKS = [
    *make_skewed_links(seed=5),
    (700, 700),
    (700, 701),
    (700, 701),
    (-(2**63), 2**63 - 1),
]
IDS = brute_force.get_vertex_ids(LINKS, [9999])


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, LINKS, [(9999, "isolated")])


def force_matrix_pagerank(monkeypatch):
    monkeypatch.setattr(link_matrix, "MIN_EDGES", 1)
    monkeypatch.delattr(pagerank, "adjacency")


def collect_ranks(df) -> dict[int, float]:
    return collect_as_dict(df, "id", "rank")


def test_resumed_pagerank_matches_brute_force(graph, monkeypatch):
    force_matrix_pagerank(monkeypatch)
    initial_state = init_delta_state(graph.vertices.select("id"))
    partial_state = push_deltas(
        graph.shares(), initial_state, DEFAULT_TOLERANCE, limit=3
    )
    ranks = pagerank.scale_to_mean(
        push_deltas(graph.shares(), partial_state, DEFAULT_TOLERANCE)
    )
    expected = brute_force.push_pagerank(
        LINKS, dict.fromkeys(IDS, 0.15), 0.001, len(IDS)
    )
    assert collect_ranks(ranks) == pytest.approx(expected, rel=1e-12)


def test_matrix_is_not_used_when_out_degree_exceeds_block_capacity(spark, monkeypatch):
    monkeypatch.setattr(link_matrix, "MIN_EDGES", 1)
    monkeypatch.setattr(link_matrix, "MAX_EDGES_PER_BLOCK", 30_000)
    edges = spark.range(300_000).selectExpr(
        "id AS src", "if(id % 3 = 0, -1, id) AS dst"
    )
    assert link_matrix.should_use_matrix(edges)
    assert not link_matrix.should_use_matrix(edges.toDF("dst", "src"))


def test_matrix_convergence_history_matches_dataframe_implementation(
    graph, monkeypatch
):
    stop_criterion = pagerank.Tolerance(0.05)
    expected = sorted(
        pagerank.convergence_history(graph.shares(), stop_criterion).collect()
    )
    force_matrix_pagerank(monkeypatch)
    actual = sorted(
        pagerank.convergence_history(graph.shares(), stop_criterion).collect()
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


def test_matrix_fixed_iteration_pagerank_matches_dataframe_implementation(
    graph, monkeypatch
):
    inputs = graph.vertices, graph.shares(), pagerank.Iterations(10)
    expected = collect_ranks(pagerank.pagerank(*inputs))
    force_matrix_pagerank(monkeypatch)
    assert collect_ranks(pagerank.pagerank(*inputs)) == pytest.approx(
        expected, rel=1e-12
    )


def test_large_graph_pagerank_skips_edge_weight_table(spark, monkeypatch):
    force_matrix_pagerank(monkeypatch)
    monkeypatch.delattr("pagehop.graph.shares_of")
    ranks = make_graph(spark, LINKS, [(9999, "isolated")]).ranks(
        pagerank.Tolerance(0.02)
    )
    expected = brute_force.push_pagerank(
        LINKS, dict.fromkeys(IDS, 0.15), 0.02, len(IDS)
    )
    assert collect_ranks(ranks) == pytest.approx(expected, rel=1e-12)


def test_tiled_matrix_keeps_one_block_per_core_above_block_capacity(graph, monkeypatch):
    monkeypatch.setattr(link_matrix, "MAX_EDGES_PER_BLOCK", 15)
    with link_matrix.link_matrix(graph.shares()) as matrix:
        assert matrix.n_blocks == graph.spark.sparkContext.defaultParallelism
    with link_matrix.link_matrix(graph.shares(), tile_by_tile=False) as matrix:
        assert matrix.n_blocks >= graph.shares().count() / 15


def test_serialized_blocks_use_under_five_bytes_per_edge(spark):
    edges = spark.range(200_000).selectExpr(
        "id DIV 500 AS src", "id % 500 AS dst", "2e-3 AS share"
    )
    with link_matrix.link_matrix(edges) as matrix:
        assert matrix.blocks.map(pickle.dumps).map(len).sum() < 5 * 200_000
