"""Test PageRank against reference values and rank estimates against exact solutions."""

from pathlib import Path

import pytest

from pagehop import Iterations, Tolerance
from pagehop.operators import pagerank
from pagehop.operators.frames import literal_table
from pagehop.operators.iteration import adjacency
from pagehop.operators.pagerank import FINE_TOLERANCE, personalized_pagerank
from pagehop.operators.rank_estimates import estimate_self_ranks
from pagehop.plans.stored_ranks import ResumableRanking, refresh_ranks, store_ranks
from pagehop.sources import parts
from pagehop.sources.scratch import shared_folder
from pagehop.sources.tables import read_table
from pagehop.sources.versions import VersionedFolder
from tests import brute_force
from tests.comparing import collect_as_dict, rows
from tests.graphs import (
    SMALL_IDS,
    SMALL_LINKS,
    make_path_links,
    make_graph,
    make_cycle_links,
)

# Reference ranks for the small graph from Spark GraphX. Each tuple holds the rank at tolerance
# 0.001, at tolerance 1e-7 and after ten iterations.
GLOBAL_RANKS = {
    1: (1.983302933, 1.984247983, 1.988921948),
    2: (1.432793860, 1.433102435, 1.469992754),
    3: (1.175349830, 1.175433114, 1.192718326),
    4: (1.178846949, 1.179869872, 1.190243563),
    5: (1.311277242, 1.311584501, 1.335387476),
    6: (0.680840966, 0.680310944, 0.679738460),
    7: (2.054102946, 2.057967829, 2.004780905),
    8: (0.309823569, 0.308695336, 0.300717136),
    9: (0.309823569, 0.308695336, 0.300717136),
    10: (0.309823569, 0.308695336, 0.300717136),
    11: (0.573173602, 0.571086371, 0.556326701),
    99: (0.680840966, 0.680310944, 0.679738460),
}

# Reference personalized ranks for source page 1, at tolerance 0.001 and after ten iterations.
PERSONALIZED_RANKS = {
    1: (0.400906341, 0.398520977),
    2: (0.227090458, 0.219104189),
    3: (0.161767367, 0.159816086),
    4: (0.090304839, 0.094489250),
    5: (0.076551698, 0.079027947),
    6: (0.021689648, 0.024520775),
    99: (0.021689648, 0.024520775),
}


def approx_expected_ranks(ranks_by_page, index):
    return pytest.approx(
        {page: ranks[index] for page, ranks in ranks_by_page.items()}, abs=1e-8
    )


@pytest.mark.parametrize(
    ("stop", "column"), [(Tolerance(0.001), 0), (Iterations(10), 2)]
)
def test_global_ranks_match_graphx(small_graph, stop, column):
    assert collect_as_dict(
        small_graph.ranks(stop), "id", "rank"
    ) == approx_expected_ranks(GLOBAL_RANKS, column)


def test_delta_equal_to_tolerance_is_not_propagated(small_graph):
    ranks = collect_as_dict(small_graph.ranks(Tolerance(0.15)), "id", "rank")
    assert ranks == pytest.approx(dict.fromkeys(SMALL_IDS, 1))


@pytest.mark.parametrize(
    ("stop", "column"), [(Tolerance(0.001), 0), (Iterations(10), 1)]
)
def test_personalized_ranks_are_computed_per_source(spark, small_graph, stop, column):
    sources_df = literal_table(spark, zip([1, 1, 7, 9]), "id BIGINT")
    ranks_df = personalized_pagerank(sources_df, small_graph.shares(), stop)
    assert collect_as_dict(
        ranks_df.filter("source = 1"), "id", "rank"
    ) == approx_expected_ranks(PERSONALIZED_RANKS, column)
    assert rows(ranks_df.filter("source != 1")) == [(7, 7, 1), (9, 9, 1)]


@pytest.mark.parametrize(
    ("rule", "value"), [(Tolerance, -0.001), (Tolerance, float("nan")), (Iterations, 0)]
)
def test_rejects_invalid_stopping_criteria(rule, value):
    with pytest.raises(ValueError, match="must"):
        rule(value)


def test_zero_tolerance_reaches_end_of_low_weight_path(spark):
    low_weight_edges = [(page, page + 1, 1e-6) for page in range(10)]
    shares_df = literal_table(
        spark, low_weight_edges, "src BIGINT, dst BIGINT, share DOUBLE"
    )
    ranks = collect_as_dict(
        personalized_pagerank(spark.range(1), shares_df, Tolerance(0)), "id", "rank"
    )
    assert ranks == pytest.approx(
        {page: 0.85e-6**page for page in range(11)}, rel=1e-5, abs=0
    )


@pytest.fixture
def cached_edges(monkeypatch):
    """Record the edge count of each adjacency cache built during a PageRank run."""
    edge_counts = []

    def spy_adjacency(edges_df, *args):
        edge_counts.append(edges_df.count())
        return adjacency(edges_df, *args)

    monkeypatch.setattr(pagerank, "adjacency", spy_adjacency)
    monkeypatch.setattr(parts, "ROWS_PER_PART", 500)
    return edge_counts


# Most pages converge immediately, but rank flows along a path into a cycle that converges slowly.
LONG_TAIL = (
    [(page, -page) for page in range(100, 2100)]
    + make_path_links(range(20))
    + make_cycle_links([19, 20, 21])
)


def test_late_iterations_use_only_edges_near_active_vertices(spark, cached_edges):
    ids = brute_force.get_vertex_ids(LONG_TAIL)
    expected = brute_force.push_pagerank(
        LONG_TAIL, dict.fromkeys(ids, 0.15), 0.001, len(ids)
    )
    assert collect_as_dict(
        make_graph(spark, LONG_TAIL).ranks(), "id", "rank"
    ) == pytest.approx(expected)
    initial_count, *later_counts = cached_edges
    assert initial_count == len(LONG_TAIL) and 0 < max(later_counts) <= 22


def test_pagerank_cleans_up_temporary_edge_tables(spark, cached_edges):
    shares_df = make_graph(spark, LONG_TAIL).shares()
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    tables_before = set(shared_dir.glob("table-*"))
    initial_state = pagerank.init_delta_state(spark.range(19, 20))
    assert (
        pagerank.push_deltas(shares_df, initial_state, FINE_TOLERANCE, limit=19).count()
        == 3
    )
    assert cached_edges and set(shared_dir.glob("table-*")) == tables_before


def test_personalized_pagerank_never_caches_all_edges(spark, cached_edges):
    ranks_df = personalized_pagerank(
        spark.range(1), make_graph(spark, LONG_TAIL).shares()
    )
    expected = brute_force.push_pagerank(LONG_TAIL, {0: 1.0}, 0.001, total=1)
    assert collect_as_dict(ranks_df, "id", "rank") == pytest.approx(expected, rel=1e-12)
    assert max(cached_edges) <= 22


def test_pagerank_resumes_from_last_complete_checkpoint(spark, small_graph, tmp_path):
    checkpoint_df = ResumableRanking(small_graph, str(tmp_path)).advance(stop_after=3)
    assert collect_as_dict(checkpoint_df, "id", "rank")[7] == pytest.approx(1 - 0.85**4)
    checkpoints = VersionedFolder(spark, str(tmp_path / "progress"))
    with pytest.raises(InterruptedError), checkpoints.publish() as incomplete_version:
        spark.range(1).write.parquet(incomplete_version.path)
        raise InterruptedError

    resumed = ResumableRanking(small_graph, str(tmp_path))
    assert rows(resumed.advance(stop_after=1)) == rows(checkpoint_df)
    assert collect_as_dict(resumed.finish(), "id", "rank") == approx_expected_ranks(
        GLOBAL_RANKS, 1
    )
    assert VersionedFolder(spark, str(tmp_path / "ranks")).latest()


def test_rejects_checkpoint_with_different_graph_or_tolerance(spark, tmp_path):
    folder, links = str(tmp_path), [(1, 2), (2, 3)]
    ResumableRanking(make_graph(spark, links), folder, FINE_TOLERANCE).advance(
        stop_after=1
    )
    same_graph = make_graph(spark, links[::-1])
    ResumableRanking(same_graph, folder, FINE_TOLERANCE).advance(stop_after=2)
    with pytest.raises(ValueError, match="another tolerance"):
        ResumableRanking(same_graph, folder, Tolerance(0.01)).finish()
    with pytest.raises(ValueError, match="another graph"):
        ResumableRanking(
            make_graph(spark, [*links, (1, 2)]), folder, FINE_TOLERANCE
        ).finish()


def read_title_ids(spark, data_dir):
    titles = rows(read_table(spark, data_dir, "page_titles"))
    return [page for page, _ in titles if page is not None]


def test_refresh_warm_starts_from_stored_ranks_and_replaces_them(small_graph, tmp_path):
    store_ranks(small_graph, str(tmp_path), Iterations(1))
    stored = collect_as_dict(
        refresh_ranks(small_graph, str(tmp_path), max_error=0.01), "id", "rank"
    )
    assert stored == pytest.approx(
        brute_force.exact_pagerank(SMALL_LINKS, SMALL_IDS), rel=0.01
    )
    # With an error bound this loose, any other initial state would give very different ranks.
    refreshed = collect_as_dict(
        refresh_ranks(small_graph, str(tmp_path), max_error=0.9), "id", "rank"
    )
    assert refreshed == pytest.approx(stored, rel=1e-9)
