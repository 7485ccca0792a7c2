"""Tests for co-citation (shared linkers), link suggestions, page embeddings and communities."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pagehop.operators import shared_linkers
from pagehop.operators.communities import find_communities
from pagehop.operators.frames import literal_table
from pagehop.operators.numbering import top_per_group
from pagehop.operators.shared_linkers import top_by_shared_linkers
from pagehop.operators.skew import join_skewed
from pagehop.sources.tables import read_table
from tests.brute_force import reverse_links, get_vertex_ids
from tests.comparing import rows
from tests.graphs import make_clustered_links, make_graph


def assert_shared_linkers_are_exact(spark, links, query_ids: list[int]) -> None:
    non_loop_edges = {(src, dst) for src, dst in links if src != dst}
    expected = []
    for page in query_ids:
        shared_counts = Counter(
            dst
            for src, dst in non_loop_edges
            if dst != page and (src, page) in non_loop_edges
        )
        top_matches = sorted(
            shared_counts.items(), key=lambda item: (-item[1], item[0])
        )[:5]
        expected += [
            (page, position, *item)
            for position, item in enumerate(top_matches, start=1)
        ]
    pages = literal_table(spark, zip(query_ids), "id BIGINT")
    assert (
        rows(top_by_shared_linkers(make_graph(spark, links).pairs, pages, 5))
        == expected
    )


def test_overlapping_adjacency_lists_do_not_cause_join_explosion(spark, monkeypatch):
    rng, row_counts = random.Random(0), []
    links = [
        (1000 + n, page) for n in range(1000) for page in rng.sample(range(900), 60)
    ]

    def join_spy(*args, **kwargs):
        joined = join_skewed(*args, **kwargs)
        row_counts.append(joined.count())
        return joined

    def top_per_group_spy(candidates, *args):
        row_counts.append(candidates.count())
        return top_per_group(candidates, *args)

    monkeypatch.setattr(shared_linkers, "join_skewed", join_spy)
    monkeypatch.setattr(shared_linkers, "top_per_group", top_per_group_spy)
    assert_shared_linkers_are_exact(spark, links, list(range(400)))
    assert max(row_counts) <= 3 * len(links)


@pytest.fixture(scope="module")
def clustered(spark):
    return make_graph(spark, make_clustered_links(seed=1, n_clusters=12, size=25))


def compute_recall(neighbors, vectors) -> float:
    ids, matrix = map(np.array, zip(*rows(vectors), strict=True))
    top5_cutoffs = dict(zip(ids, np.sort(matrix @ matrix.T)[:, -6], strict=True))
    hits = [
        score >= top5_cutoffs[page] - 1e-6
        for page, score in rows(neighbors, "id", "similarity")
    ]
    return sum(hits) / (5 * len(ids))
