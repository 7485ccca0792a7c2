"""Test graphs and graph generators."""

import random
from itertools import pairwise

from pagehop import LinkGraph
from pagehop.operators.frames import literal_table
from pagehop.sources.tables import LINKS_SCHEMA, TITLES_SCHEMA

# Twelve vertices with duplicate links, a self-loop (7), an isolated page (9), an untitled endpoint
# (99), dangling pages and two chained strongly connected components. All pages are synthetic.
SMALL_TITLES = {
    1: "Ada Byron",
    2: "Ada Byron Prize",
    3: "Ada King Byron",
    4: "Byron Ada",
    5: "Lord Byron",
    6: "Canada",
    7: "Ada Byron (ship)",
    8: "Young Ada Byron",
    9: "Ada_Byron",
    10: "Alan Turing",
    11: "Alan Mathison Turing",
}
SMALL_ADJACENCY = {
    1: [2, 2, 3],
    2: [1, 1, 1, 3],
    3: [1, 4],
    4: [5],
    5: [4, 6, 99],
    7: [7],
    8: [1],
    10: [11],
}
SMALL_LINKS = [
    (src, dst) for src, targets in SMALL_ADJACENCY.items() for dst in targets
]
SMALL_IDS = [*SMALL_TITLES, 99]


def make_graph(spark, links, titles=()) -> LinkGraph:
    """Build a graph from ``(src, dst)`` and ``(id, title)`` tuples."""
    return LinkGraph.from_rows(
        literal_table(spark, titles, TITLES_SCHEMA),
        literal_table(spark, links, LINKS_SCHEMA),
    )


def make_path_links(ids) -> list[tuple[int, int]]:
    """Return links from each id to the next."""
    return list(pairwise(ids))


def make_cycle_links(ids) -> list[tuple[int, int]]:
    """Return links that form a directed cycle through the ids."""
    ids = list(ids)
    return make_path_links([*ids, ids[0]])


def make_skewed_links(
    seed: int, n_pages: int = 60, n_links: int = 90
) -> list[tuple[int, int]]:
    """Generate sparse random links with one high in-degree and one high out-degree page."""
    rng = random.Random(seed)
    ids = rng.sample(range(-500, 500), n_pages)
    links = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_links)]
    links += [(src, ids[0]) for src in rng.choices(ids, k=n_pages // 2)]
    return links + [(ids[1], dst) for dst in rng.choices(ids, k=n_pages // 2)]


def make_clustered_links(
    seed: int, n_clusters: int, size: int
) -> list[tuple[int, int]]:
    """Generate a ring of dense clusters of consecutive ids; every page also links to page 0."""
    rng = random.Random(seed)
    links = make_cycle_links(range(0, n_clusters * size, size))
    for start in range(0, n_clusters * size, size):
        members = range(start, start + size)
        links += make_cycle_links(members)
        links += [(src, dst) for src in members for dst in [0, *rng.sample(members, 5)]]
    return links
