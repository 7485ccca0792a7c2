"""Brute-force Python reference implementations of the graph algorithms, for small inputs."""

from collections import Counter, defaultdict

import numpy as np


def get_vertex_ids(links, extra_ids=()) -> list[int]:
    return sorted({*extra_ids, *(endpoint for link in links for endpoint in link)})


def reverse_links(links) -> list[tuple[int, int]]:
    return [(dst, src) for src, dst in links]


def shortest_path_lengths(links, sources) -> dict[int, int]:
    """Return the BFS distance from the nearest source to each reachable page."""
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src].add(dst)
    distances, frontier, depth = {}, set(sources), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src in frontier for dst in adjacency[src]
        } - distances.keys(), depth + 1
    return distances


def betweenness(links, extra_ids=()) -> dict[int, float]:
    """Compute betweenness centrality, normalized by the number of reachable pairs.

    If ``d(s, v) + d(v, t) == d(s, t)``, page ``v`` lies on ``paths(s, v) * paths(v, t)`` of the
    shortest paths from ``s`` to ``t``.
    """
    ids = get_vertex_ids(links, extra_ids)
    adjacency = np.zeros((len(ids), len(ids)))
    for src, dst in links:
        adjacency[ids.index(src), ids.index(dst)] = 1
    paths = frontier = np.eye(len(ids))
    distance = np.full(adjacency.shape, np.nan)
    length = 0
    while frontier.any():
        frontier = (frontier @ adjacency) * (paths == 0)
        length = length + 1
        paths, distance[frontier > 0] = paths + frontier, length
    scores = []
    for page in range(len(ids)):
        on_path = distance[:, [page]] + distance[[page]] == distance
        scores.append(
            (np.outer(paths[:, page], paths[page])[on_path] / paths[on_path]).sum()
        )
    return dict(zip(ids, np.array(scores) / max(1, (distance > 0).sum()), strict=True))


def label_strong_components(links) -> dict[int, int]:
    reachable = {
        page: shortest_path_lengths(links, [page]) for page in get_vertex_ids(links)
    }
    return {
        page: min(other for other in reachable[page] if page in reachable[other])
        for page in reachable
    }


def label_weak_components(links) -> dict[int, int]:
    return label_strong_components([*links, *reverse_links(links)])


def label_strong_components_bounded(links, n_passes: int) -> dict[int, int]:
    labels = {page: page for page in get_vertex_ids(links)}
    for _ in range(n_passes):
        while sources_and_sinks := {src for src, _ in links} ^ {
            dst for _, dst in links
        }:
            links = [link for link in links if not sources_and_sinks & set(link)]
        colour = {
            page: min(shortest_path_lengths(reverse_links(links), [page]))
            for page in get_vertex_ids(links)
        }
        same_colour_links = [
            (src, dst) for src, dst in links if colour[src] == colour[dst]
        ]
        resolved = shortest_path_lengths(
            reverse_links(same_colour_links), set(colour.values())
        )
        labels |= {page: colour[page] for page in resolved}
        links = [link for link in links if not resolved.keys() & set(link)]
    return labels


def expected_visits(links, extra_ids=()) -> tuple[list[int], np.ndarray]:
    """Return vertex ids and expected random-walk visits from each (row) to each (column)."""
    ids = get_vertex_ids(links, extra_ids)
    index = {page: position for position, page in enumerate(ids)}
    out_degree = Counter(src for src, _ in links)
    transitions = np.zeros((len(ids), len(ids)))
    for src, dst in links:
        transitions[index[src], index[dst]] += 0.85 / out_degree[src]
    return ids, np.linalg.inv(np.eye(len(ids)) - transitions)


def exact_pagerank(links, extra_ids=()) -> dict[int, float]:
    ids, visits = expected_visits(links, extra_ids)
    totals = visits.sum(axis=0)
    return dict(zip(ids, totals / totals.mean(), strict=True))


def compute_rank_deltas(
    links, initial: dict[int, float], tolerance: float
) -> list[dict[int, float]]:
    """Return the per-page rank deltas for each iteration, starting with ``initial``."""
    out_degree = Counter(src for src, _ in links)
    deltas = [initial]
    while deltas[-1]:
        contributions = defaultdict(float)
        for src, dst in links:
            if deltas[-1].get(src, 0) > tolerance:
                contributions[dst] += 0.85 * deltas[-1][src] / out_degree[src]
        deltas.append(contributions)
    return deltas[:-1]


def push_pagerank(
    links, initial: dict[int, float], tolerance: float, total: float
) -> dict:
    ranks = sum(map(Counter, compute_rank_deltas(links, initial, tolerance)), Counter())
    scale = total / ranks.total()
    return {page: rank * scale for page, rank in ranks.items()}


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
        prev_row = row
    return prev_row[-1]


def tier(title: str, name: str, separator: str = " ") -> str | None:
    first, last = name.split(" ")
    words = title.split(separator)
    first_positions = [position for position, word in enumerate(words) if word == first]
    last_positions = [position for position, word in enumerate(words) if word == last]
    if any(position + 1 in last_positions for position in first_positions):
        return "adjacent"
    if first_positions and last_positions and first_positions[0] < last_positions[-1]:
        return "ordered"
    return "partial" if first_positions or last_positions else None


def modularity(links, labels: dict[int, int]) -> float:
    edges = {
        (src, dst) for src, dst in links if src != dst and {src, dst} <= labels.keys()
    }
    n_internal = sum(labels[src] == labels[dst] for src, dst in edges)
    volumes = Counter(labels[endpoint] for edge in edges for endpoint in edge)
    return n_internal / len(edges) - sum(
        (n / (2 * len(edges))) ** 2 for n in volumes.values()
    )
