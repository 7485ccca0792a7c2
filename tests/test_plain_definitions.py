"""Tests for built-in jobs on a synthetic graph, against hand-computed or pure-Python results."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from pagehop.operators.frames import literal_table
from pagehop.queries import (
    files,
    updates,
)
from pagehop.sources.tables import SCHEMAS, table_path
from tests.brute_force import push_pagerank
from tests.comparing import sort_null_safe, rows
from tests.graphs import SMALL_IDS, SMALL_LINKS, SMALL_TITLES

RANKS = push_pagerank(
    SMALL_LINKS, dict.fromkeys(SMALL_IDS, 0.15), 0.001, total=len(SMALL_IDS)
)
OLD_LINKS = [(1, 2), (2, 1), (2, 50)]

# Each case pairs a request with its expected (status, id, neighbor_id, steps) rows.
INVALID = [("invalid", None, None, None)]
NO_MATCH = [("no_match", None, None, None)]
REQUEST_CASES = [
    (("RANK", " Ada\tBYRON ", "ignored", -1), [("ok", 7, None, None)]),
    (("separation", "lord byron", "young ada", None), [("ok", None, None, 4)]),
    (("separation", "young ada", "lord byron", None), [("ok", None, None, None)]),
    (("separation", "ada byron", "young ada", None), [("ok", None, None, 0)]),
    (("related", " BYRON PRIZE\n", None, None), [("ok", 2, 1, None)] * 2),
    (("related", "canad", None, None), [("ok", 6, None, None)]),
    (("deep", "king", None, 2), [("ok", 1, None, None), ("ok", 2, None, None)]),
    (("deep", "lord", None, 9), [("ok", 4, None, None), ("ok", 5, None, None)]),
    (("deep", " ", None, 1), [("ok", 7, None, None)]),
    ((None, "ada byron", None, None), INVALID),
    (("rank ", "ada byron", None, None), INVALID),
    (("rank", "ada king byron", None, None), INVALID),
    (("rank", "ada\xa0byron", None, None), INVALID),
    (("separation", "no body", None, None), INVALID),
    (("related", None, None, None), INVALID),
    (("deep", "nothing", None, 0), INVALID),
    (("deep", "ada", None, None), INVALID),
    (("rank", "a.a b.ron", None, None), NO_MATCH),
    (("separation", "ada byron", "no body", None), NO_MATCH),
    (("related", "a.a", None, None), NO_MATCH),
]


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 3, day, hour, tzinfo=UTC)


def make_dump_line_rows(**dumps_by_month) -> list[tuple]:
    lines = (
        (f"2024-{month_key[1:]}", f"{a}\t{b}")
        for month_key, records in dumps_by_month.items()
        for a, b in records
    )
    return [(line_number, *line) for line_number, line in enumerate(lines)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    underscored_titles = [
        (page, title.replace(" ", "_")) for page, title in SMALL_TITLES.items()
    ]
    tables = {
        "page_titles": [
            *SMALL_TITLES.items(),
            (5, "Poet"),
            (5, "POET"),
            (None, "x"),
            (99, None),
        ],
        "page_links": SMALL_LINKS,
        "title_lines": make_dump_line_rows(
            m01=[(1, "a")], m02=[*underscored_titles, (12, "no body")]
        ),
        "link_lines": make_dump_line_rows(
            m01=OLD_LINKS, m02=SMALL_LINKS, m03=[(1, "x"), (3, 3)]
        ),
        "explore_requests": [
            (n, *request) for n, (request, _) in enumerate(REQUEST_CASES)
        ],
        "name_searches": [
            *[(1, at(1, 23), "Ada Byron")] * 2,
            (2, at(2, 0), "ada  byron"),
            (3, at(1), "young ada"),
            (4, at(1), "young ada"),
            (5, at(1), "ada"),
            (6, at(2), "alen turin"),
        ],
        "link_changes": [
            (1, at(3), 11, 10, 2),
            (3, at(2), 5, 4, 0),
            (2, at(2), 5, 4, 7),
            (4, at(1), 11, 10, 0),
            (5, at(4), 1, 2, -1),
            (6, at(4), 1, 2, 5),
        ],
        "title_changes": [
            (2, at(2), 6, "Kanata", False),
            (3, at(1), 6, None, True),
            (4, at(1), 7, None, True),
            (5, at(1), 20, "New", False),
            (6, at(1), None, "Lost", False),
        ],
    }
    path = str(tmp_path_factory.mktemp("plain"))
    for name, records in tables.items():
        literal_table(spark, records, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(path, name)
        )
    return path


def test_link_changes_update_links_and_mutual_links(spark, folder):
    merged = {
        pair: (n, None) for pair, n in Counter(SMALL_LINKS).items() if pair != (5, 4)
    }
    merged |= {(11, 10): (2, 1), (1, 2): (5, 6)}
    expected = sorted((*pair, *values) for pair, values in merged.items())
    assert rows(updates.merge_link_changes(spark, folder)) == expected
    assert rows(updates.stream_mutual_links(spark, folder)) == [
        (4, 5, "lost"),
        (10, 11, "gained"),
    ]


def test_streaming_title_upserts_link_ingest_and_weak_components(spark, folder):
    expected_titles = [
        (n, title.lower(), None) for n, title in SMALL_TITLES.items() if n not in (6, 7)
    ]
    expected_titles += [(6, "kanata", 2), (20, "new", 5), (99, None, None)]
    assert rows(updates.stream_title_upserts(spark, folder)) == sort_null_safe(
        expected_titles
    )

    ingested = updates.stream_link_ingest(spark, folder).filter(
        "dump_name != '2024-02'"
    )
    assert rows(ingested, "id", "n_out", "n_in") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 1),
        (50, 0, 1),
    ]

    components = [[1, 2, 3, 4, 5, 6, 8, 99], [7], [9], [10, 11]]
    expected_labels = sorted(
        (page, component[0], len(component))
        for component in components
        for page in component
    )
    assert rows(updates.stream_weak_components(spark, folder)) == expected_labels


def test_streaming_name_searches_and_daily_top_names(spark, folder):
    actual = rows(
        updates.stream_name_searches(spark, folder), "search_id", "status", "id"
    )
    expected_matches = [(1, "ok", 7), (2, "ok", 7), (3, "ok", 8), (4, "ok", 8)]
    assert actual == [*expected_matches, (5, "invalid", None), (6, "no_match", None)]
    assert rows(updates.stream_daily_top_names(spark, folder)) == [
        (date(2024, 3, 1), 1, "young ada", 2),
        (date(2024, 3, 1), 2, "ada byron", 1),
        (date(2024, 3, 2), 1, "ada byron", 1),
        (date(2024, 3, 2), 2, "alen turin", 1),
    ]
