"""DuckDB SQL equivalents of the graph structure and neighbor jobs."""

from pagehop.queries.shared_sql import MAIN_GRAPH, ranks, build_statement

VERTICES = build_statement(
    MAIN_GRAPH,
    """
    SELECT id, title, id IN (SELECT id FROM pages) AS listed, id IN (FROM endpoints) AS linked
    FROM vertices""",
)

GRAPH_COUNTS = build_statement(
    MAIN_GRAPH,
    """
    SELECT (SELECT count(*) FROM titles) AS n_pages,
           (SELECT count(*) FROM links) AS n_links,
           (SELECT count(*) FROM titles WHERE page_id IS NULL) AS n_null_ids,
           (SELECT count(*) FROM vertices) AS n_vertices,
           (SELECT count(*) FROM vertices WHERE title IS NULL) AS n_untitled,
           (SELECT count(*) FROM vertices ANTI JOIN endpoints USING (id)) AS n_isolated,
           (SELECT count(*) FROM endpoints ANTI JOIN links ON src = id) AS n_dead_ends,
           (SELECT count(*) FROM links WHERE src = dst) AS n_self_loops,
           (SELECT count(*) FROM links) - (SELECT count(*) FROM pairs) AS n_repeated_links""",
)

HIDDEN_TITLES = build_statement(
    MAIN_GRAPH,
    """
    SELECT id, lower(page_title) AS hidden_title, title AS kept_title, count(*) AS n_rows
    FROM titles JOIN pages ON id = page_id WHERE lower(page_title) != title GROUP BY ALL""",
)

UNTITLED_TARGETS = build_statement(
    MAIN_GRAPH,
    ranks(),
    """
    SELECT id, id IN (SELECT id FROM pages) AS listed, n_links, n_linkers, rank
    FROM (SELECT dst AS id, count(*) AS n_links, count(DISTINCT src) AS n_linkers
          FROM links GROUP BY dst)
    JOIN vertices USING (id) JOIN ranks USING (id) WHERE title IS NULL""",
)

DEGREES = build_statement(
    MAIN_GRAPH,
    "sent AS (SELECT src AS id, count(*) AS n, count(DISTINCT dst) AS m FROM links GROUP BY src)",
    "got AS (SELECT dst AS id, count(*) AS n, count(DISTINCT src) AS m FROM links GROUP BY dst)",
    "tied AS (SELECT id, count(*) AS n FROM mutual GROUP BY id)",
    """
    SELECT id, coalesce(sent.n, 0) AS n_out, coalesce(got.n, 0) AS n_in,
           coalesce(sent.m, 0) AS n_targets, coalesce(got.m, 0) AS n_linkers,
           coalesce(tied.n, 0) AS n_mutual
    FROM vertices LEFT JOIN sent USING (id) LEFT JOIN got USING (id) LEFT JOIN tied USING (id)""",
)

_OUTGOING = "SELECT src AS id, dst AS neighbor_id FROM links"
_INCOMING = "SELECT dst AS id, src AS neighbor_id FROM links"
_EITHER = f"entries AS ({_OUTGOING} UNION ALL {_INCOMING})"
_TITLED_ENTRIES = """
    SELECT page.id, neighbor_id, neighbor.title AS neighbor_title
    FROM vertices page LEFT JOIN entries USING (id)
    LEFT JOIN vertices neighbor ON neighbor.id = neighbor_id"""

OUT_NEIGHBORS = build_statement(
    MAIN_GRAPH,
    f"entries AS ({_OUTGOING})",
    f"""
    SELECT id, if(neighbor_id IS NULL, 0, row_number() OVER (PARTITION BY id ORDER BY neighbor_id))
               AS position, neighbor_id, neighbor_title
    FROM ({_TITLED_ENTRIES})""",
)

IN_NEIGHBORS = build_statement(MAIN_GRAPH, f"entries AS ({_INCOMING})", _TITLED_ENTRIES)

EITHER_NEIGHBORS = build_statement(MAIN_GRAPH, _EITHER, _TITLED_ENTRIES)

MUTUAL_NEIGHBORS = build_statement(
    MAIN_GRAPH,
    """
    SELECT mutual.id, neighbor_id, title AS neighbor_title, n_mutual
    FROM mutual JOIN vertices ON vertices.id = neighbor_id""",
)

RANKED_NEIGHBORS = build_statement(
    MAIN_GRAPH,
    ranks(0.0000001),
    _EITHER,
    """
    SELECT page.id,
           if(neighbor_id IS NULL, 0,
              row_number() OVER (PARTITION BY page.id ORDER BY round(rank, 6), neighbor_id))
           AS position, neighbor_id, rank AS neighbor_rank
    FROM vertices page LEFT JOIN entries USING (id) LEFT JOIN ranks ON ranks.id = neighbor_id""",
)
