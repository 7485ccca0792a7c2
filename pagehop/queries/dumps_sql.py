"""DuckDB reference queries for the dump jobs."""

from pagehop.queries.inputs import DUMP_SEPARATOR, NEW_DUMP, OLD_DUMP, RARE_NAME
from pagehop.queries.shared_sql import (
    RANK_DESC_ORDER,
    LINK_FIELDS,
    STRONG,
    TITLE_FIELDS,
    WEAK,
    dump_graph_ctes,
    names_cte,
    hops_cte,
    ranks,
    build_statement,
    tiers_ctes,
)

LOAD_COUNTS = build_statement(
    TITLE_FIELDS,
    LINK_FIELDS,
    """mentions AS (
      SELECT dump_name, page_id AS id, page_title, 'page' AS kind FROM title_fields
      UNION ALL SELECT dump_name, src, NULL, if(reason IS NULL, 'link', 'bad') FROM link_fields
      UNION ALL SELECT dump_name, dst, NULL, NULL FROM link_fields
      UNION ALL SELECT dump_name, NULL, NULL, NULL FROM title_lines
      UNION ALL SELECT dump_name, NULL, NULL, NULL FROM link_lines)""",
    """
    SELECT dump_name, if(dump_name IN (FROM refused), 'failed', 'loaded') AS status,
           n_pages, n_bad_lines, if(n_bad_lines = 0, n_links, NULL) AS n_links,
           if(n_bad_lines = 0, n_ids, NULL) AS n_vertices,
           if(n_bad_lines = 0, n_ids - n_titled, NULL) AS n_untitled
    FROM (SELECT dump_name, count(*) FILTER (kind = 'page') AS n_pages,
                 count(*) FILTER (kind = 'bad') AS n_bad_lines,
                 count(*) FILTER (kind = 'link') AS n_links, count(DISTINCT id) AS n_ids,
                 count(DISTINCT id) FILTER (page_title IS NOT NULL) AS n_titled
          FROM mentions GROUP BY dump_name)""",
)

RELOADED_OVERVIEW = build_statement(
    dump_graph_ctes(NEW_DUMP),
    ranks(),
    STRONG,
    """
    SELECT id, title, rank, component, count(neighbor_id) AS n_mutual
    FROM vertices JOIN ranks USING (id) JOIN strong USING (id) LEFT JOIN mutual USING (id)
    GROUP BY ALL""",
)

_RANK_POSITIONS = f"SELECT id, rank, row_number() OVER (ORDER BY {RANK_DESC_ORDER}) AS place FROM ranks"

RANK_SHIFTS = f"""
    SELECT id, older.rank AS old_rank, newer.rank AS new_rank,
           older.place AS old_position, newer.place AS new_position
    FROM ({build_statement(dump_graph_ctes(OLD_DUMP), ranks(), _RANK_POSITIONS)}) older
    FULL JOIN ({build_statement(dump_graph_ctes(NEW_DUMP), ranks(), _RANK_POSITIONS)}) newer USING (id)"""

REPORT_SUMMARY = build_statement(
    dump_graph_ctes(NEW_DUMP),
    ranks(0.0000001),
    WEAK,
    names_cte(RARE_NAME),
    tiers_ctes(DUMP_SEPARATOR),
    hops_cte("SELECT id, id FROM tiers WHERE tier = 'adjacent'"),
    """around AS (
      SELECT page AS id, count(*) AS n, first(ranks.id ORDER BY round(rank, 6), ranks.id) AS lowest
      FROM (SELECT src AS page, dst AS other FROM links UNION ALL SELECT dst, src FROM links)
      JOIN ranks ON ranks.id = other GROUP BY page)""",
    "reach AS (SELECT id, count(*) AS n, min(distance) AS nearest FROM hops GROUP BY id)",
    """
    SELECT id, rank, coalesce(around.n, 0) AS n_neighbors, lowest AS first_neighbor, tier,
           component, coalesce(reach.n, 0) AS n_landmarks, nearest
    FROM ranks JOIN weak USING (id) LEFT JOIN around USING (id) LEFT JOIN tiers USING (id)
    LEFT JOIN reach USING (id)""",
)
