"""DuckDB SQL equivalents of the final tables produced by the update and streaming jobs."""

from pagehop.queries.shared_sql import (
    RANK_DESC_ORDER,
    EDITED_PAIRS,
    LINK_FIELDS,
    MAIN_GRAPH,
    SEARCHES,
    WEAK,
    ranks,
    build_statement,
    tiers_ctes,
)
from pagehop.queries.updates import NAMES_PER_DAY

MERGED_LINKS = build_statement(MAIN_GRAPH, EDITED_PAIRS, "FROM edited")

CURRENT_TITLES = build_statement(
    MAIN_GRAPH,
    """deciding AS (
      FROM title_changes WHERE page_id IS NOT NULL
      QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY changed_at DESC, change_id DESC) = 1)""",
    """
    SELECT page_id AS id, lower(page_title) AS title, change_id FROM deciding WHERE NOT deleted
    UNION ALL
    SELECT id, title, NULL FROM pages ANTI JOIN deciding ON page_id = id""",
)

INGESTED_LINK_COUNTS = build_statement(
    LINK_FIELDS,
    """
    SELECT dump_name, id, count(*) FILTER (leaves) AS n_out, count(*) FILTER (NOT leaves) AS n_in
    FROM (SELECT dump_name, unnest([src, dst]) AS id, unnest([true, false]) AS leaves
          FROM link_fields WHERE reason IS NULL)
    GROUP BY dump_name, id""",
)

MUTUAL_LINK_SHIFTS = build_statement(
    MAIN_GRAPH,
    EDITED_PAIRS,
    "at_start AS (SELECT id AS low_id, neighbor_id AS high_id FROM mutual WHERE id < neighbor_id)",
    """at_end AS (
      SELECT src AS low_id, dst AS high_id FROM edited WHERE src < dst
      INTERSECT SELECT dst, src FROM edited)""",
    """
    SELECT *, 'gained' AS outcome FROM (FROM at_end EXCEPT FROM at_start)
    UNION ALL
    SELECT *, 'lost' FROM (FROM at_start EXCEPT FROM at_end)""",
)

SIZED_WEAK_COMPONENTS = build_statement(
    MAIN_GRAPH,
    WEAK,
    "SELECT *, count(*) OVER (PARTITION BY component) AS n_members FROM weak",
)

SEARCH_ANSWERS = build_statement(
    MAIN_GRAPH,
    ranks(),
    SEARCHES,
    tiers_ctes(),
    f"""best AS (
      SELECT name, id, title FROM matches JOIN ranks USING (id) WHERE threshold = 1
      QUALIFY row_number() OVER (PARTITION BY name ORDER BY {RANK_DESC_ORDER}) = 1)""",
    """
    SELECT search_id, searched_at,
           CASE WHEN name IS NULL THEN 'invalid' WHEN id IS NULL THEN 'no_match' ELSE 'ok' END
           AS status, id, title
    FROM searches LEFT JOIN best USING (name)""",
)

DAILY_TOP_NAMES = build_statement(
    SEARCHES,
    """counts AS (
      SELECT make_timestamp(epoch_us(searched_at))::DATE AS search_date, name,
             count(*) AS n_searches
      FROM searches WHERE name IS NOT NULL GROUP BY ALL)""",
    f"""
    SELECT search_date,
           row_number() OVER (PARTITION BY search_date ORDER BY n_searches DESC, name)::INT
           AS position, name, n_searches
    FROM counts QUALIFY position <= {NAMES_PER_DAY}""",
)
