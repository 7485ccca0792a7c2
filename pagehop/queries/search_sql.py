"""DuckDB SQL equivalents of the search jobs."""

from pagehop.queries.inputs import COMMON_NAME, DUMP_SEPARATOR, NEW_DUMP
from pagehop.queries.search import MATCHED_NAMES, PAGES_PER_TOPIC
from pagehop.queries.shared_sql import (
    RANK_DESC_ORDER,
    MAIN_GRAPH,
    SEARCHES,
    TITLE_FIELDS,
    names_cte,
    ranks,
    build_statement,
    tiers_ctes,
    normalize_topic,
)

TIERED_PAGES = build_statement(
    MAIN_GRAPH,
    names_cte(COMMON_NAME),
    tiers_ctes(),
    "SELECT id, title, tier FROM tiers",
)

NAME_MATCHES = build_statement(
    MAIN_GRAPH, names_cte(*MATCHED_NAMES), tiers_ctes(), "FROM matches"
)

TIER_PREVIEWS = build_statement(
    TITLE_FIELDS,
    f"""pages AS (
      SELECT page_id AS id, min(page_title) AS title FROM title_fields
      WHERE dump_name = '{NEW_DUMP}' AND page_id IS NOT NULL GROUP BY page_id)""",
    names_cte(COMMON_NAME),
    tiers_ctes(DUMP_SEPARATOR),
    "shown(tier, level, n) AS (VALUES ('adjacent', 1, 20), ('ordered', 2, 20), ('partial', 3, 10))",
    """
    SELECT shown.tier, row_number() OVER (PARTITION BY shown.tier ORDER BY id)::INT AS position,
           id, title
    FROM tiers JOIN shown ON tiers.level <= shown.level QUALIFY position <= n""",
)

_TOPIC_MATCHES = f"""
topics AS (
  SELECT DISTINCT {normalize_topic("first_text")} AS topic
  FROM explore_requests WHERE lower(command) IN ('related', 'deep')),
topic_matches AS (SELECT topic, id, title FROM topics JOIN pages ON contains(title, topic))"""

TOPIC_MATCHES = build_statement(MAIN_GRAPH, _TOPIC_MATCHES, "FROM topic_matches")

BEST_TOPIC_PAGES = build_statement(
    MAIN_GRAPH,
    ranks(),
    _TOPIC_MATCHES,
    f"""
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY {RANK_DESC_ORDER})::INT AS position,
           id, title, rank
    FROM topic_matches JOIN ranks USING (id) QUALIFY position <= {PAGES_PER_TOPIC}""",
)

SEARCH_TIER_COUNTS = build_statement(
    MAIN_GRAPH,
    SEARCHES,
    tiers_ctes(),
    """counts AS (
      SELECT name, count(*) FILTER (level = 1) AS n_adjacent,
             count(*) FILTER (level <= 2) AS n_ordered, count(id) AS n_partial
      FROM names LEFT JOIN tiers USING (name) GROUP BY name)""",
    """
    SELECT search_id, split_part(name, ' ', 1) AS first_name, split_part(name, ' ', 2) AS last_name,
           n_adjacent, n_ordered, n_partial
    FROM searches LEFT JOIN counts USING (name)""",
)

SEARCH_SHORTLISTS = build_statement(
    MAIN_GRAPH,
    ranks(),
    SEARCHES,
    tiers_ctes(),
    f"""
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY {RANK_DESC_ORDER})::INT AS position,
           id, title, tier, rank
    FROM matches JOIN ranks USING (id) WHERE threshold = 3 QUALIFY position <= 3""",
)
