"""DuckDB SQL equivalents of the graph exploration jobs."""

from pagehop.queries.explore import DEEP_SUGGESTIONS, SEPARATED_NAMES
from pagehop.queries.inputs import COMMON_NAME
from pagehop.queries.shared_sql import (
    RANK_DESC_ORDER,
    MAIN_GRAPH,
    STRONG,
    TOPIC_PAGES,
    names_cte,
    hops_cte,
    normalize_name,
    ranks,
    build_statement,
    tiers_ctes,
    normalize_topic,
    waves,
)

_SELF_RANK_SCORES = f"""{waves("SELECT DISTINCT id, id FROM shortlists", 1, name="own_waves")},
scores AS (
  SELECT source AS id, sum(delta) FILTER (own_waves.id = source) / sum(delta) AS score
  FROM own_waves GROUP BY source)"""

PROMINENT_NAMESAKES = build_statement(
    MAIN_GRAPH,
    ranks(),
    names_cte(COMMON_NAME),
    tiers_ctes(),
    "candidates AS (FROM matches JOIN ranks USING (id) WHERE threshold = 3)",
    f"""shortlists AS (
      (SELECT 'rank' AS order_by, id, title FROM candidates ORDER BY {RANK_DESC_ORDER} LIMIT 3)
      UNION ALL (SELECT 'id', id, title FROM candidates ORDER BY id DESC LIMIT 3))""",
    _SELF_RANK_SCORES,
    """
    SELECT order_by, id, title, score,
           row_number() OVER (
             PARTITION BY order_by
             ORDER BY round(score, 6) DESC,
                      if(order_by = 'id' AND (SELECT count(*) FROM candidates) > 3, -id, id)
           ) = 1 AS best
    FROM shortlists JOIN scores USING (id)""",
)

NAME_SEPARATIONS = build_statement(
    MAIN_GRAPH,
    f"asked(your_name, their_name) AS (VALUES {', '.join(map(repr, SEPARATED_NAMES))})",
    "names AS (SELECT DISTINCT unnest([your_name, their_name]) AS name FROM asked)",
    tiers_ctes(),
    "named AS (SELECT name, id FROM matches WHERE threshold = 1)",
    hops_cte("FROM named"),
    """
    SELECT your_name, their_name,
           (SELECT count(*) FROM named WHERE name = your_name) AS n_yours,
           (SELECT count(*) FROM named WHERE name = their_name) AS n_theirs,
           (SELECT min(distance) FROM hops JOIN named USING (id)
            WHERE target = your_name AND name = their_name) AS steps
    FROM asked""",
)

_MUTUAL_COPIES = (
    "copies AS (SELECT id, neighbor_id, unnest(range(n_mutual)) FROM mutual)"
)

RELATED_TOPICS = build_statement(
    MAIN_GRAPH,
    ranks(),
    TOPIC_PAGES,
    _MUTUAL_COPIES,
    """
    SELECT page.id, page.title,
           if(neighbor_id IS NULL, 0,
              row_number() OVER (PARTITION BY page.id ORDER BY round(rank, 6) DESC, neighbor_id))
           AS position, neighbor_id, neighbor.title AS neighbor_title, rank
    FROM topic_pages page LEFT JOIN copies USING (id)
    LEFT JOIN vertices neighbor ON neighbor.id = neighbor_id
    LEFT JOIN ranks ON ranks.id = neighbor_id""",
)

DEEP_RELATED_TOPICS = build_statement(
    MAIN_GRAPH,
    ranks(),
    STRONG,
    TOPIC_PAGES,
    """members AS (
      SELECT *, unnest(['rank', 'id']) AS order_by
      FROM strong JOIN ranks USING (id) JOIN vertices USING (id)
      WHERE component IN (SELECT component FROM strong JOIN topic_pages USING (id)))""",
    f"""
    SELECT order_by,
           row_number() OVER (
             PARTITION BY order_by ORDER BY if(order_by = 'rank', round(rank, 6), 0) DESC, id
           )::INT AS position, id, title, component, rank
    FROM members QUALIFY position <= {DEEP_SUGGESTIONS}""",
)

REQUEST_ANSWERS = build_statement(
    MAIN_GRAPH,
    ranks(),
    STRONG,
    _MUTUAL_COPIES,
    f"""asked AS (
      SELECT request_id, lower(command) AS command, {normalize_name("first_text")} AS your_name,
             {normalize_name("second_text")} AS their_name, {normalize_topic("first_text")} AS topic, n_results
      FROM explore_requests)""",
    "names AS (SELECT DISTINCT unnest([your_name, their_name]) AS name FROM asked)",
    tiers_ctes(),
    "named AS (SELECT name, id FROM matches WHERE threshold = 1)",
    "about AS (SELECT request_id, id FROM asked JOIN pages ON contains(title, topic))",
    """checked AS (
      SELECT *, CASE
        WHEN command = 'rank' AND your_name IS NOT NULL
          THEN if(your_name IN (SELECT name FROM named), 'ok', 'no_match')
        WHEN command = 'separation' AND your_name IS NOT NULL AND their_name IS NOT NULL
          THEN if(your_name IN (SELECT name FROM named) AND their_name IN (SELECT name FROM named),
                  'ok', 'no_match')
        WHEN topic IS NOT NULL AND (command = 'related' OR command = 'deep' AND n_results >= 1)
          THEN if(request_id IN (SELECT request_id FROM about), 'ok', 'no_match')
        ELSE 'invalid' END AS status
      FROM asked)""",
    "sound AS (FROM checked WHERE status = 'ok')",
    f"""shortlists AS (
      SELECT request_id, id FROM sound JOIN matches ON name = your_name JOIN ranks USING (id)
      WHERE command = 'rank' AND threshold = 3
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {RANK_DESC_ORDER}) <= 3)""",
    _SELF_RANK_SCORES,
    hops_cte(
        "FROM named WHERE name IN (SELECT your_name FROM sound WHERE command = 'separation')"
    ),
    "held AS (SELECT DISTINCT request_id, component FROM about JOIN strong USING (id))",
    f"""
    SELECT request_id, status, NULL::BIGINT AS id, NULL::BIGINT AS neighbor_id, NULL::INT AS steps
    FROM checked WHERE status != 'ok'
    UNION ALL
    SELECT request_id, 'ok', first(id ORDER BY round(score, 6) DESC, id), NULL, NULL
    FROM shortlists JOIN scores USING (id) GROUP BY request_id
    UNION ALL
    SELECT request_id, 'ok', NULL, NULL,
           (SELECT min(distance) FROM hops JOIN named USING (id)
            WHERE target = your_name AND name = their_name)
    FROM sound WHERE command = 'separation'
    UNION ALL
    SELECT request_id, 'ok', id, neighbor_id, NULL
    FROM sound JOIN about USING (request_id) LEFT JOIN copies USING (id) WHERE command = 'related'
    UNION ALL
    SELECT request_id, 'ok', id, NULL, NULL
    FROM sound JOIN held USING (request_id) JOIN strong USING (component) JOIN ranks USING (id)
    WHERE command = 'deep'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {RANK_DESC_ORDER}) <= n_results""",
)
