"""DuckDB reference queries for the distance jobs."""

from pagehop.queries.distances import N_LANDMARKS, SUBGRAPH_LINKS
from pagehop.queries.inputs import COMMON_NAME, OTHER_RARE_NAME, RARE_NAME
from pagehop.queries.shared_sql import (
    MAIN_GRAPH,
    TOPIC_PAGES,
    names_cte,
    hops_cte,
    normalize_name,
    build_statement,
    tiers_ctes,
)

_HOPS_TO_NAME_MATCHES = hops_cte("SELECT id, id FROM tiers WHERE tier = 'adjacent'")
_NAMED_PAGES_CTE = "named AS (SELECT name, id FROM matches WHERE threshold = 1)"
_HOPS_TO_RARE_NAME = hops_cte(f"FROM named WHERE name = '{RARE_NAME}'")

DISTANCES_TO_NAME = build_statement(
    MAIN_GRAPH,
    names_cte(RARE_NAME),
    tiers_ctes(),
    _HOPS_TO_NAME_MATCHES,
    """
    SELECT id, target AS landmark, distance, min(distance) OVER (PARTITION BY id) AS nearest
    FROM hops""",
)

LANDMARK_DISTANCES = build_statement(
    MAIN_GRAPH,
    hops_cte(
        f"SELECT dst, dst FROM pairs GROUP BY dst ORDER BY count(*) DESC, 1 LIMIT {N_LANDMARKS}"
    ),
    "SELECT id, target AS landmark, distance FROM hops",
)

NEAREST_LANDMARKS = build_statement(
    MAIN_GRAPH,
    names_cte(COMMON_NAME),
    tiers_ctes(),
    _HOPS_TO_NAME_MATCHES,
    """closest AS (
      SELECT id, min({'distance': distance, 'target': target}) AS hop FROM hops GROUP BY id)""",
    """
    SELECT id, hop.distance AS distance, hop.target AS landmark,
           row_number() OVER (ORDER BY hop.distance NULLS LAST, id) AS position
    FROM vertices LEFT JOIN closest USING (id)""",
)

SEPARATION_PATH = build_statement(
    MAIN_GRAPH,
    names_cte(RARE_NAME, OTHER_RARE_NAME),
    tiers_ctes(),
    _NAMED_PAGES_CTE,
    _HOPS_TO_RARE_NAME,
    f"""chain(position, id, distance) AS (
      FROM (SELECT 0, id, distance FROM hops JOIN named USING (id)
            WHERE name = '{OTHER_RARE_NAME}' ORDER BY distance, id LIMIT 1)
      UNION ALL
      SELECT position + 1, min(dst), hops.distance
      FROM chain JOIN pairs ON src = chain.id
      JOIN hops ON hops.id = dst AND hops.distance = chain.distance - 1
      GROUP BY position, hops.distance)""",
    "SELECT position, id, title FROM chain JOIN vertices USING (id)",
)

SEPARATION_MATRIX = build_statement(
    MAIN_GRAPH,
    f"""names AS (
      SELECT DISTINCT unnest([{normalize_name("first_text")}, {normalize_name("second_text")}]) AS name
      FROM explore_requests WHERE lower(command) = 'separation')""",
    tiers_ctes(),
    _NAMED_PAGES_CTE,
    hops_cte("FROM named"),
    """
    SELECT yours.name AS your_name, theirs.name AS their_name,
           (SELECT min(distance) FROM hops JOIN named USING (id)
            WHERE target = yours.name AND named.name = theirs.name) AS steps
    FROM names yours JOIN names theirs ON yours.name != theirs.name""",
)

SEARCH_SEPARATIONS = build_statement(
    MAIN_GRAPH,
    f"searched AS (SELECT DISTINCT {normalize_name('name_text')} AS name FROM name_searches)",
    f"names AS (FROM searched UNION SELECT '{RARE_NAME}')",
    tiers_ctes(),
    _NAMED_PAGES_CTE,
    _HOPS_TO_RARE_NAME,
    """
    SELECT name AS their_name, count(id) AS n_theirs, min(distance) AS steps
    FROM searched LEFT JOIN named USING (name) LEFT JOIN hops USING (id)
    WHERE name IS NOT NULL GROUP BY name""",
)

TOPIC_SUBGRAPH = build_statement(
    MAIN_GRAPH,
    TOPIC_PAGES,
    f"""walks(id, distance) AS (
      SELECT id, 0 FROM topic_pages
      UNION
      SELECT dst, distance + 1 FROM walks JOIN pairs ON src = id
      WHERE distance < {SUBGRAPH_LINKS})""",
    "kept AS (SELECT id, min(distance) AS distance FROM walks GROUP BY id)",
    """
    SELECT id, title, distance, count(dst) AS n_links
    FROM kept JOIN vertices USING (id)
    LEFT JOIN (FROM links WHERE dst IN (SELECT id FROM kept)) ON src = id GROUP BY ALL""",
)
