"""DuckDB reference queries for the component jobs."""

from pagehop.queries.shared_sql import (
    RANK_DESC_ORDER,
    MAIN_GRAPH,
    STRONG,
    TOPIC_PAGES,
    WEAK,
    components_ctes,
    ranks,
    build_statement,
)

WEAK_COMPONENTS = build_statement(MAIN_GRAPH, WEAK, "FROM weak")

STRONG_COMPONENTS = build_statement(MAIN_GRAPH, STRONG, "FROM strong")

TOPIC_COMPONENT_MEMBERS = build_statement(
    MAIN_GRAPH,
    STRONG,
    TOPIC_PAGES,
    """
    SELECT id, title, component, id IN (SELECT id FROM topic_pages) AS on_topic
    FROM strong JOIN vertices USING (id)
    WHERE component IN (SELECT component FROM strong JOIN topic_pages USING (id))""",
)

COMPONENT_SUMMARY = build_statement(
    MAIN_GRAPH,
    ranks(),
    STRONG,
    """crossings AS (
      SELECT tail.component AS tail, head.component AS head
      FROM links JOIN strong tail ON tail.id = src JOIN strong head ON head.id = dst)""",
    f"""
    SELECT component, n_vertices,
           (SELECT count(*) FROM crossings WHERE tail = component AND tail = head) AS n_inner,
           (SELECT count(*) FROM crossings WHERE head = component AND tail != head) AS n_entering,
           (SELECT count(*) FROM crossings WHERE tail = component AND tail != head) AS n_leaving,
           top_id, total_rank
    FROM (SELECT component, count(*) AS n_vertices, first(id ORDER BY {RANK_DESC_ORDER}) AS top_id,
                 sum(rank) AS total_rank
          FROM strong JOIN ranks USING (id) GROUP BY component)""",
)

CORE_ZONES = build_statement(
    MAIN_GRAPH,
    STRONG,
    WEAK,
    """core AS (
      SELECT id FROM strong WHERE component = (
        SELECT component FROM strong GROUP BY component
        ORDER BY count(*) DESC, component LIMIT 1))""",
    "upstream(id) AS (FROM core UNION SELECT src FROM upstream JOIN pairs ON dst = id)",
    "downstream(id) AS (FROM core UNION SELECT dst FROM downstream JOIN pairs ON src = id)",
    """
    SELECT id, CASE
      WHEN id IN (FROM core) THEN 'core'
      WHEN id IN (FROM upstream) THEN 'upstream'
      WHEN id IN (FROM downstream) THEN 'downstream'
      WHEN component IN (SELECT component FROM weak JOIN core USING (id)) THEN 'attached'
      ELSE 'apart' END AS zone
    FROM weak""",
)

MUTUAL_LINK_GROUPS = build_statement(
    MAIN_GRAPH,
    components_ctes("tied", "SELECT id, neighbor_id FROM mutual"),
    """
    SELECT id, component, count(*) OVER (PARTITION BY component) AS n_members
    FROM tied QUALIFY n_members > 1""",
)
