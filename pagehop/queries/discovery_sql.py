"""DuckDB reference query for the discovery job that has a single exact result."""

from pagehop.queries.discovery import RELATED_PER_PAGE
from pagehop.queries.shared_sql import MAIN_GRAPH, TOPIC_PAGES, build_statement

MOST_SHARED_LINKERS = build_statement(
    MAIN_GRAPH,
    TOPIC_PAGES,
    "edges AS (FROM pairs WHERE src != dst)",
    """counts AS (
      SELECT id, other.dst AS related_id, count(*) AS n_shared
      FROM topic_pages JOIN edges own ON own.dst = id JOIN edges other USING (src)
      WHERE other.dst != id GROUP BY ALL)""",
    f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY n_shared DESC, related_id)::INT
               AS position, related_id, n_shared
    FROM counts QUALIFY position <= {RELATED_PER_PAGE}""",
)
