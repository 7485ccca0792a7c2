"""DuckDB SQL equivalents of the file jobs."""

from pagehop.queries.inputs import NEW_DUMP, OLD_DUMP
from pagehop.queries.shared_sql import LINK_FIELDS, TITLE_FIELDS, build_statement

TITLES_OF_DUMPS = build_statement(TITLE_FIELDS, "FROM title_fields")

LINKS_OF_DUMPS = build_statement(
    LINK_FIELDS,
    "SELECT dump_name, src, dst FROM link_fields ANTI JOIN refused USING (dump_name)",
)

MALFORMED_LINK_LINES = build_statement(
    LINK_FIELDS,
    "SELECT line_id, dump_name, line, reason FROM link_fields WHERE reason IS NOT NULL",
)

LINK_DIFFERENCES = build_statement(
    LINK_FIELDS,
    f"""
    SELECT src, dst, count(*) FILTER (dump_name = '{OLD_DUMP}') AS n_old,
           count(*) FILTER (dump_name = '{NEW_DUMP}') AS n_new
    FROM link_fields WHERE reason IS NULL GROUP BY src, dst HAVING n_old != n_new""",
)

EXPORTED_TITLES = r"""
    SELECT page_id, nullif(lower(regexp_replace(page_title, '[\r\n]', ' ', 'g')), '') AS page_title
    FROM page_titles WHERE page_id IS NOT NULL"""

EXPORTED_LINKS = (
    "SELECT src, dst, count(*) AS n_links FROM page_links GROUP BY src, dst"
)

NUMBERED_PAGES = """
    SELECT page_id, 'page' || page_id AS page_title
    FROM (SELECT row_number() OVER () - 1 AS page_id FROM page_titles)"""
