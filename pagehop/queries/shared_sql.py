"""Common table expressions (CTEs) shared by the DuckDB SQL equivalents of the jobs.

These implement the definitions as directly as possible and are intended for small datasets.
"""

from pagehop.queries.inputs import TOPIC


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{final_select}"


def parse_integer(field: str) -> str:
    """Return SQL that parses a field as a 64-bit integer, or null if it is invalid."""
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


def words(text: str) -> str:
    """Return SQL that tokenizes text on ASCII whitespace."""
    return f"regexp_extract_all({text}, '[^[:space:]]+')"


def normalize_name(text: str) -> str:
    """Return SQL for a lowercase, single-spaced name, or null unless the input has two words."""
    return (
        f"if(len({words(text)}) = 2, lower(array_to_string({words(text)}, ' ')), NULL)"
    )


def normalize_topic(text: str) -> str:
    """Return SQL that trims and lowercases a user-entered topic."""
    return f"lower(regexp_replace({text}, '^[[:space:]]+|[[:space:]]+$', '', 'g'))"


def names_cte(*names: str) -> str:
    """Build the ``names(name)`` CTE from deduplicated literal names."""
    return f"names AS (SELECT unnest({list(dict.fromkeys(names))}) AS name)"


RANK_DESC_ORDER = "round(rank, 6) DESC, id"

TITLE_FIELDS = rf"""
title_fields AS (
  SELECT dump_name, {parse_integer("fields[1]")} AS page_id, nullif(lower(fields[2]), '') AS page_title
  FROM (
    SELECT dump_name,
           [regexp_replace(field, '^"([^"\\]*)"$', '\1')
            FOR field IN regexp_extract_all(line || chr(9), '("[^"\\]*"|[^\t]*)\t', 1)] AS fields
    FROM title_lines WHERE NOT regexp_full_match(line, '[ \t]*')))"""

LINK_FIELDS = f"""
link_fields AS (
  SELECT line_id, dump_name, line, {parse_integer("fields[1]")} AS src, {parse_integer("fields[2]")} AS dst,
         CASE WHEN len(fields) = 1 THEN 'one_field'
              WHEN src IS NULL THEN 'bad_src'
              WHEN dst IS NULL THEN 'bad_dst' END AS reason
  FROM (SELECT *, {words("line")} AS fields FROM link_lines)
  WHERE len(fields) > 0 AND NOT starts_with(fields[1], '#')),
refused AS (SELECT DISTINCT dump_name FROM link_fields WHERE reason IS NOT NULL)"""

_GRAPH = """
pages AS (
  SELECT page_id AS id, min(lower(page_title)) AS title
  FROM titles WHERE page_id IS NOT NULL GROUP BY page_id),
pairs AS (SELECT src, dst, count(*) AS n_links FROM links GROUP BY src, dst),
endpoints AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
vertices AS (SELECT id, title FROM pages FULL JOIN endpoints USING (id)),
shares AS MATERIALIZED (
  SELECT src, dst, n_links / sum(n_links) OVER (PARTITION BY src) AS share FROM pairs),
mutual AS (
  SELECT there.src AS id, there.dst AS neighbor_id, least(there.n_links, back.n_links) AS n_mutual
  FROM pairs there JOIN pairs back ON there.src = back.dst AND there.dst = back.src)"""

MAIN_GRAPH = f"titles AS (FROM page_titles), links AS (FROM page_links), {_GRAPH}"

TOPIC_PAGES = f"topic_pages AS (FROM pages WHERE contains(title, '{TOPIC}'))"


def dump_graph_ctes(name: str) -> str:
    """Build the ``MAIN_GRAPH`` CTEs for one dump. All are empty if it has malformed links."""
    dump_filter = f"dump_name = '{name}' AND dump_name NOT IN (FROM refused)"
    return f"""{TITLE_FIELDS}, {LINK_FIELDS},
titles AS (FROM title_fields WHERE {dump_filter}),
links AS (FROM link_fields WHERE {dump_filter}), {_GRAPH}"""


def waves(
    seeds: str, initial_delta: float, tolerance: float = 0.001, name: str = "waves"
) -> str:
    """Build the recursive CTE ``name(round_no, source, id, delta)`` of PageRank deltas.

    Propagation starts from ``seeds``, a query that returns ``(source, id)``.
    """
    return f"""
{name}(round_no, source, id, delta) AS (
  SELECT 0, *, {initial_delta}::DOUBLE FROM ({seeds})
  UNION ALL
  SELECT round_no + 1, source, dst, sum(0.85 * delta * share)
  FROM {name} JOIN shares ON src = id WHERE delta > {tolerance} GROUP BY round_no, source, dst)"""


def ranks(tolerance: float = 0.001) -> str:
    """Build the CTEs for ``ranks(id, rank)``, the global PageRank converged to ``tolerance``."""
    return f"""{waves("SELECT 0, id FROM vertices", 0.15, tolerance)},
ranks AS (SELECT id, sum(delta) / avg(sum(delta)) OVER () AS rank FROM waves GROUP BY id)"""


def components_ctes(name: str, edges: str) -> str:
    """Build the CTEs for ``name(id, component)``, the strongly connected components.

    ``edges`` is a query that returns ``(src, dst)``. The component of the best-connected vertex
    (the pivot) is computed first to keep the transitive closure small.
    """
    return f"""
{name}_edges(src, dst) AS MATERIALIZED (FROM ({edges})),
{name}_pivot AS (
  SELECT id FROM (SELECT src AS id, true AS leaves FROM {name}_edges
                  UNION ALL SELECT dst, false FROM {name}_edges)
  GROUP BY id ORDER BY least(count_if(leaves), count_if(NOT leaves)) DESC, id LIMIT 1),
{name}_after(id) AS (
  FROM {name}_pivot UNION SELECT dst FROM {name}_after JOIN {name}_edges ON src = id),
{name}_before(id) AS (
  FROM {name}_pivot UNION SELECT src FROM {name}_before JOIN {name}_edges ON dst = id),
{name}_giant AS (FROM {name}_after SEMI JOIN {name}_before USING (id)),
{name}_rest AS MATERIALIZED (
  FROM {name}_edges WHERE src NOT IN (FROM {name}_giant) AND dst NOT IN (FROM {name}_giant)),
{name}_reach(id, other) AS (
  SELECT id, id FROM vertices ANTI JOIN {name}_giant USING (id)
  UNION SELECT id, dst FROM {name}_reach JOIN {name}_rest ON src = other),
{name} AS (
  SELECT id, min(id) OVER () AS component FROM {name}_giant
  UNION ALL
  SELECT there.id, min(there.other) FROM {name}_reach there
  JOIN {name}_reach back ON there.id = back.other AND there.other = back.id GROUP BY there.id)"""


STRONG = components_ctes("strong", "SELECT src, dst FROM pairs")
WEAK = components_ctes(
    "weak", "SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs"
)


def hops_cte(targets: str) -> str:
    """Build the CTE ``hops(target, id, distance)`` of shortest distances to each target set.

    ``targets`` is a query that returns ``(target, id)``.
    """
    return f"""
hops(target, id, distance) USING KEY (target, id) AS (
  SELECT *, 0 FROM ({targets})
  UNION ALL
  SELECT DISTINCT front.target, pairs.src, front.distance + 1
  FROM hops front JOIN pairs ON pairs.dst = front.id
  ANTI JOIN recurring.hops seen ON seen.target = front.target AND seen.id = pairs.src)"""


def tiers_ctes(separator: str = " ") -> str:
    """Build the CTEs that match ``names`` against page titles.

    ``tiers(name, id, title, level, tier)`` classifies every match. For each ``threshold``,
    ``matches`` includes whole tiers, best first, until a name has at least that many matches.
    """
    return f"""
title_words AS (
  SELECT id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
  FROM (SELECT id, string_split(title, '{separator}') AS parts FROM pages)),
name_words_of AS (SELECT DISTINCT name, unnest(string_split(name, ' ')) AS word FROM names),
places AS (
  SELECT name, id,
         list(place) FILTER (word = split_part(name, ' ', 1)) AS firsts,
         list(place) FILTER (word = split_part(name, ' ', 2)) AS lasts
  FROM name_words_of JOIN title_words USING (word) GROUP BY name, id),
tiers AS (
  SELECT name, id, title,
         CASE WHEN list_has_any([place + 1 FOR place IN firsts], lasts) THEN 1
              WHEN list_min(firsts) < list_max(lasts) THEN 2 ELSE 3 END AS level,
         ['adjacent', 'ordered', 'partial'][level] AS tier
  FROM places JOIN pages USING (id)),
matches AS (
  SELECT name, threshold, id, title, tier FROM (SELECT *, unnest([1, 3]) AS threshold FROM tiers)
  QUALIFY rank() OVER (PARTITION BY name, threshold ORDER BY level) <= threshold)"""


SEARCHES = f"""
searches AS (
  SELECT DISTINCT search_id, searched_at, {normalize_name("name_text")} AS name FROM name_searches),
names AS (SELECT DISTINCT name FROM searches WHERE name IS NOT NULL)"""

EDITED_PAIRS = """
edits AS (
  FROM link_changes WHERE src IS NOT NULL AND dst IS NOT NULL AND link_count >= 0
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
edited AS (
  FROM (SELECT src, dst, coalesce(link_count, n_links) AS link_count, change_id
        FROM pairs FULL JOIN edits USING (src, dst))
  WHERE link_count > 0)"""
