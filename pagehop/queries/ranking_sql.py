"""DuckDB SQL equivalents of the ranking jobs."""

from pagehop.queries.inputs import RARE_NAME
from pagehop.queries.ranking import FIXED_ITERATIONS, ITERATIONS_BEFORE_STOP
from pagehop.queries.shared_sql import (
    MAIN_GRAPH,
    TOPIC_PAGES,
    names_cte,
    ranks,
    build_statement,
    tiers_ctes,
    waves,
)

_NAMED_SEEDS = f"""{names_cte(RARE_NAME)}, {tiers_ctes()},
seeds(source, id) AS (SELECT id, id FROM tiers WHERE tier = 'adjacent')"""

_POWER_ITERATIONS = f"""
steps(round_no, source, id, rank) AS (
  SELECT 0, source, id, 1::DOUBLE FROM seeds
  UNION ALL
  SELECT round_no + 1, source, id, sum(amount)
  FROM (SELECT round_no, source, dst AS id, 0.85 * rank * share AS amount
        FROM steps JOIN shares ON src = steps.id
        UNION ALL
        SELECT round_no, source, id, 0.15
        FROM (SELECT DISTINCT round_no, source FROM steps) JOIN seeds USING (source))
  WHERE round_no < {FIXED_ITERATIONS.count} GROUP BY round_no, source, id),
last_step AS (FROM steps WHERE round_no = {FIXED_ITERATIONS.count})"""

RANKS_TO_TOLERANCE = build_statement(MAIN_GRAPH, ranks(), "FROM ranks")

RANKS_AFTER_ITERATIONS = build_statement(
    MAIN_GRAPH,
    "seeds(source, id) AS (SELECT 0, id FROM vertices)",
    _POWER_ITERATIONS,
    "SELECT id, rank / avg(rank) OVER () AS rank FROM last_step",
)

PERSONAL_RANKS_TO_TOLERANCE = build_statement(
    MAIN_GRAPH,
    _NAMED_SEEDS,
    waves("FROM seeds", 1),
    """
    SELECT source, id, sum(delta) / sum(sum(delta)) OVER (PARTITION BY source) AS rank
    FROM waves GROUP BY source, id""",
)

PERSONAL_RANKS_AFTER_ITERATIONS = build_statement(
    MAIN_GRAPH,
    _NAMED_SEEDS,
    _POWER_ITERATIONS,
    "SELECT source, id, rank / sum(rank) OVER (PARTITION BY source) AS rank FROM last_step",
)

TOPIC_RANKS = build_statement(
    MAIN_GRAPH,
    TOPIC_PAGES,
    waves("SELECT 0, id FROM topic_pages", 1),
    """
    SELECT id, title, id IN (SELECT id FROM topic_pages) AS on_topic, rank
    FROM (SELECT id, sum(delta) / sum(sum(delta)) OVER () AS rank FROM waves GROUP BY id)
    JOIN vertices USING (id)""",
)

CONVERGENCE_HISTORY = build_statement(
    MAIN_GRAPH,
    ranks(),
    """senders AS (
      SELECT round_no + 1 AS round_no, count(*) AS n_senders
      FROM waves SEMI JOIN pairs ON src = id WHERE delta > 0.001 GROUP BY ALL)""",
    """
    SELECT round_no, n_senders, count(*) AS n_receivers, sum(delta) AS added_rank
    FROM waves JOIN senders USING (round_no) GROUP BY ALL""",
)

SAVED_AND_FINAL_RANKS = build_statement(
    MAIN_GRAPH,
    ranks(0.0000001),
    f"""
    SELECT id, sum(delta) AS saved_rank, rank FROM waves JOIN ranks USING (id)
    WHERE round_no <= {ITERATIONS_BEFORE_STOP} GROUP BY id, rank""",
)

RANK_PERCENTILES = build_statement(
    MAIN_GRAPH,
    ranks(),
    """
    SELECT id, rank, (rank() OVER (ORDER BY round(rank, 6)) - 1) / count(*) OVER () AS share_below
    FROM ranks""",
)
