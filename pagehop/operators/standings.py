"""Percentiles and positions of pages by rank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagehop.functions.ordering import best_first, comparable
from pagehop.operators.numbering import number_rows
from pagehop.operators.skew import join_skewed
from pagehop.sources.scratch import materialize


def add_rank_percentiles(ranks: DataFrame) -> DataFrame:
    """Add ``share_below`` to ``(id, rank)``: the exact fraction of pages with a lower rank."""
    ranks_with_level = ranks.withColumn("level", comparable("rank"))
    level_positions = number_rows(
        ranks_with_level.groupBy("level").count(), [], ["level"], copies="count"
    )
    percentile = ((col("position") - 1) / max(ranks.count(), 1)).alias("share_below")
    return join_skewed(
        ranks_with_level,
        materialize(level_positions.select("level", percentile)),
        "level",
    ).drop("level")


def compare_ranks(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Return ``(id, old_rank, new_rank, old_position, new_position)``, null for missing pages."""
    old_df, new_df = (
        number_rows(ranks, [], best_first()).selectExpr(
            "id", f"rank AS {prefix}_rank", f"position AS {prefix}_position"
        )
        for prefix, ranks in (("old", old_ranks), ("new", new_ranks))
    )
    joined = old_df.join(new_df, "id", "full")
    return joined.select("id", "old_rank", "new_rank", "old_position", "new_position")
