"""Row numbering, top-k selection and row replication for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from pagehop.operators.skew import HotKeys, get_shuffle_partitions
from pagehop.sources.scratch import materialize

Order = Sequence[Column | str]

# Up to this k, Spark limits each group to k rows per task before the shuffle.
MAX_EARLY_LIMIT = 1000

# Maximum number of copies generated from a single run.
MAX_RUN_LENGTH = 10_000


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``."""
    if k >= MAX_EARLY_LIMIT:
        return _limit_by_position(number_rows(materialize(df), group_by, order_by), k)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return _limit_by_position(df.withColumn("position", row_number().over(window)), k)


def top_k_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows, with a 1-based ``position``."""
    candidates = df.orderBy(*order_by).limit(k) if k < MAX_EARLY_LIMIT else df
    return _limit_by_position(number_rows(candidates, [], order_by), k)


def _limit_by_position(numbered: DataFrame, k: int) -> DataFrame:
    top_rows = numbered.filter(col("position") <= k)
    return top_rows.withColumn("position", col("position").cast("int"))


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    copies: str | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group, or globally if ``group_by`` is empty.

    ``copies`` names a column holding the number of consecutive positions a row occupies; the row
    gets the first. Regular groups use a plain window, while hot groups are range-partitioned. Hot
    keys are detected in ``df``, or in the cheaper DataFrame ``keys_like`` if given.
    """
    weight = col(copies) if copies else lit(1)
    if not group_by:
        return _number_by_range_partition(df, group_by, order_by, weight)
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, group_by)
    regular_rows = df.filter(~hot_keys.is_hot()).withColumn(
        "position", _position(group_by, order_by, weight)
    )
    if not hot_keys:
        return regular_rows
    return regular_rows.unionByName(
        _number_by_range_partition(
            df.filter(hot_keys.is_hot()), group_by, order_by, weight
        )
    )


def _position(group_by: Sequence[str], order_by: Order, weight: Column) -> Column:
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(running_window) - weight + 1


def _number_by_range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    """Range-partition the rows, number them within each partition and add cumulative offsets.

    The partitions are materialized because range boundaries are resampled on every execution. The
    table of sizes has at most one row per partition plus one per hot group.
    """
    spark = df.sparkSession
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(spark), *group_by, *order_by
    )
    # Wrap the group key in a struct to make the join null-safe.
    key_exprs = {"_group": struct(lit(0), *group_by), "_slice": spark_partition_id()}
    keyed = materialize(partitioned.withColumns(key_exprs))
    join_keys = list(key_exprs)
    sizes = keyed.groupBy(*join_keys).agg(F.sum(weight).alias("_size"))
    offset = _position(["_group"], ["_slice"], col("_size")) - 1
    with_offsets = keyed.join(
        broadcast(sizes.select(*join_keys, offset.alias("_offset"))), join_keys
    )
    position = col("_offset") + _position(join_keys, order_by, weight)
    return with_offsets.select(*df.columns, position.alias("position"))


def split_runs(df: DataFrame, copies: str) -> DataFrame:
    """Split rows into runs of at most ``MAX_RUN_LENGTH`` copies; ``run`` is each run's offset.

    A later shuffle distributes the runs, so :func:`expand_runs` never explodes one oversized row.
    """
    offsets = sequence(lit(0), col(copies) - 1, lit(MAX_RUN_LENGTH))
    runs = df.withColumn("run", explode(offsets))
    return runs.withColumn(copies, least(col(copies) - col("run"), lit(MAX_RUN_LENGTH)))


def expand_runs(runs: DataFrame, copies: str) -> DataFrame:
    """Explode each run into one row per copy, incrementing ``position`` if the column exists."""
    exploded = runs.withColumn("_copy", explode(sequence(lit(0), col(copies) - 1)))
    if "position" in runs.columns:
        exploded = exploded.withColumn("position", col("position") + col("_copy"))
    return exploded.drop(copies, "run", "_copy")


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, repartitioning to avoid skew."""
    runs = split_runs(df, copies)
    repartitioned = runs.repartition(
        get_shuffle_partitions(df.sparkSession), *runs.columns
    )
    return expand_runs(repartitioned, copies)
