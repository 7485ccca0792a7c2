"""Skew-aware joins that keep partitions balanced when a few hot keys dominate.

Skew is normal in a link graph: one page can be the target of a third of all links, and one
component can contain most pages.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

SALT_COLUMN = "_salt"
RIGHT_SALT_COLUMN = "_right_salt"

# A join input is broadcast only if its measured size is within this threshold.
MAX_BROADCAST_BYTES = 32 * 2**20

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 20_000

# Salt values per half partition that a hot key fills. Too few would often hash to one partition.
SALTS_PER_SHARE = 4

# Rows sampled per partition to detect hot keys, giving about 200 or more samples per hot key.
INSPECTED_ROWS_PER_PARTITION = 400

# Target rows per task when aggregating by nearly unique keys.
GROUPED_ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that would each fill more than half a partition.

    By definition, there are at most twice as many hot keys as partitions. They are stored as
    hashes; a collision only causes an extra key to be salted.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    n_salts: int = 1

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], n_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys from a sample. Sampling affects partition balance, never results."""
        n_rows = df.count() if n_rows is None else n_rows
        n_partitions = get_shuffle_partitions(df.sparkSession)
        threshold = max(MIN_HOT_ROWS, n_rows / (2 * n_partitions))
        if n_rows <= threshold:
            return cls(tuple(columns))
        fraction = min(1.0, INSPECTED_ROWS_PER_PARTITION * n_partitions / n_rows)
        sample_counts = (
            df.select(*columns)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*columns))
            .count()
        )
        hot_key_counts = dict(
            sample_counts.filter(col("count") > threshold * fraction).collect()
        )
        n_salts = SALTS_PER_SHARE * math.ceil(
            max(hot_key_counts.values(), default=1) / (threshold * fraction)
        )
        return cls(tuple(columns), tuple(sorted(hot_key_counts)), n_salts)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate for rows with a hot key."""
        return expr(self._test)

    def scatter(self, df: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Add a salt column that distributes each hot key's rows by a hash of their contents."""
        salt = pmod(F.hash(*df.columns), lit(self.n_salts))
        return df.withColumn(salt_column, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Replicate hot-key rows for every salt value to match the salted side of the join."""
        salts_expr = f"sequence(0, if({self._test}, {self.n_salts - 1}, 0))"
        return df.selectExpr("*", f"explode({salts_expr}) AS {salt_column}")

    @property
    def _test(self) -> str:
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        columns = ", ".join(f"`{name}`" for name in self.columns)
        return f"xxhash64({columns}) IN ({hashes})" if self else "false"


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by nearly unique keys while bounding the rows per task.

    Map-side partial aggregation saves little on such data and holds a whole input split in memory,
    so it is used only for hot keys.
    """
    spark, n_rows = df.sparkSession, df.count()
    if n_rows <= GROUPED_ROWS_PER_TASK:
        return df.groupBy(*keys).agg(*agg_exprs)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / GROUPED_ROWS_PER_TASK)
    )
    hot_keys = HotKeys.find(df, keys, n_rows)
    non_skewed_df = (
        df.filter(~hot_keys.is_hot())
        .repartition(n_tasks, *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    if not hot_keys:
        return non_skewed_df
    return non_skewed_df.unionByName(
        df.filter(hot_keys.is_hot()).groupBy(*keys).agg(*agg_exprs)
    )


class SizeStats(NamedTuple):
    """Row count and estimated in-memory size of a DataFrame."""

    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.n_bytes <= MAX_BROADCAST_BYTES


_size_cache: WeakKeyDictionary[DataFrame, SizeStats] = WeakKeyDictionary()


def measure_size(df: DataFrame) -> SizeStats:
    """Return the row count and estimated in-memory size, cached per DataFrame.

    Fixed-width columns are not scanned, so most stored tables need only their file footers read.
    """
    if df not in _size_cache:
        row_bytes = sum(
            (_byte_size_expr(df[field.name], field.dataType) for field in df.schema),
            lit(16),
        )
        _size_cache[df] = SizeStats(
            *df.agg(count("*"), coalesce(F.sum(row_bytes), lit(0))).first()
        )
    return _size_cache[df]


def _byte_size_expr(column: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(column), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_byte_size_expr(column[field.name], field.dataType) for field in kind),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        element_bytes = aggregate(
            column, zero, lambda acc, x: acc + _byte_size_expr(x, kind.elementType)
        )
        return 16 + coalesce(element_bytes, zero)
    return lit(8)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    ``right`` is broadcast if its measured size allows. Otherwise a shuffle join is used, salting
    the hot keys of ``left`` and, for inner joins, those of ``right``. If the join keys of ``left``
    are small enough to broadcast, ``right`` is pre-filtered with a semi join before the shuffle.

    These checks scan the inputs, so both should be tables or cheap views of tables. If ``left`` is
    expensive, pass ``keys_like``: a cheaper table with all its join keys at similar frequencies.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_size = measure_size(right)
    if right_size.fits_broadcast:
        return left.join(broadcast(right), join_keys, how)
    left_keys = (left if keys_like is None else keys_like).select(*join_keys)
    left_size = measure_size(left_keys)
    left_hot_keys = HotKeys.find(left_keys, join_keys, left_size.n_rows)
    right_hot_keys = how == "inner" and HotKeys.find(
        right, join_keys, right_size.n_rows
    )
    if left_size.fits_broadcast:
        right = right.join(broadcast(left_keys), join_keys, "left_semi")
    salt_columns = []
    if left_hot_keys:
        left = left_hot_keys.scatter(left)
        right = left_hot_keys.replicate(right)
        salt_columns.append(SALT_COLUMN)
    if right_hot_keys:
        left = right_hot_keys.replicate(left, RIGHT_SALT_COLUMN)
        right = right_hot_keys.scatter(right, RIGHT_SALT_COLUMN)
        salt_columns.append(RIGHT_SALT_COLUMN)
    # The hint stops Spark from broadcasting based on a file size that understates in-memory size.
    return left.join(right.hint("merge"), join_keys + salt_columns, how).drop(
        *salt_columns
    )


def join_ends(edges: DataFrame, pages: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``pages`` (one row per ``id``) to both edge endpoints, as ``src_*`` and ``dst_*``."""
    joined = edges
    for endpoint in ("src", "dst"):
        prefixed_pages = pages.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in pages.columns
            )
        )
        joined = join_skewed(joined, prefixed_pages, endpoint, how, keys_like=edges)
    return joined
