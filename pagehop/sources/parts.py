"""Hash-partitioned tables that support key lookups without a full scan.

Tables are partitioned by a hash of their key. The partition column name encodes the partition
count, as in ``part_of_16=3``, so a key's partition can be derived from the schema alone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

PARTITION_COLUMN_PREFIX = "part_of_"

ROWS_PER_PART = 250_000
MAX_PARTITIONS = 2**14


def hash_partition(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition about ``n_rows`` rows for writing. No-op if they fit in one partition."""
    n_partitions = min(MAX_PARTITIONS, math.ceil(n_rows / ROWS_PER_PART))
    if n_partitions <= 1:
        return df
    name = f"{PARTITION_COLUMN_PREFIX}{n_partitions}"
    with_partition_id = df.withColumn(name, _partition_id_expr(name, df, key))
    return with_partition_id.repartition(n_partitions, name).sortWithinPartitions(
        name, *key
    )


def get_partition_columns(table: DataFrame) -> list[str]:
    """Return the hash partition column as a list, which is empty for an unpartitioned table."""
    return [name for name in table.columns if name.startswith(PARTITION_COLUMN_PREFIX)]


def whole(table: DataFrame) -> DataFrame:
    """Return all rows of a table, dropping the hash partition column if present."""
    return table.drop(*get_partition_columns(table))


def prune_partitions(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a table to the partitions that may contain any of ``keys``."""
    for name in get_partition_columns(table):
        partition_ids = (
            keys.select(_partition_id_expr(name, table, keys.columns))
            .distinct()
            .collect()
        )
        table = table.filter(col(name).isin([row[0] for row in partition_ids]))
    return whole(table)


def broadcast_join(
    table: DataFrame, small_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join a DataFrame small enough to broadcast, so Spark scans only the matching partitions."""
    partition_exprs = {
        name: _partition_id_expr(name, table, key)
        for name in get_partition_columns(table)
    }
    return whole(
        table.join(
            broadcast(small_df.withColumns(partition_exprs)), [*partition_exprs, *key]
        )
    )


def _partition_id_expr(name: str, table: DataFrame, key: Sequence[str]) -> Column:
    typed_keys = (col(column).cast(table.schema[column].dataType) for column in key)
    return pmod(
        xxhash64(*typed_keys), lit(int(name.removeprefix(PARTITION_COLUMN_PREFIX)))
    )
