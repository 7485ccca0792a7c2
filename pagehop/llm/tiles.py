"""Tiled vector search for a set of queries.

A tile pairs one shard of the vectors with one block of the queries. Both have a bounded size, so
neither side is broadcast or collected, and only each tile's top matches are merged.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagehop.llm.batches import prepare_workers

# Vector components per shard and per query block: 32 MB each as doubles.
VALUES_PER_PARTITION = 2**22

# Minimum rows per shard when splitting further to use idle cores.
MIN_SHARD_ROWS = 1000


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, vector)`` rows of a DataFrame with ``vec_id`` and ``embedding``.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Duplicate ids
    keep their smallest vector. Floats are not widened to doubles until a task reads them, which
    halves the shuffle size.
    """
    is_float = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    vectors = df.select(col("vec_id").cast("long"), vector.alias("vector"))
    valid = vectors_with_id = vectors.filter("vec_id IS NOT NULL")
    # With no match, array_contains is null if any element is null, so those rows are dropped too.
    for value in (math.nan, math.inf, -math.inf):
        valid = valid.filter(~array_contains("vector", lit(value).cast("float")))
    # Deduplication sorts and shuffles every vector, so check the ids for duplicates first.
    if vectors_with_id.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def choose_partition_count(vectors: DataFrame, target_count: int = 1) -> int:
    """Choose enough partitions to bound their size, raised to ``target_count`` if rows allow."""
    n_rows, n_values = vectors.agg(count("*"), F.sum(size("vector") + 1)).first()
    min_count = math.ceil((n_values or 0) / VALUES_PER_PARTITION)
    return max(1, min_count, min(target_count, n_rows // MIN_SHARD_ROWS))


def partition_id(n_partitions: int) -> Column:
    """Return a row's partition, hashing only its id so that duplicate vectors cause no skew."""
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def search_tiles(
    sharded: DataFrame,
    n_shards: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], list[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``search(shard, block)`` on every tile and return the combined results."""
    prepare_workers(sharded.sparkSession)
    n_blocks = choose_partition_count(queries)

    def explode_partition_ids(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = search(shard, block) if shard.num_rows and block.num_rows else []
        return pa.Table.from_batches(
            [pa.RecordBatch.from_pydict(x, schema) for x in results], schema
        )

    shards = sharded.withColumn("block", explode_partition_ids(n_blocks)).groupBy(
        "shard", "block"
    )
    blocks = queries.withColumn("block", partition_id(n_blocks)).withColumn(
        "shard", explode_partition_ids(n_shards)
    )
    tiles = shards.cogroup(blocks.groupBy("shard", "block"))
    return tiles.applyInArrow(search_tile, from_arrow_schema(schema))


def flatten_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vector`` column as a flat array of doubles, and the length of each vector."""
    values = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64, copy=False)
    return values, pc.list_value_length(table["vector"]).to_numpy()
