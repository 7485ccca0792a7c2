"""Approximate nearest neighbours by Euclidean distance, with a vantage-point tree per shard.

A pruning factor relaxes the triangle inequality bound. A factor of 1 gives exact search; with
factor ``f``, each distance is at most ``f`` times the true distance at that rank. Recall loss
depends on the data, so it can be measured against brute force to tune the factor to a target.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, explode, lit, xxhash64

from pagehop.llm import tiles, vantage_tree
from pagehop.llm.batches import prepare_workers
from pagehop.operators.numbering import top_per_group
from pagehop.sources.scratch import materialize_and_clean_up, materialize

MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "factor": pa.float64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)

PRUNING_FACTORS = (1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0)

# Number of queries sampled to measure the recall of each pruning factor.
N_PROBES = 64

# This factor disables pruning, so every row is compared.
BRUTE_FORCE = 0.0

# Total vector components per query batch during tree traversal.
QUERY_VALUES_PER_BATCH = 2**16


@materialize_and_clean_up
def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float | None = None,
    target_recall: float = 0.97,
    n_probes: int = N_PROBES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id. ``score`` is the exact distance, with ties broken by the smaller id. If ``factor``
    is omitted, it defaults to the largest of ``PRUNING_FACTORS`` that reaches ``target_recall``
    against brute force on ``n_probes`` queries, or 1 if none does.

    Null ids, null or zero vectors, and vectors with a null or non-finite component are dropped.
    Duplicate ids are deduplicated by keeping the smallest vector. Only vectors of the same
    dimension are compared. Empty input returns no rows.
    """
    index = VantageIndex.build(vectors)
    if factor is None:
        recalls = index.measure_recall(queries, k, n_probes=n_probes)
        factor = max(
            (f for f, recall in recalls.items() if recall >= target_recall), default=1.0
        )
    return index.search(queries, k, factor)


@dataclass(frozen=True)
class VantageIndex:
    """An index storing each vector with its shard and its position in that shard's tree."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 0) -> "VantageIndex":
        """Partition ``(vec_id, embedding)`` into shards and build a vantage-point tree for each."""
        spark = vectors.sparkSession
        prepare_workers(spark)
        valid_df = _nonzero_vectors(vectors)
        n_shards = tiles.choose_partition_count(
            valid_df, spark.sparkContext.defaultParallelism
        )

        def build_trees(shard: pa.Table) -> pa.Table:
            trees = []
            for _, rows, matrix in _group_by_dimension(shard.sort_by("vec_id")):
                order, radii = vantage_tree.build_tree_layout(matrix, seed)
                tree = rows.take(order).append_column(
                    "place", pa.array(np.arange(len(order)))
                )
                trees.append(tree.append_column("radius", pa.array(radii)))
            return pa.concat_tables(trees)

        sharded = valid_df.withColumn("shard", tiles.partition_id(n_shards))
        schema = f"{sharded.schema.toDDL()}, place BIGINT, radius DOUBLE"
        return cls(
            materialize(sharded.groupBy("shard").applyInArrow(build_trees, schema)),
            n_shards,
        )

    def search(self, queries: DataFrame, k: int, factor: float = 1.0) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` as described in :func:`nearest_neighbors`."""
        if factor < 1:
            raise ValueError("factor must be at least 1")
        top_k = self._search(_nonzero_vectors(queries), k, [factor])
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def measure_recall(
        self,
        queries: DataFrame,
        k: int,
        factors: Sequence[float] = PRUNING_FACTORS,
        n_probes: int = N_PROBES,
    ) -> dict[float, float]:
        """Measure each factor's recall@k against brute force on ``n_probes`` sampled queries."""
        probes = _nonzero_vectors(queries).orderBy(xxhash64("vec_id")).limit(n_probes)
        matches = {factor: set() for factor in (BRUTE_FORCE, *factors)}
        for row in self._search(probes, k, list(matches)).collect():
            matches[row["factor"]].add((row["query_id"], row["vec_id"]))
        exact = matches.pop(BRUTE_FORCE)
        return {
            f: len(pairs & exact) / len(exact) if exact else 1.0
            for f, pairs in matches.items()
        }

    def _search(
        self, queries: DataFrame, k: int, factors: Sequence[float]
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be positive")
        query_df = materialize(queries).withColumn(
            "factor", explode(lit([*map(float, factors)]))
        )
        search = partial(_search_shard, k=k)
        matches = tiles.search_tiles(
            self.rows, self.n_shards, query_df, search, MATCHES_SCHEMA
        )
        return top_per_group(matches, ["query_id", "factor"], ["score", "vec_id"], k)


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    is_nonzero = (array_max("embedding") != 0) | (array_min("embedding") != 0)
    return tiles.select_valid_vectors(df.filter(is_nonzero))


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Yield ``(dimension, rows, vector matrix)`` for each distinct vector dimension."""
    dims = pc.list_value_length(table["vector"])
    for dim in pc.unique(dims).to_pylist():
        group = table.filter(pc.equal(dims, dim))
        yield dim, group, tiles.flatten_vectors(group)[0].reshape(-1, dim)


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> list[dict]:
    trees = {
        dim: (rows["vec_id"].to_numpy(), matrix, rows["radius"].to_numpy())
        for dim, rows, matrix in _group_by_dimension(shard.sort_by("place"))
    }
    matches = []
    for dim, rows, queries in _group_by_dimension(block):
        if dim not in trees:
            continue
        tree = vantage_tree.VantagePointTree(*trees[dim])
        query_ids = rows["vec_id"].to_numpy()
        factors = rows["factor"].to_numpy()
        batch_size = max(1, QUERY_VALUES_PER_BATCH // dim)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            query_idx, ids, distances = tree.nearest(
                query_ids[batch], queries[batch], factors[batch], k
            )
            query_cols = {
                "query_id": query_ids[batch][query_idx],
                "factor": factors[batch][query_idx],
            }
            matches.append(query_cols | {"vec_id": ids, "score": distances})
    return matches
