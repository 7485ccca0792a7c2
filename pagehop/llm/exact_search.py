"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are quantised to integers, so scores do not depend on summation order. Each shard builds an
inverted index with dimensions as terms and non-zero values as postings. Each query term adds its
weighted postings to a dense score array, and the top k are selected with ``np.partition``.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from pagehop.llm import tiles
from pagehop.llm.arrays import lengths_to_offsets, local_positions
from pagehop.operators.numbering import top_per_group
from pagehop.sources.scratch import materialize_and_clean_up, materialize

MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Postings covering at least this fraction of a shard are stored densely to avoid fancy indexing.
DENSITY_THRESHOLD = 0.5


@materialize_and_clean_up
def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k``, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Components are
    quantised to ``floor(scale * x)`` and the score is their inner product; both saturate at the
    range of a long. Ties go to the smaller id, and shorter vectors are zero-padded. Null ids, null
    vectors and vectors with a null or non-finite component are dropped. Duplicate ids keep their
    smallest vector, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates = tiles.select_valid_vectors(vectors)
    valid_queries = materialize(tiles.select_valid_vectors(queries))
    n_shards = tiles.choose_partition_count(
        candidates, vectors.sparkSession.sparkContext.defaultParallelism
    )
    sharded = candidates.withColumn("shard", tiles.partition_id(n_shards))
    search_fn = partial(_search_shard, k=k, scale=scale)
    matches = tiles.search_tiles(
        sharded, n_shards, valid_queries, search_fn, MATCHES_SCHEMA
    )
    top_matches = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class _SparseRows:
    """Non-zero entries of quantised vectors in coordinate (COO) format, ordered by row."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, scale: float) -> "_SparseRows":
        components, lengths = tiles.flatten_vectors(table)
        values = _quantise(components, scale)
        is_nonzero = values != 0
        rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[is_nonzero]
        return cls(
            rows,
            local_positions(lengths).astype(np.int32)[is_nonzero],
            values[is_nonzero],
        )

    def largest_norm(self) -> float:
        squared_norms = np.bincount(self.rows, self.weights.astype(float) ** 2)
        return float(np.sqrt(squared_norms.max(initial=1)))


def _quantise(values: np.ndarray, scale: float) -> np.ndarray:
    """Return ``floor(scale * x)``, saturating at the range of a long."""
    with np.errstate(over="ignore"):
        scaled = np.floor(values * scale)
    clipped = np.clip(scaled, -(2.0**63), np.nextafter(2.0**63, 0)).astype(np.int64)
    return np.where(scaled >= 2.0**63, 2**63 - 1, clipped)


def _accumulator_type(bound: float) -> type:
    """Return the narrowest dtype that holds sums up to ``bound`` without overflow."""
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _build_inverted_index(
    entries: _SparseRows, n_rows: int, dtype: type
) -> dict[int, tuple]:
    """Map each term to its postings: an index into the score array and the matching weights."""
    order = np.argsort(entries.terms, kind="stable")
    terms, counts = np.unique(entries.terms, return_counts=True)
    postings = {}
    for term, indices in zip(
        terms.tolist(), np.split(order, np.cumsum(counts)), strict=False
    ):
        rows = entries.rows[indices]
        weights = entries.weights[indices].astype(dtype)
        if len(rows) >= DENSITY_THRESHOLD * n_rows:
            dense_weights = np.zeros(n_rows, dtype)
            dense_weights[rows] = weights
            rows, weights = slice(None), dense_weights
        postings[term] = rows, weights
    return postings


def _search_shard(shard: pa.Table, block: pa.Table, k: int, scale: float) -> list[dict]:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    shard_entries = _SparseRows.of(shard, scale)
    query_entries = _SparseRows.of(block, scale)
    dtype = _accumulator_type(
        shard_entries.largest_norm() * query_entries.largest_norm()
    )
    postings = _build_inverted_index(shard_entries, len(ids), dtype)
    offsets = lengths_to_offsets(
        np.bincount(query_entries.rows, minlength=len(query_ids))
    )

    top_ids, top_scores = [], []
    for query_id, start, end in zip(query_ids, offsets[:-1], offsets[1:], strict=True):
        scores = np.zeros(len(ids), dtype)
        terms = query_entries.terms[start:end].tolist()
        weights = query_entries.weights[start:end].tolist()
        for term, weight in zip(terms, weights, strict=True):
            if term in postings:
                rows, values = postings[term]
                scores[rows] += weight * values
        if dtype is object:
            scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[ids[top_indices] != query_id]
        top_ids.append(ids[top_indices])
        top_scores.append(scores[top_indices])
    return [
        {
            "query_id": np.repeat(query_ids, [len(match_ids) for match_ids in top_ids]),
            "vec_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    ]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]]
    )
