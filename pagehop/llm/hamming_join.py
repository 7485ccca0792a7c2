"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs, and a pair is pruned once its nodes are known to differ in more
than ``budget`` bits. Spark traverses the levels whose nodes are too large for a single task. Each
remaining pair of small nodes is then processed by :mod:`pagehop.llm.bit_trie`.

A single trie allows almost no pruning near the root. However, if the bits are split into blocks,
two close fingerprints differ in at most ``budget`` blocks. One trie is therefore built for each
combination of matching blocks; it branches on those blocks first and requires an exact match there.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from pagehop.llm.arrays import lengths_to_offsets
from pagehop.llm.batches import split_by_size, prepare_workers
from pagehop.llm.bit_trie import find_spanning_links
from pagehop.operators.frames import union_all
from pagehop.operators.skew import join_skewed, get_shuffle_partitions
from pagehop.sources.scratch import materialize

BITS = 64

# Maximum number of fingerprints in a node processed by a single task.
MAX_NODE_SIZE = 4096

# Add blocks until each exact-match prefix has about this many fingerprints, assuming no skew.
ROOT_SIZE = 256
MAX_TRIES = 256

# Number of trie levels that Spark descends per iteration.
STRIDE = 8

# Number of fingerprints per batch when a task builds its tries.
FINGERPRINT_BATCH_SIZE = 2**17


def link_fingerprints(fingerprints: DataFrame, budget: int) -> DataFrame:
    """Return ``(src, dst)`` edges for a DataFrame of distinct ``fingerprint`` values.

    The connected components equal those of the graph of all pairs within Hamming distance ``budget``.
    """
    if not 0 <= budget < BITS:
        raise ValueError(f"the bit distance must be from 0 to {BITS - 1}")
    masks = lit(_exact_match_masks(fingerprints.count(), budget)).cast("array<bigint>")
    members = fingerprints.select("fingerprint", explode(masks).alias("trie"))
    members = members.withColumn("node", _node(0))
    node_sizes = members.groupBy("node").count()
    large_nodes = materialize(
        node_sizes.filter(col("count") > MAX_NODE_SIZE).select("node")
    )

    small_nodes = _collect_node_fingerprints(
        join_skewed(members, large_nodes, "node", "left_anti")
    ).filter(size("run") > 1)
    candidates = small_nodes.select(
        col("run").alias("a_run"), array().cast("array<bigint>").alias("b_run")
    )
    if not large_nodes.isEmpty():
        large_node_members = join_skewed(members, large_nodes, "node", "left_semi")
        candidates = candidates.unionByName(
            _traverse_tries(large_node_members, large_nodes, budget)
        )
    return _link_small_node_pairs(candidates, budget)


def _exact_match_masks(n_fingerprints: int, budget: int) -> list[int]:
    """Return the bitmask of each trie's exact-match prefix as a signed long."""
    n_blocks = budget + 1
    while (
        n_fingerprints > ROOT_SIZE * 2 ** (BITS * (n_blocks - budget) / n_blocks)
        and math.comb(n_blocks + 1, budget) <= MAX_TRIES
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first, BITS, n_blocks))
        for first in range(n_blocks)
    ]
    return [
        _to_signed_long(sum(subset))
        for subset in combinations(blocks, n_blocks - budget)
    ]


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _node(depth: int) -> Column:
    """Return a fingerprint's node key, ``depth`` bits below the exact-match prefix of its trie."""
    mask = col("trie").bitwiseOR(lit(_to_signed_long(2**BITS - 2 ** (BITS - depth))))
    prefix = col("fingerprint").bitwiseAND(mask)
    return struct("trie", lit(depth).alias("depth"), prefix.alias("prefix"))


def _collect_node_fingerprints(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(
        sort_array(collect_list("fingerprint")).alias("run")
    )


def _traverse_tries(members: DataFrame, roots: DataFrame, budget: int) -> DataFrame:
    """Expand large nodes until only small-node pairs remain. ``b_run`` is empty for self-pairs."""
    root = expr("struct(node, true AS large, 0L AS ones, 0L AS zeros)")
    pairs = roots.select(root.alias("a"), root.alias("b"))
    small_pairs = []
    small_node_members = []
    for depth in range(STRIDE, BITS + 1, STRIDE):
        members = materialize(
            members.withColumns({"parent": col("node"), "node": _node(depth)})
        )
        children = materialize(_summarize_children(members))
        pairs = materialize(_expand_node_pairs(pairs, children, budget))
        small_pairs.append(pairs.filter("NOT (a.large OR b.large)"))
        pairs = pairs.filter("a.large OR b.large")
        large_nodes = children.filter("child.large").select("child.node")
        small_node_members.append(
            join_skewed(members, large_nodes, "node", "left_anti")
        )
        if large_nodes.isEmpty():
            break
        members = join_skewed(members, large_nodes, "node", "left_semi")

    node_fingerprints = materialize(
        _collect_node_fingerprints(union_all(small_node_members))
    )
    node_pairs = union_all(small_pairs).selectExpr("a.node AS a", "b.node AS b")
    candidates = node_pairs.repartition(
        get_shuffle_partitions(roots.sparkSession), "a", "b"
    )
    for side in "ab":
        candidates = join_skewed(
            candidates,
            node_fingerprints.toDF(side, f"{side}_run"),
            side,
            keys_like=node_pairs,
        )
    return candidates.selectExpr("a_run", "if(a = b, array(), b_run) AS b_run")


def _summarize_children(members: DataFrame) -> DataFrame:
    """Return ``(parent, child)`` with masks of the 1 and 0 bits all the child's fingerprints share."""
    nodes = members.groupBy("parent", "node").agg(
        (count("*") > MAX_NODE_SIZE).alias("large"),
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
    )
    return nodes.select(
        "parent", struct("node", "large", "ones", "zeros").alias("child")
    )


def _expand_node_pairs(pairs: DataFrame, children: DataFrame, budget: int) -> DataFrame:
    """Replace large nodes in ``(a, b)`` with their children and prune pairs exceeding ``budget``."""
    min_distance = expr("bit_count((a.ones & b.zeros) | (a.zeros & b.ones))")
    expanded = pairs.withColumn("mirrored", expr("a.node = b.node"))
    for side in "ab":
        repartitioned = expanded.repartition(
            get_shuffle_partitions(pairs.sparkSession), "a", "b"
        )
        keyed = repartitioned.withColumn("parent", col(f"{side}.node"))
        joined = join_skewed(keyed, children, "parent", "left")
        expanded = joined.withColumn(side, coalesce("child", side)).drop(
            "parent", "child"
        )
        expanded = expanded.filter(min_distance <= budget)
    return expanded.filter("NOT mirrored OR a.node <= b.node").drop("mirrored")


def _link_small_node_pairs(candidates: DataFrame, budget: int) -> DataFrame:
    prepare_workers(candidates.sparkSession)

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(runs.value_lengths().to_numpy() for runs in batch.columns)
            for chunk in split_by_size(batch, sizes, FINGERPRINT_BATCH_SIZE):
                yield _link_runs(chunk["a_run"], chunk["b_run"], budget)

    return candidates.mapInArrow(link_partition, "src BIGINT, dst BIGINT")


def _link_runs(
    a_runs: pa.ListArray, b_runs: pa.ListArray, budget: int
) -> pa.RecordBatch:
    has_b_run = b_runs.value_lengths().to_numpy() > 0
    runs = pa.concat_arrays([a_runs.cast(b_runs.type), b_runs.filter(has_b_run)])
    left = np.arange(len(a_runs))
    right = np.where(has_b_run, len(a_runs) + np.cumsum(has_b_run) - 1, left)
    fingerprints = runs.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(runs.value_lengths().to_numpy())
    src, dst = find_spanning_links(fingerprints, offsets, left, right, budget)
    return pa.record_batch({"src": src.view(np.int64), "dst": dst.view(np.int64)})
