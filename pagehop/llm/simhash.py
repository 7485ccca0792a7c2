"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled for comparison. Fingerprints are deduplicated before the trie
self-join, so a group of exact duplicates costs the same as a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from pagehop.llm.batches import map_texts
from pagehop.llm.corpus import ROW_KEY, row_key
from pagehop.llm.hamming_join import link_fingerprints
from pagehop.operators.skew import join_skewed
from pagehop.operators.weak_components import find_weak_components
from pagehop.sources.scratch import materialize_and_clean_up, materialize

HASH_SEED = 42

# Shingles per bit-counting batch; the counts must fit in 16 bits.
SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lower-cased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


@materialize_and_clean_up
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, key, keeper)`` for each ``(doc_id, text)`` row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the row's connected component, and ``keeper`` is the ``key`` of the row
    with that id. Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows
    with null or duplicate ids are kept; a component's id is null only if all its ids are null.
    Other columns are ignored. Long texts are not truncated, tied bits resolve to 0, and empty input
    returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return {
            "key": batch["key"],
            "fingerprint": [fingerprint(t, shingle_words) for t in texts],
        }

    texts = docs.select(row_key("text").alias("key"), "text")
    fingerprints = materialize(
        map_texts(texts, fingerprint_batch, f"key {ROW_KEY}, fingerprint BIGINT")
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(_min_row_key("key").alias("key"))
    )
    edges = materialize(link_fingerprints(distinct, max_distance).distinct())

    components = find_weak_components(edges).withColumnRenamed("id", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_keys = materialize(
        labelled.groupBy("component").agg(_min_row_key("key").alias("keeper"))
    )
    canonical_keys = join_skewed(labelled, component_keys, "component").select(
        "fingerprint", "keeper"
    )
    return join_skewed(fingerprints, materialize(canonical_keys), "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "key",
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties on id and text resolve to the row that sorts first.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = materialize(groups.filter("key = keeper").groupBy("key").count())
    keyed_docs = docs.select(row_key("text").alias("key"), struct("*").alias("row"))
    unique_keys, duplicate_keys = (
        key_counts.filter(cond).select("key") for cond in ("count = 1", "count > 1")
    )
    deduped = join_skewed(keyed_docs, unique_keys, "key", "left_semi", keys_like=groups)
    if not duplicate_keys.isEmpty():
        duplicates = join_skewed(
            keyed_docs, duplicate_keys, "key", "left_semi", keys_like=groups
        )
        deduped = deduped.unionByName(
            duplicates.groupBy("key").agg(F.min("row").alias("row"))
        )
    return deduped.select("row.*")


def _min_row_key(key: str) -> Column:
    """Return the smallest row key in a group, with null ids ordered last."""
    return F.min(struct(isnull(f"{key}.doc_id"), key))[key]
