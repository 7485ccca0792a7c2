"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of the labelled texts, with words as its only
features. It scores each text in full without a shuffle. Thresholds are calibrated on all labelled
rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    ifnull,
    least,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from pagehop.llm.batches import map_texts
from pagehop.llm.corpus import ROW_KEY, row_key
from pagehop.llm.text_cnn import TextCnn
from pagehop.llm.words import Words, hash_shingles, hash_words
from pagehop.operators.frames import union_all
from pagehop.operators.skew import join_skewed
from pagehop.sources.scratch import materialize_and_clean_up, materialize

ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
OTHER_SEPARATORS = r"[^\pL\pN\pM\x00-\x7f]"

DEFAULT_THRESHOLD = 0.5

# Thresholds are multiples of 1 / N_BINS.
N_BINS = 128

# Training texts are near duplicates if they share half of their SKETCH_SIZE lowest shingle hashes.
SKETCH_SIZE, SKETCH_SHINGLE_WORDS = 16, 5


@dataclass(frozen=True)
class TrainingSampleLimits:
    """Maximum text count and bytes for the training sample, split evenly between the classes."""

    max_texts: int = 12_000
    max_bytes: int = 32 * 2**20
    seed: int = 0


@materialize_and_clean_up
def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    sample: TrainingSampleLimits = TrainingSampleLimits(),
) -> DataFrame:
    """Return ``(doc_id, score, threshold, rejected, key)`` for each ``(doc_id, text, lang)`` row.

    ``labels`` has ``doc_id`` and ``toxic``, and any of its rows may be used for training. ``score``
    ranges from 0 to 1 and depends only on the text. A row is ``rejected`` if its score is greater
    than or equal to its language's ``threshold``.

    Null texts are scored as empty, and a null language forms its own group. Null labels are
    ignored, and an id with conflicting labels counts as toxic. Without labels nothing is rejected.
    Rows with null or duplicate ids are kept, and other columns are ignored. Long texts are not
    truncated, and empty input returns no rows.
    """
    ground_truth = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    ground_truth = materialize(
        ground_truth.agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
    )
    scores = materialize(score_texts(docs, fit_classifier(docs, ground_truth, sample)))
    thresholds = materialize(
        calibrate_thresholds(join_skewed(scores, ground_truth, "doc_id"))
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return join_skewed(scores, thresholds, "language", "left").select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
        "key",
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    sample: TrainingSampleLimits = TrainingSampleLimits(),
) -> DataFrame:
    """Drop the rows rejected by :func:`flag_toxic`, preserving all columns."""
    flags = flag_toxic(docs, labels, sample)
    rejected_keys = materialize(flags.filter("rejected").select("key").distinct())
    keyed_docs = docs.select(_key(), struct("*").alias("row"))
    return join_skewed(
        keyed_docs, rejected_keys, "key", "left_anti", keys_like=flags
    ).select("row.*")


def fit_classifier(
    docs: DataFrame, ground_truth: DataFrame, sample: TrainingSampleLimits
) -> TextCnn:
    """Train on a seeded sample of texts; ``ground_truth`` is one ``(doc_id, toxic)`` row per id."""
    sizes = docs.select(
        "doc_id", _key(), ifnull(octet_length("text"), lit(0)).alias("bytes")
    )
    labelled = materialize(join_skewed(sizes, ground_truth, "doc_id").distinct())
    sampled = union_all(
        _sample_class(labelled.filter(col("toxic") == label), sample)
        for label in (0, 1)
    )
    texts = (
        docs.select(_key(), "text")
        .join(broadcast(sampled), "key")
        .dropDuplicates(["key"])
    )

    def hash_batch(batch: pa.RecordBatch) -> dict:
        words = _hash_normalized_words(batch["text"])
        hashes = [words.of(index).tobytes() for index in range(batch.num_rows)]
        return {"draw": batch["draw"], "toxic": batch["toxic"], "hashes": hashes}

    examples = map_texts(texts, hash_batch, "draw BIGINT, toxic INT, hashes BINARY")
    return TextCnn.fit(*_deduplicate_examples(sorted(examples.collect())), sample.seed)


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``(key, language, score, doc_id)`` for each text.

    ``language`` wraps ``lang`` in a struct to make it a null-safe join key.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = broadcast_model.value.predict(_hash_normalized_words(batch["text"]))
        return {"key": batch["key"], "language": batch["language"], "score": scores}

    texts = docs.select(_key(), struct("lang").alias("language"), "text")
    schema = f"key {ROW_KEY}, language STRUCT<lang: STRING>, score DOUBLE"
    return map_texts(texts, score_batch, schema).withColumn("doc_id", col("key.doc_id"))


def calibrate_thresholds(
    labelled: DataFrame, regularization: float = 10.0
) -> DataFrame:
    """Return the ``(language, threshold)`` that minimizes errors on ``(language, score, toxic)``.

    Each unit of distance from the default threshold is penalized by ``regularization`` errors, so
    languages with few labels stay close to the default.
    """
    score_bin = least(floor(col("score") * N_BINS), lit(N_BINS - 1)).alias("bin")
    # Raising the threshold past a bin removes its false positives and adds its false negatives.
    error_delta = F.sum(2 * col("toxic") - 1).alias("change")
    bins = labelled.groupBy("language", score_bin).agg(error_delta)
    grid = (
        bins.select("language")
        .distinct()
        .withColumn("bin", explode(lit([*range(N_BINS)])))
    )
    lower_bins = (
        Window.partitionBy("language")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    threshold = col("bin") / N_BINS
    cost = ifnull(F.sum("change").over(lower_bins), lit(0))
    cost += regularization * F.abs(threshold - DEFAULT_THRESHOLD)
    candidates = grid.join(bins, ["language", "bin"], "left").withColumn("cost", cost)
    best_threshold = min_by(threshold, struct("cost", "bin")).alias("threshold")
    return candidates.filter("bin > 0").groupBy("language").agg(best_threshold)


def _key() -> Column:
    return row_key("text", "lang").alias("key")


def _hash_normalized_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), OTHER_SEPARATORS, " ")
    return hash_words(normalized, ASCII_SEPARATORS)


def _sample_class(class_rows: DataFrame, sample: TrainingSampleLimits) -> DataFrame:
    byte_limit = sample.max_bytes // 2
    hashed = class_rows.withColumn("draw", xxhash64(lit(sample.seed), "doc_id"))
    candidates = (
        hashed.filter(col("bytes") <= byte_limit)
        .orderBy("draw")
        .limit(sample.max_texts // 2)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled = candidates.withColumn("used", cumulative_bytes).filter(
        col("used") <= byte_limit
    )
    return sampled.select("key", "draw", "toxic")


def _deduplicate_examples(examples: list[tuple]) -> tuple[list[np.ndarray], np.ndarray]:
    """Drop near duplicates within each class, so their words do not all appear discriminative."""
    texts, labels, seen = [], [], (set(), set())
    for _, label, hash_bytes in examples:
        hashes = np.frombuffer(hash_bytes, np.uint64)
        width = max(1, min(SKETCH_SHINGLE_WORDS, len(hashes)))
        sketch = set(np.sort(hash_shingles(hashes, width))[:SKETCH_SIZE].tolist())
        if not sketch or 2 * len(sketch & seen[label]) < len(sketch):
            texts.append(hashes)
            labels.append(label)
        seen[label].update(sketch)
    return texts, np.array(labels, np.int64)
