"""Score full documents with a GRU language model trained on the corpus.

After a short warm-up on a sample, each task trains a model replica on its own partition, and
Spark averages the replicas' weights (McDonald et al., 2010). Training runs for a single epoch.
"""

import math
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    ifnull,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pagehop.llm import gru
from pagehop.llm.adam import Adam, Weights
from pagehop.llm.batches import BATCH_BYTES, map_texts, iter_text_slices
from pagehop.llm.lexicon import SMOOTHING, Lexicon, count_tokens, split_tokens
from pagehop.operators.skew import join_skewed
from pagehop.sources.scratch import materialize_and_clean_up, materialize

WARM_UP_LANES = 64
WARM_UP_RATES = (0.02, 0.01, 0.004)
LEARNING_RATE = 0.003

# Number of tokens per sequence in the warm-up sample.
SEQUENCE_LENGTH = 256

SCORES_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE,
    unlisted ARRAY<STRING>"""


@dataclass(frozen=True)
class LanguageModel:
    """GRU weights, training token counts, and a broadcast lexicon summarising those counts."""

    weights: Weights
    counts: DataFrame
    lexicon: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        warm_up_tokens: int = 2**17,
        n_rounds: int = 2,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on ``(doc_id, text)`` in ``n_rounds`` disjoint splits, averaging after each.

        Null text is treated as empty, and duplicate rows are all counted. Token counts are
        independent of partitioning, but the weights vary slightly with it. Empty input returns an
        untrained model.
        """
        texts = docs.select("doc_id", "text").fillna({"text": ""})
        counts = materialize(count_tokens(texts))
        lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon.of(counts))
        weights = _warm_up(texts, lexicon, warm_up_tokens, seed)
        split_id = pmod(xxhash64(lit(seed), "doc_id"), lit(n_rounds))
        for round_index in range(n_rounds):
            weights = _train_and_average(
                texts.filter(split_id == round_index), lexicon, weights
            )
        return cls(weights, counts, lexicon)

    @materialize_and_clean_up
    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

        ``score`` is the log10 probability of the full text, including its end token.
        ``base_score`` is the same measure under a smoothed unigram baseline, and ``n_known`` counts
        the tokens seen in training. Null or empty text contains only the end token. Rows with null
        or duplicate ids are preserved, and columns other than ``doc_id`` and ``text`` are ignored.
        The hidden state is carried through the full text, regardless of length. Empty input
        returns no rows.
        """
        weights, lexicon = self.weights, self.lexicon

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"]} | _score_texts(
                weights, lexicon.value, batch["text"]
            )

        scored = map_texts(
            docs.select("doc_id", "text"), score_batch, SCORES_SCHEMA, BATCH_BYTES
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

        # Tokens missing from the lexicon were scored as unseen. Join their counts to correct this.
        unlisted = scored.select("row", explode("unlisted").alias("token"))
        with_counts = join_skewed(
            unlisted, self.counts.select("token", "count"), "token", "left"
        )
        corrections = with_counts.groupBy("row").agg(
            count("count").alias("found"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
        )
        correction = ifnull("gain", lit(0.0))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + ifnull("found", lit(0))).alias("n_known"),
            lit(lexicon.value.n_tokens).cast("long").alias("train_tokens"),
            (col("base_score") + correction).alias("base_score"),
            (col("score") + correction).alias("score"),
        )


def _encode_texts(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    distinct, indices, _ = split_tokens(texts)
    return lexicon.symbols(distinct)[indices]


def _warm_up(texts: DataFrame, lexicon: Broadcast, n_tokens: int, seed: int) -> Weights:
    """Pretrain on a sample, since averaging replicas only works from a shared initialisation."""

    def split_sequences(batch: pa.RecordBatch) -> dict:
        symbols = _encode_texts(lexicon.value, batch["text"])
        starts = range(0, len(symbols), SEQUENCE_LENGTH)
        return {
            "stretch": [
                symbols[start : start + SEQUENCE_LENGTH].tobytes() for start in starts
            ]
        }

    n_buckets = max(1, lexicon.value.n_tokens // (8 * n_tokens))
    sampled = texts.filter(pmod(xxhash64("doc_id", lit(seed)), lit(n_buckets)) == 0)
    sequences = (
        map_texts(sampled, split_sequences, "stretch BINARY")
        .distinct()
        .orderBy(xxhash64("stretch"))
    )
    sample = b"".join(
        row[0] for row in sequences.take(math.ceil(n_tokens / SEQUENCE_LENGTH))
    )

    weights = gru.init_weights(lexicon.value.symbol_counts, seed)
    optimiser = Adam(weights)
    for learning_rate in WARM_UP_RATES:
        gru.train(
            weights,
            optimiser,
            np.frombuffer(sample, np.int16),
            WARM_UP_LANES,
            learning_rate,
        )
    return weights


def _train_and_average(
    texts: DataFrame, lexicon: Broadcast, initial: Weights
) -> Weights:
    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = deepcopy(initial), 0
        optimiser = Adam(weights)
        for batch in iter_text_slices(batches, BATCH_BYTES):
            symbols = _encode_texts(lexicon.value, batch["text"])
            gru.train(weights, optimiser, symbols, gru.MAX_LANES, LEARNING_RATE)
            n_tokens += len(symbols)
        if n_tokens:
            flat_weights = np.concatenate([param.ravel() for param in weights.values()])
            yield pa.record_batch({"n_tokens": [n_tokens], "weights": [flat_weights]})

    replicas = texts.select("text").mapInArrow(
        train_replica, "n_tokens BIGINT, weights ARRAY<FLOAT>"
    )
    mean_weights = (
        replicas.selectExpr("n_tokens", "posexplode(weights) AS (place, weight)")
        .groupBy("place")
        .agg(expr("sum(double(weight) * n_tokens) / sum(n_tokens) AS weight"))
        .toArrow()
    )
    if not mean_weights.num_rows:
        return initial
    flat_weights = mean_weights.sort_by("place")["weight"].to_numpy().astype(np.float32)
    params = np.split(
        flat_weights, np.cumsum([param.size for param in initial.values()])[:-1]
    )
    return {
        name: param.reshape(initial[name].shape)
        for name, param in zip(initial, params, strict=True)
    }


def _score_texts(weights: Weights, lexicon: Lexicon, texts: pa.Array) -> dict:
    distinct, indices, offsets = split_tokens(texts)
    symbols = lexicon.symbols(distinct)
    counts = lexicon.listed_counts(distinct)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1], dtype=np.float64)

    log_counts = np.log10(counts + SMOOTHING)
    log_total = math.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
    log_prob_given_symbol = log_counts - np.log10(lexicon.symbol_counts[symbols])
    symbol_scores = sum_per_text(
        gru.log_probabilities(weights, symbols[indices])
    ) / math.log(10)
    unlisted = np.flatnonzero((counts == 0)[indices])
    unlisted_offsets = np.searchsorted(unlisted, offsets)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - unlisted_offsets),
        "base_score": sum_per_text((log_counts - log_total)[indices]),
        "score": symbol_scores + sum_per_text(log_prob_given_symbol[indices]),
        "unlisted": pa.ListArray.from_arrays(
            unlisted_offsets, distinct.take(indices[unlisted])
        ),
    }
