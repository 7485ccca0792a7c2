"""Predefined jobs that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pagehop.llm.corpus import in_fold, read_documents, read_embeddings, read_labels
from pagehop.llm.exact_search import top_inner_products
from pagehop.llm.language_model import LanguageModel
from pagehop.llm.mentions import FORMATS
from pagehop.llm.mixing import MixPlan, plan_mix
from pagehop.llm.nearest import nearest_neighbors
from pagehop.llm.passages import find_repeated_passages
from pagehop.llm.personal_data import find_personal_data
from pagehop.llm.simhash import near_duplicate_groups
from pagehop.llm.tokenizing import Tokenizer, checksums
from pagehop.llm.toxicity import flag_toxic

# The folds (one fifth of the documents each) held out from training to evaluate the two models.
TOXICITY_HELD_OUT, LANGUAGE_HELD_OUT = 0, 1


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity classifier's training labels, excluding the held-out fold."""
    return read_labels(spark, data_dir).filter(~in_fold(TOXICITY_HELD_OUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, thresholded at 0.5 (``predicted``) and per language (``rejected``)."""
    flags = flag_toxic(
        read_documents(spark, data_dir), toxicity_training_labels(spark, data_dir)
    )
    return flags.select(
        "doc_id",
        in_fold(TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the five others with the highest quantised inner product."""
    vectors = read_embeddings(spark, data_dir)
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256.0
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten nearest neighbors for every 100th embedding using vantage-point trees."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans as ``kind:start:end``, with counts by kind.

    ``base_sha256`` covers the kinds with a fixed format, which do not depend on other documents.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        sha2(format_spans(filter_spans(*FORMATS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    digests = checksums(Tokenizer.load(spark, vocabulary).round_trip("text")).alias(
        "digests"
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, weighted 3:1:2, with at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`training_mix` takes from each document."""
    return training_mix(read_documents(spark, data_dir)).allocation()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passage of 50 words or more that repeats an earlier document, with its source."""
    return find_repeated_passages(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a unigram model."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_HELD_OUT)
    scores = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
