"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return the ``documents`` schema; extra input
columns are dropped to avoid name collisions. Each stage documents how it handles nulls, empty
texts, ties and duplicate rows. All stages accept an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pagehop.llm.corpus import DOCUMENT_COLUMNS, read_documents
from pagehop.llm.personal_data import redact_personal_data
from pagehop.llm.queries import toxicity_training_labels, training_mix
from pagehop.llm.simhash import drop_near_duplicates
from pagehop.llm.tokenizing import Tokenizer
from pagehop.llm.toxicity import drop_toxic
from pagehop.session import build_session
from pagehop.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    temporary_tables,
)
from pagehop.sources.versions import VersionedFolder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score at or above their language's toxicity threshold.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), toxicity_training_labels(spark, sf_dir)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash cluster.

    Identical rows are also deduplicated. Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs.select(*DOCUMENT_COLUMNS))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, preserving its id, to match the source weights.

    A null source is treated as its own source, null text counts as zero words, and duplicate rows
    are sampled identically.
    """
    return training_mix(docs).apply(docs.select(*DOCUMENT_COLUMNS))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``(doc_id, lang, source, token_ids, n_tokens)``.

    Token ids are verified by decoding them. Null or empty text produces no tokens.
    """
    texts_df = docs.select("doc_id", "lang", "source", "text")
    encoded_df = Tokenizer.load(spark).encode(texts_df, verify=True)
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


@materialize_and_clean_up
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared folder."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a data folder and replace the result in an output folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_tables():
        print(
            VersionedFolder(spark, args.output)
            .write_table(run(spark, args.data_dir))
            .path
        )


if __name__ == "__main__":
    main()
