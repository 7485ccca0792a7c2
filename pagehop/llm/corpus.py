"""Table readers and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

from pagehop.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

N_FOLDS = 5

ROW_KEY = "STRUCT<doc_id: BIGINT, digest: BIGINT>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``(doc_id, quality, toxic)``, for labelled documents only."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``(vec_id, embedding, ...)``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def in_fold(fold: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % N_FOLDS).eqNullSafe(fold)


def row_key(*content_cols: str) -> Column:
    """Build a key for joining results back to their source rows.

    The key pairs ``doc_id`` with a hash of the given columns, so it also works for null ids and
    for distinct rows with duplicate ids.
    """
    return struct("doc_id", xxhash64(*content_cols).alias("digest"))
