"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

import hashlib
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pagehop.llm.batches import split_by_size, prepare_workers
from pagehop.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, parse_ranks
from pagehop.sources.filesystem import read_text

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The vocabulary is broadcast, so larger files are rejected.
MAX_VOCABULARY_BYTES = 32 * 2**20

# Batch size per codec call. Larger batches have more repeated words, each encoded only once.
BYTES_AT_ONCE, IDS_AT_ONCE = 2**22, 2**20

ArrayFunction = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary is broadcast to the executors."""

    codec: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` file, by default the multilingual one in ``$TOKENIZER_DIR``."""
        path = (
            path
            or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).absolute().as_uri()
        )
        contents = read_text(spark, path)
        if len(contents) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        prepare_workers(spark)
        return cls(
            spark.sparkContext.broadcast(BytePairCodec(parse_ranks(contents), pattern))
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column, without special tokens.

        Null and empty texts produce no ids. All rows, including duplicates, and all other columns
        are preserved. Long texts are not truncated, tied pairs merge left to right, and empty input
        returns no rows. With ``verify``, all ids are decoded and any mismatch fails the job.
        """
        codec = self.codec

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            if verify and not codec.value.decode(ids).equals(texts.cast(pa.binary())):
                raise ValueError(
                    "the vocabulary or its split pattern loses part of a text"
                )
            return ids

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream use.
        encode_udf = _make_text_udf(encode_batch, "ARRAY<INT>").asNondeterministic()
        return docs.withColumn("token_ids", encode_udf("text"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into binary ``decoded``, which is null for null or unknown ids."""
        codec = self.codec

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return _apply_in_slices(
                codec.value.decode, id_lists, id_lists.value_lengths(), IDS_AT_ONCE
            )

        return df.withColumn("decoded", decode("token_ids"))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids``, as in :meth:`encode`, and their ``decoded`` bytes."""
        codec = self.codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return _to_struct_array(token_ids=ids, decoded=codec.value.decode(ids))

        return _make_text_udf(
            encode_and_decode, "token_ids ARRAY<INT>, decoded BINARY"
        )(text)


def checksums(round_trip: Column) -> Column:
    """Return ``(n_tokens, ids_sha256, decoded_sha256)``, hashing ids as little-endian uint32.

    When applied directly to :meth:`Tokenizer.round_trip`, this runs in the same Python worker, so
    neither ids nor bytes pass through the JVM.
    """

    def sha256_hex(buffers: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(data).hexdigest() for data in buffers], pa.string()
        )

    @arrow_udf("n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")
    def digest(round_trips: pa.Array) -> pa.Array:
        id_lists, decoded = round_trips.flatten()
        return _to_struct_array(
            n_tokens=id_lists.value_lengths().cast(pa.int64()),
            ids_sha256=sha256_hex(
                ids.values.to_numpy().astype("<u4") for ids in id_lists
            ),
            decoded_sha256=sha256_hex(data.as_py() for data in decoded),
        )

    return digest.asNondeterministic()(round_trip)


def _to_struct_array(**fields: pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def _make_text_udf(
    func: ArrayFunction, return_type: str
) -> Callable[[Column | str], Column]:
    @arrow_udf(return_type)
    def tokenize(texts: pa.Array) -> pa.Array:
        return _apply_in_slices(
            func, texts.fill_null(""), pc.binary_length(texts), BYTES_AT_ONCE
        )

    return tokenize


def _apply_in_slices(
    func: ArrayFunction, values: pa.Array, sizes: pa.Array, limit: int
) -> pa.Array:
    results = [
        func(chunk)
        for chunk in split_by_size(values, sizes.fill_null(0).to_numpy(), limit)
    ]
    # Release memory that the pools would otherwise hold while results are concatenated and sent.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return pa.concat_arrays(results or [func(values)])
