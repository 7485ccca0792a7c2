"""Pack small records for shuffling, since per-row overhead would exceed their processing cost."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PACKS_SCHEMA = "bucket BIGINT, records BINARY"

# Length of the pack header, which stores the uncompressed size of the records.
SIZE_BYTES = 4


def pack(records: np.ndarray, hashes: np.ndarray, n_buckets: int) -> dict:
    """Bucket records by hash and return ``PACKS_SCHEMA`` columns, one row per non-empty bucket."""
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    parts = np.split(records.take(order), starts)[1:]
    return {
        "bucket": bucket_ids.astype(np.int64),
        "records": [_compress(part) for part in parts],
    }


def _compress(records: np.ndarray) -> bytes:
    """Transpose records into byte planes, where ids and positions vary little, then compress."""
    planes = records.view(np.uint8).reshape(len(records), -1).T.tobytes()
    return len(planes).to_bytes(SIZE_BYTES) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(packed: bytes, record_dtype: np.dtype) -> bytes:
    planes = pa.decompress(
        packed[SIZE_BYTES:], int.from_bytes(packed[:SIZE_BYTES]), "zstd"
    )
    return (
        np.frombuffer(planes, np.uint8).reshape(record_dtype.itemsize, -1).T.tobytes()
    )


def map_buckets(
    packs: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Unpack each bucket's records and apply ``func``, which must return a dict of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(bucket: pa.Table) -> pa.Table:
        parts = (
            _decompress(packed, record_dtype)
            for packed in bucket["records"].to_pylist()
        )
        records = np.frombuffer(b"".join(parts), record_dtype)
        return pa.Table.from_pydict(func(records), arrow_schema)

    return packs.groupBy("bucket").applyInArrow(process_bucket, schema)
