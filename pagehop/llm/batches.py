"""Apply Python functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagehop.sources.shipping import ship_package

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 * 2**20

# Bytes of text processed per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2**19

# Either a mapping of column names to values or an iterable of row tuples.
BatchOutput = Mapping[str, object] | Iterable[tuple]

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch size limit if it is not configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def split_by_size(batch: Rows, row_sizes: np.ndarray, max_size: int) -> Iterator[Rows]:
    """Split a batch on row boundaries into slices that exceed ``max_size`` by at most one row."""
    slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // max_size
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` of ``text`` each, without splitting any text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_by_size(batch, lengths, max_bytes)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], BatchOutput],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Fill null ``text`` values with empty strings and apply ``batch_fn`` to each batch slice."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_text_slices(batches, max_bytes):
            output = batch_fn(batch_slice)
            if isinstance(output, Mapping):
                yield pa.RecordBatch.from_pydict(output, arrow_schema)
            else:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(output), pa.struct(arrow_schema))
                )

    return df.fillna({"text": ""}).mapInArrow(process_batches, schema)


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over the selected columns of a batch as row tuples of Python values."""
    return zip(*(batch[name].to_pylist() for name in columns), strict=True)
