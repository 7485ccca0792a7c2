"""Utilities for rewriting the text spans flagged by an operator."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when

from pagehop.llm.batches import prepare_workers
from pagehop.operators.skew import join_skewed


def rewrite_texts(
    docs: DataFrame,
    join_key: Column,
    edits: DataFrame,
    rewrite: Callable[[str, list[dict]], str],
) -> DataFrame:
    """Set ``text`` to ``rewrite(text, edits)`` where ``join_key`` matches a ``(key, edits)`` row.

    ``n_chars`` is updated if present. Other rows and columns are unchanged.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), edit_lists.to_pylist(), strict=True)
        return pa.array(
            [text and rewrite(text, doc_edits) for text, doc_edits in pairs],
            pa.string(),
        )

    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    # Only send texts that have edits to the Python worker.
    text_to_edit = when(col("edits").isNotNull(), col("row.text"))
    joined = join_skewed(keyed_docs, edits, "key", "left").withColumn(
        "new", apply_edits(text_to_edit, "edits")
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return joined.select(row.alias("row")).select("row.*")


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` spans. Overlaps merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
