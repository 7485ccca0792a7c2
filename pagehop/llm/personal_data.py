"""Detect and redact personal data (PII) using bootstrapped contextual extraction.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around them
are patterns, and patterns and the values they surround form a bipartite graph. A pattern whose
values are mostly personal data is trusted, its other values are labeled as personal data too, and
these in turn provide evidence for more patterns (after Agichtein and Gravano, "Snowball", 2000).

Texts are scanned once. The iterations join only the graph, whose edges are deduplicated.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from pagehop.llm.batches import map_texts
from pagehop.llm.corpus import ROW_KEY, row_key
from pagehop.llm.mentions import find_mentions
from pagehop.llm.spans import replace_spans, rewrite_texts
from pagehop.operators.skew import join_skewed
from pagehop.sources.scratch import materialize_and_clean_up, materialize

DISCOVERED_KIND = "identifier"

MENTIONS_SCHEMA = f"""key {ROW_KEY}, mentions ARRAY<STRUCT<
    kind: STRING, start: INT, end: INT, value: STRING, patterns: ARRAY<STRING>>>"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern confidence settings and limits on propagation from the seeds.

    A pattern's confidence is the total confidence of its distinct values divided by their count
    plus ``doubt``, a smoothing term that discounts a few chance seed matches. A seed has confidence
    1, and a discovered value has ``decay`` times that of its best pattern. ``iterations`` limits
    the number of steps from a seed to prevent semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95
    iterations: int = 3


@materialize_and_clean_up
def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``(doc_id, spans, key)`` with the personal data in each ``(doc_id, text)`` row.

    ``spans`` lists ``(kind, start, end)`` in code points, end exclusive: first ``email``, ``ip``,
    ``card`` and ``phone``, which may overlap each other, then the discovered ``identifier`` spans.
    Each kind is sorted by start. Every occurrence of a discovered value is marked. A null or empty
    text has no spans, rows with null or duplicate ids are preserved, and other columns are ignored.
    Long texts are scanned in full, ``min_confidence`` is inclusive, and empty input produces empty
    output.
    """
    texts = docs.select(row_key("text").alias("key"), "text")
    scanned = materialize(map_texts(texts, _scan_mentions, MENTIONS_SCHEMA))
    mentions = scanned.select("key", inline("mentions"))
    discovered = discover_identifiers(mentions, settings).select("value")

    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    matched = join_skewed(
        mentions.filter("kind IS NULL"), discovered, "value", "left_semi"
    )
    discovered_spans = materialize(
        matched.groupBy("key").agg(sort_array(collect_set(span)).alias("added"))
    )
    seed_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: mention.dropFields("value", "patterns"),
    )
    spans = concat(seed_spans, coalesce("added", array())).alias("spans")
    return join_skewed(scanned, discovered_spans, "key", "left").select(
        "key.doc_id", spans, "key"
    )


def redact_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Only ``text`` and ``n_chars`` of the affected rows change.
    """

    def redact(text: str, spans: list[dict]) -> str:
        replacements = (
            (span["start"], span["end"], f"[{span['kind'].upper()}]") for span in spans
        )
        return replace_spans(text, replacements)

    detections = find_personal_data(docs, settings).filter(size("spans") > 0)
    edits = materialize(detections.selectExpr("key", "spans AS edits").distinct())
    return rewrite_texts(docs, row_key("text"), edits, redact)


def discover_identifiers(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return ``(value, confidence)`` for the seeds and all values matched by trusted patterns."""
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.filter("kind IS NOT NULL").select(
        "value", lit(1.0).alias("confidence")
    )
    known = materialize(seeds.distinct())
    n_known = known.count()
    for _ in range(settings.iterations):
        patterns = materialize(find_trusted_patterns(edges, known, settings))
        inferred = join_skewed(edges, patterns, "pattern").select(
            "value", (settings.decay * col("confidence")).alias("confidence")
        )
        by_value = known.unionByName(inferred).groupBy("value")
        known = materialize(by_value.agg(F.max("confidence").alias("confidence")))
        n_before, n_known = n_known, known.count()
        if n_known == n_before:
            break
    return known


def find_trusted_patterns(
    edges: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return ``(pattern, confidence)`` for the patterns that meet ``min_confidence``.

    Expects distinct ``(value, pattern)`` rows in ``edges`` and ``(value, confidence)`` in ``known``.
    """
    # Decimal sums are order-independent, so the result is deterministic at the threshold.
    support = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
    confidence = (support / (count("*") + settings.doubt)).alias("confidence")
    scored = (
        join_skewed(edges, known, "value", "left").groupBy("pattern").agg(confidence)
    )
    return scored.filter(col("confidence") >= settings.min_confidence)


def _scan_mentions(batch: pa.RecordBatch) -> dict:
    return {
        "key": batch["key"],
        "mentions": list(map(find_mentions, batch["text"].to_pylist())),
    }
