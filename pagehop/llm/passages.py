"""Substring deduplication: find and remove passages that repeat an earlier document.

1. Compute compact windows over each text's shingles, using several hash functions.
2. Link every window to the earliest one with the same min-hash, so a passage in a million
   documents produces a million links instead of all pairs.
3. Use an interval join to find ranges that enough hash functions link to the same source location.
4. Verify these candidates against the words at the source location.
5. The earliest document may contain only a fragment and mask the real source. Where no passage
   covers a whole window, compare the subsequences of all windows with its min-hash exactly.
6. A less similar variant can mask the source of an edited copy in the same way. If a window is
   still uncovered but earlier documents contain enough of its shingles, verify it against the other
   distinct segments with its min-hash, earliest first, until it is covered or none remain.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagehop.llm.alignment import find_dense_ranges, find_overlaps, find_similar_ranges
from pagehop.llm.arrays import lengths_to_offsets, local_positions, hash_uint64
from pagehop.llm.batches import SLICE_BYTES, map_texts, iter_rows, iter_text_slices
from pagehop.llm.compact_windows import compact_windows
from pagehop.llm.packs import PACKS_SCHEMA, map_buckets, pack
from pagehop.llm.spans import replace_spans, rewrite_texts
from pagehop.llm.words import Words, hash_shingles, hash_words, utf8_bytes, word_offsets
from pagehop.operators.numbering import number_rows
from pagehop.operators.skew import (
    HotKeys,
    join_skewed,
    measure_size,
    get_shuffle_partitions,
)
from pagehop.sources.scratch import (
    bucketed_table,
    materialize_and_clean_up,
    materialize,
)

WINDOWS_SCHEMA = (
    "signature BIGINT, doc_id BIGINT, center INT, first INT, last INT, primary BOOLEAN"
)
LINKS = (
    f"{WINDOWS_SCHEMA}, source STRUCT<doc_id BIGINT, center INT, first INT, last INT>"
)
PASSAGES_SCHEMA = """doc_id BIGINT, start_word INT, end_word INT, source_doc_id BIGINT,
    source_start_word INT, source_end_word INT, similarity DOUBLE"""
SEGMENTS_SCHEMA = """signature BIGINT, doc_id BIGINT, center INT, origin INT, words BINARY,
    wanted ARRAY<INT>"""

# Fetch sources in blocks of this many words to avoid shuffling a long text for a short passage.
BLOCK_WORDS = 128

# Sample one in this many documents to detect hot signatures. This only affects load balancing.
SAMPLING_INTERVAL = 50

# Segments per side of a tile, the unit in which segments with the same signature are compared.
TILE_SIZE = 512

# Each pass multiplies the number of source segments searched for a window by this factor.
PASS_GROWTH_FACTOR = 8

# Approximate number of segments, and approximate maximum number of shingles, processed at once.
STRETCHES_PER_BUCKET = 4000
SHINGLES_PER_BUCKET = 2_000_000

# Approximate number of windows linked at once.
WINDOWS_PER_BUCKET = 500_000

# Approximate maximum text size per bucket. Each bucket is joined by a single task.
TEXT_BYTES_PER_BUCKET = 2**26

# Bytes of text whose shingles or windows are packed together.
PACKED_TEXT_BYTES = 2**21

OCCURRENCE_DTYPE = np.dtype(
    [
        ("shingle", "u8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("open", "?"),
        ("seen", "?"),
    ]
)
EXTENT_FIELDS = [("doc_id", "i8"), ("center", "i4"), ("first", "i4"), ("last", "i4")]
WINDOW_DTYPE = np.dtype([("signature", "i8"), *EXTENT_FIELDS, ("primary", "?")])
POSITION_DTYPE = np.dtype([("doc_id", "i8"), ("position", "i4")])


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and min-hash settings for the repeated passage search.

    With the defaults, a single subsequence at similarity 0.8 becomes a candidate with probability
    0.97. A longer passage has many subsequences, each of which can become a candidate.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if not 1 <= self.min_agreeing <= self.n_hashes:
            raise ValueError("min_agreeing must be from 1 to n_hashes")

    @property
    def span(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """Number of extra words compared on each side of a window, to match past boundary edits."""
        return int((1 - self.similarity) * self.span) + 1


@materialize_and_clean_up
def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find the passages in ``(doc_id, text)`` rows that repeat a document with a smaller id.

    Each row has both locations, as zero-based, end-exclusive word ranges, and the Jaccard
    similarity of their shingles; see ``PASSAGES_SCHEMA``. Words are split on ASCII whitespace, and
    A to Z are lowercased. Passages may overlap. Every run of ``min_words`` words that appears
    verbatim in an earlier document is covered, so :func:`remove_passages` removes all of it.

    Null, empty and short texts and rows with a null id have no passages. Duplicate ids use their
    lexicographically smallest text, long texts are searched in full, and the similarity threshold
    is inclusive. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    min_buckets = measure_size(docs).n_bytes // TEXT_BYTES_PER_BUCKET
    n_buckets = max(min_buckets, get_shuffle_partitions(docs.sparkSession))
    # Bucket texts and links by doc_id so that later joins only shuffle the lookup requests.
    with bucketed_table(
        _deduplicate_by_doc_id(docs, n_buckets), "doc_id", n_buckets
    ) as texts:
        partitioned_links = _link_windows(texts, search).repartition(
            n_buckets, "doc_id"
        )
        with bucketed_table(partitioned_links, "doc_id", n_buckets) as links:
            verified = _verify_candidates(
                texts, _find_candidates(links, search), search
            )
            known = verified.unionByName(
                _find_missed_exact_repeats(texts, links, verified, search)
            )
            return known.unionByName(
                _find_missed_near_repeats(texts, links, known, search)
            )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages from the rows with a matching ``doc_id``, keeping each first occurrence.

    All rows and columns are preserved. Only ``text``, which may become empty, and ``n_chars`` change.
    """

    def remove_ranges(text: str, ranges: list[dict]) -> str:
        starts = np.append(word_offsets(text)[0], len(text))
        char_ranges = (starts.take([*words.values()], mode="clip") for words in ranges)
        return replace_spans(text, [(start, end, "") for start, end in char_ranges])

    ranges = _collect_by_document(passages, "start_word", "end_word")
    return rewrite_texts(
        docs, col("doc_id"), materialize(ranges.toDF("key", "edits")), remove_ranges
    )


def _deduplicate_by_doc_id(docs: DataFrame, n_buckets: int) -> DataFrame:
    return (
        docs.repartition(n_buckets, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )


def _collect_by_document(df: DataFrame, *columns: str) -> DataFrame:
    """Group into ``(doc_id, items)``. Items are parts of one text, whose length bounds their count."""
    return df.groupBy("doc_id").agg(collect_list(struct(*columns)).alias("items"))


def _with_texts(texts: DataFrame, requests: DataFrame, *columns: str) -> DataFrame:
    """Return ``(doc_id, items, text)`` for the documents referenced in ``requests``."""
    return _collect_by_document(requests, *columns).join(texts.hint("merge"), "doc_id")


def _compute_windows(batch: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    words = hash_words(batch["text"])
    shingles = hash_shingles(words.hashes, search.shingle_words)
    n_shingles = np.diff(words.bounds) - search.shingle_words + 1
    parts = []
    for seed in range(search.n_hashes):
        hashes = hash_uint64(shingles, seed)
        doc_index, center, *starts = compact_windows(
            hashes, words.bounds, n_shingles, search.span
        )
        primary = np.full(len(doc_index), seed == 0)
        parts.append(
            (
                hashes[words.bounds[doc_index] + center],
                doc_index,
                center,
                *starts,
                primary,
            )
        )
    signature, doc_index, center, first, last, primary = map(
        np.concatenate, zip(*parts, strict=True)
    )
    extents = {
        "doc_id": batch["doc_id"].take(doc_index),
        "center": center,
        "first": first,
        "last": last,
    }
    return extents | {"signature": signature.view(np.int64), "primary": primary}


def _pack_windows(
    batch: pa.RecordBatch, search: PassageSearchConfig, hot: list, n_buckets: int
) -> dict:
    """Pack windows into buckets by signature, or by document if the signature is ``hot``."""
    parts = [
        _compute_windows(part, search)
        for part in iter_text_slices([batch], SLICE_BYTES)
    ]
    windows = np.empty(sum(len(part["center"]) for part in parts), WINDOW_DTYPE)
    for name in WINDOW_DTYPE.names:
        windows[name] = np.concatenate([part[name] for part in parts])
    bucket_keys = np.where(
        np.isin(windows["signature"], hot), windows["doc_id"], windows["signature"]
    )
    return pack(windows, hash_uint64(bucket_keys.view(np.uint64)), n_buckets)


def _link_bucket(windows: np.ndarray, hot: list) -> dict:
    """Link each non-earliest or ``hot`` window to the bucket's earliest with the same signature."""
    _, group, sizes = np.unique(
        windows["signature"], return_inverse=True, return_counts=True
    )
    windows = windows.compress((sizes[group] > 1) | np.isin(windows["signature"], hot))
    windows = windows.take(
        np.lexsort([windows[key] for key in ("center", "doc_id", "signature")])
    )
    earliest = np.searchsorted(windows["signature"], windows["signature"])
    keep_mask = (earliest != np.arange(len(windows))) | np.isin(
        windows["signature"], hot
    )
    linked = windows.compress(keep_mask)
    sources = windows.take(earliest[keep_mask])
    fields = [*dict(EXTENT_FIELDS)]
    source = pa.StructArray.from_arrays(
        [sources[name].copy() for name in fields], fields
    )
    return {name: linked[name].copy() for name in WINDOW_DTYPE.names} | {
        "source": source
    }


def _link_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return all but the earliest window per signature, with the earliest as their ``source``."""
    compute_windows = partial(_compute_windows, search=search)
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(SAMPLING_INTERVAL)) == 0)
    signatures = materialize(
        map_texts(sample, compute_windows, WINDOWS_SCHEMA).select("signature")
    )
    hot = HotKeys.find(signatures, ["signature"])

    hot_signatures = [
        row[0] for row in signatures.filter(hot.is_hot()).distinct().collect()
    ]
    n_buckets = _choose_bucket_count(
        texts, signatures.count() * SAMPLING_INTERVAL // WINDOWS_PER_BUCKET
    )
    pack_windows = partial(
        _pack_windows, search=search, hot=hot_signatures, n_buckets=n_buckets
    )
    packs = map_texts(texts, pack_windows, PACKS_SCHEMA, PACKED_TEXT_BYTES)
    links = materialize(
        map_buckets(
            packs, WINDOW_DTYPE, partial(_link_bucket, hot=hot_signatures), LINKS
        )
    )
    if not hot:
        return links
    # At most two hot signatures per partition, each of which has an earliest window per bucket.
    hot_sources = (
        links.filter(hot.is_hot())
        .groupBy("signature")
        .agg(F.min("source").alias("leader"))
    )
    links = links.join(broadcast(materialize(hot_sources)), "signature", "left")
    links = links.withColumn("source", coalesce("leader", "source")).drop("leader")
    return links.filter(col("source") != struct(*dict(EXTENT_FIELDS)))


def _assign_islands(
    df: DataFrame, group_keys: list[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Assign one ``island`` id to consecutive ranges in a group that are at most ``max_gap`` apart."""
    window_spec = Window.partitionBy(*group_keys).orderBy(start)
    flagged = df.withColumn("opens", col(start) - lag(end).over(window_spec) > max_gap)
    return flagged.withColumn("island", count_if("opens").over(window_spec)).drop(
        "opens"
    )


def _find_candidates(links: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Run a sweep-line interval join over the windows that link two texts at a similar shift.

    The windows of one hash function never overlap, so the number of intervals at a position is the
    number of hash functions that agree there.
    """
    pair_keys = ["doc_id", "source_doc_id"]
    shifted = links.filter("doc_id != source.doc_id").selectExpr(
        "doc_id",
        "source.doc_id AS source_doc_id",
        "source.center - center AS shift",
        "first",
        "last",
    )
    endpoints = _assign_islands(
        shifted, pair_keys, "shift", "shift", search.span
    ).selectExpr(
        *pair_keys,
        "island AS band",
        "shift",
        "stack(2, first, 1, last + 1, -1) AS (position, change)",
    )
    sweep = Window.partitionBy(*pair_keys, "band").orderBy(
        "position", "change", "shift"
    )
    intervals = endpoints.withColumns(
        {"agreeing": F.sum("change").over(sweep), "until": lead("position").over(sweep)}
    ).filter(f"agreeing >= {search.min_agreeing} AND until > position")
    return (
        _assign_islands(
            intervals, [*pair_keys, "band"], "position", "until", search.span
        )
        .groupBy(*pair_keys, "band", "island")
        .agg(
            F.min("position").alias("start"),
            (F.max("until") - 1 + search.min_words).alias("end"),
            F.min("shift").alias("min_shift"),
            F.max("shift").alias("max_shift"),
        )
    )


@materialize_and_clean_up
def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Join each candidate to its source blocks and compare them with the candidate's text."""

    def block_index(position_expr: str) -> Column:
        return expr(f"int(greatest({position_expr}, 0) DIV {BLOCK_WORDS})")

    block_range = sequence(
        block_index("start + min_shift"), block_index("end + max_shift - 1")
    )
    candidate_blocks = materialize(candidates.withColumn("block", explode(block_range)))
    requests = candidate_blocks.selectExpr(
        "source_doc_id AS doc_id", "block"
    ).distinct()
    schema = "source_doc_id BIGINT, block INT, words BINARY"
    blocks = materialize(
        map_texts(_with_texts(texts, requests, "block"), _extract_blocks, schema)
    )
    joined = join_skewed(candidate_blocks, blocks, ["source_doc_id", "block"])
    fields = "source_doc_id", "start", "end", "min_shift", "block", "words"
    return map_texts(
        _with_texts(texts, joined, *fields),
        partial(_align_candidates, search=search),
        PASSAGES_SCHEMA,
    )


def _extract_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    words = hash_words(batch["text"])
    for index, (doc_id, items) in enumerate(iter_rows(batch, "doc_id", "items")):
        word_hashes = words.of(index).astype(np.uint32)
        for block in (item["block"] for item in items):
            yield doc_id, block, word_hashes[
                block * BLOCK_WORDS : (block + 1) * BLOCK_WORDS
            ].tobytes()


def _align_candidates(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[tuple]:
    def to_shingles(hashes: np.ndarray) -> np.ndarray:
        return hash_shingles(
            hashes.astype(np.uint32).astype(np.uint64), search.shingle_words
        )

    words = hash_words(batch["text"])
    tail = search.shingle_words - 1
    for index, (doc_id, items) in enumerate(iter_rows(batch, "doc_id", "items")):
        doc_shingles = to_shingles(words.of(index))
        candidates = {}
        for *candidate, block, packed in sorted(tuple(item.values()) for item in items):
            candidates.setdefault(tuple(candidate), {})[block] = packed
        for (source_id, start, end, shift), blocks in candidates.items():
            origin = min(blocks) * BLOCK_WORDS
            source_shingles = to_shingles(
                np.frombuffer(b"".join(blocks.values()), np.uint32)
            )
            alignment_args = (
                doc_shingles[start : end - tail],
                source_shingles,
                start + shift - origin,
            )
            for match in find_similar_ranges(
                *alignment_args, search.span, search.similarity
            ):
                doc_range = start + match.start, start + match.end + tail
                source_range = (
                    origin + match.source_start,
                    origin + match.source_end + tail,
                )
                yield doc_id, *doc_range, source_id, *source_range, match.similarity


@materialize_and_clean_up
def _find_missed_exact_repeats(
    texts: DataFrame, links: DataFrame, verified: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find exact repeats in the first hash function's windows that no passage fully covers."""
    windows = _find_uncovered_windows(links.filter("primary"), verified, search)
    window_texts = _with_texts(texts, windows, "signature", "first", "last", "open")
    schema = "signature INT, digest BIGINT, doc_id BIGINT, start INT, open BOOLEAN"
    runs = materialize(
        map_texts(window_texts, partial(_hash_subsequences, search=search), schema)
    )

    repeats = _with_earliest_source(runs).filter("open AND doc_id != source.doc_id")
    shifted = repeats.selectExpr(
        "doc_id",
        "source.doc_id AS source_doc_id",
        "source.start - start AS shift",
        "start",
    )
    passages = _collect_by_document(verified, "start_word", "end_word")
    joined = _merge_runs_into_passages(shifted, search.min_words).join(
        passages, "doc_id", "left"
    )
    is_contained = "p -> p.start_word <= start_word AND end_word <= p.end_word"
    return joined.filter(f"items IS NULL OR NOT exists(items, {is_contained})").drop(
        "items"
    )


def _with_earliest_source(runs: DataFrame) -> DataFrame:
    """Add the earliest identical run as ``source``, with one shuffle or, for hot keys, a broadcast."""
    keys = ["signature", "digest"]
    earliest = F.min(struct("doc_id", "start"))
    hot = HotKeys.find(runs, keys)
    regular_runs = runs.filter(~hot.is_hot()).withColumn(
        "source", earliest.over(Window.partitionBy(*keys))
    )
    if not hot:
        return regular_runs
    hot_runs = runs.filter(hot.is_hot())
    hot_sources = materialize(hot_runs.groupBy(*keys).agg(earliest.alias("source")))
    return regular_runs.unionByName(hot_runs.join(broadcast(hot_sources), keys))


def _merge_runs_into_passages(runs: DataFrame, length: int) -> DataFrame:
    """Merge overlapping or adjacent runs, and drop passages covered by two others."""
    diagonal_keys = ["doc_id", "source_doc_id", "shift"]
    islands = _assign_islands(runs, diagonal_keys, "start", "start", length).groupBy(
        *diagonal_keys, "island"
    )
    merged = islands.agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("end")
    )
    passage = """struct(doc_id, start AS start_word, end AS end_word, source_doc_id,
        start + shift AS source_start_word, end + shift AS source_end_word, 1D AS similarity)"""
    # Passages whose starts differ by less than the minimum length always overlap.
    outermost = (
        f"min_by({passage}, struct({order}))"
        for order in ("start, -end", "-end, start")
    )
    start_bins = merged.groupBy("doc_id", expr(f"start DIV {length}"))
    pruned = start_bins.agg(
        array_distinct(array(*map(expr, outermost))).alias("passages")
    )
    return pruned.select(inline("passages"))


def _hash_subsequences(batch: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    words = hash_words(batch["text"])
    windows = batch["items"].flatten()
    first, last = (windows.field(name).to_numpy() for name in ("first", "last"))
    window_index = np.repeat(np.arange(len(windows)), last - first + 1)
    doc_index = np.repeat(np.arange(batch.num_rows), batch["items"].value_lengths())[
        window_index
    ]
    start = first[window_index] + local_positions(last - first + 1)
    digests = hash_shingles(words.hashes, search.min_words).view(np.int64)
    return {
        "signature": windows.field("signature")
        .to_numpy()
        .astype(np.int32)[window_index],
        "digest": digests[words.bounds[doc_index] + start],
        "doc_id": batch["doc_id"].take(doc_index),
        "start": start,
        "open": windows.field("open").take(window_index),
    }


def _find_missed_near_repeats(
    texts: DataFrame, links: DataFrame, known: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages for uncovered words in any earlier document that shares a window's signature."""
    windows = materialize(_find_uncovered_windows(links, known, search))
    candidates = materialize(_find_candidate_windows(texts, windows, known, search))
    if candidates.isEmpty():
        return known.limit(0)
    signatures = materialize(candidates.select("signature").distinct())
    matching_windows = materialize(
        join_skewed(windows, signatures, "signature", "left_semi")
    )
    joined = matching_windows.join(
        candidates, ["signature", "doc_id", "center"], "left"
    )

    def load_segments(df: DataFrame) -> DataFrame:
        window_texts = _with_texts(
            texts, df, "signature", "center", "first", "last", "wanted"
        )
        return map_texts(
            window_texts, partial(_extract_segments, search=search), SEGMENTS_SCHEMA
        )

    counts = matching_windows.groupBy("signature").count()
    hot_signatures = materialize(
        counts.filter(col("count") > TILE_SIZE).select("signature")
    )
    regular_windows = join_skewed(
        joined, hot_signatures, "signature", "left_anti", keys_like=matching_windows
    )
    tiles = load_segments(regular_windows).withColumns(
        {"tile": col("signature"), "offered": lit(True)}
    )
    passages = materialize(_compare_segments(tiles, matching_windows.count(), search))
    if not hot_signatures.isEmpty():
        hot_windows = join_skewed(
            joined, hot_signatures, "signature", "left_semi", keys_like=matching_windows
        )
        passages = _add_hot_signature_passages(
            passages, materialize(load_segments(hot_windows)), search
        )
    return _drop_nested_passages(passages)


def _add_hot_signature_passages(
    passages: DataFrame, segments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add the passages for signatures that have too many segments to fit in one tile."""
    queries = segments.filter("wanted IS NOT NULL")
    earliest = F.min(struct("doc_id", "center", "origin")).alias("earliest")
    distinct = segments.groupBy("signature", "words").agg(earliest)
    distinct = materialize(distinct.select("signature", "words", "earliest.*"))
    numbered = number_rows(distinct, ["signature"], ["doc_id", "center"])
    sources = materialize(
        numbered.withColumn("column", expr(f"(position - 1) DIV {TILE_SIZE}"))
    )

    low, high = 0, 1
    while not (
        pass_sources := sources.filter(f"column >= {low} AND column < {high}")
    ).isEmpty():
        passages = passages.unionByName(
            materialize(_compare_in_tiles(queries, pass_sources, search))
        )
        queries = materialize(_remove_covered_words(queries, passages))
        if queries.isEmpty():
            break
        low, high = high, high * PASS_GROWTH_FACTOR
    return passages


def _find_uncovered_windows(
    links: DataFrame, known: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return linked windows no passage fully covers (``open``) and all that share their signatures."""
    start = col("first")
    end = col("last") + search.min_words
    is_covered = exists(
        coalesce("items", array()),
        lambda passage: (passage["start_word"] <= start) & (passage["end_word"] >= end),
    )
    flagged = links.join(
        _collect_by_document(known, "start_word", "end_word"), "doc_id", "left"
    )
    flagged = flagged.withColumn("open", expr("doc_id != source.doc_id") & ~is_covered)
    flagged = materialize(flagged.drop("items", "primary"))
    signatures = materialize(flagged.filter("open").select("signature").distinct())
    linked_windows = join_skewed(flagged, signatures, "signature", "left_semi")
    source_windows = linked_windows.selectExpr("signature", "source.*", "false AS open")
    return linked_windows.drop("source").unionByName(source_windows.distinct())


@materialize_and_clean_up
def _find_candidate_windows(
    texts: DataFrame, windows: DataFrame, known: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return ``(signature, doc_id, center, wanted)`` with the words a new passage could cover.

    A passage consists mostly of shingles that occur in earlier documents. This rules out the many
    windows that share only a common line, without any pairwise comparison.
    """
    window_texts = _with_texts(texts, windows, "first", "last", "open")
    max_shingles = windows.selectExpr(
        f"sum(last - first + {search.span + 2 * search.margin})"
    ).first()[0]
    n_buckets = _choose_bucket_count(
        windows, (max_shingles or 0) // SHINGLES_PER_BUCKET
    )
    pack_occurrences = partial(
        _pack_shingle_occurrences, search=search, n_buckets=n_buckets
    )
    shingles = map_texts(
        window_texts, pack_occurrences, PACKS_SCHEMA, PACKED_TEXT_BYTES
    )
    seen = map_buckets(
        shingles,
        OCCURRENCE_DTYPE,
        partial(_pack_seen_positions, n_buckets=n_buckets),
        PACKS_SCHEMA,
    )
    seen_by_doc = map_buckets(
        seen,
        POSITION_DTYPE,
        _group_positions_by_document,
        "doc_id BIGINT, seen ARRAY<INT>",
    )
    seen_by_doc = materialize(
        seen_by_doc.filter(F.size("seen") >= search.similarity * search.span)
    )

    uncovered = _collect_by_document(
        windows.filter("open"), "signature", "center", "first", "last"
    )
    passages = _collect_by_document(known, "start_word", "end_word").toDF(
        "doc_id", "passages"
    )
    schema = "signature BIGINT, doc_id BIGINT, center INT, wanted ARRAY<INT>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    joined = seen_by_doc.join(uncovered, "doc_id").join(passages, "doc_id", "left")
    return joined.mapInArrow(
        lambda batches: (
            _to_record_batch(_find_candidate_words(b, search), arrow_schema)
            for b in batches
        ),
        schema,
    )


def _choose_bucket_count(df: DataFrame, min_buckets: int) -> int:
    return max(min_buckets, 2 * get_shuffle_partitions(df.sparkSession))


def _to_record_batch(rows: Iterator[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the ``size`` positions, true inside any range. Ends must not exceed ``size``."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=size + 1) for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _segment_bounds(
    batch: pa.RecordBatch, bounds: np.ndarray, search: PassageSearchConfig
) -> tuple:
    """Return each window's document index and its segment's start and end word offsets in the batch."""
    first, last = (
        batch["items"].flatten().field(name).to_numpy() for name in ("first", "last")
    )
    doc_index = np.repeat(np.arange(batch.num_rows), batch["items"].value_lengths())
    start = bounds[doc_index] + np.maximum(first - search.margin, 0)
    end = np.minimum(
        bounds[doc_index] + last + search.min_words + search.margin,
        bounds[doc_index + 1],
    )
    return doc_index, start, end


def _pack_shingle_occurrences(
    batch: pa.RecordBatch, search: PassageSearchConfig, n_buckets: int
) -> dict:
    """Pack shingle occurrences. To avoid skew, only a batch's earliest are bucketed by shingle."""
    words = hash_words(batch["text"])
    shingles = hash_shingles(words.hashes, search.shingle_words)
    _, start, end = _segment_bounds(batch, words.bounds, search)
    end -= search.shingle_words - 1
    is_uncovered = batch["items"].flatten().field("open").to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(_range_mask(start, end, len(shingles)))
    doc_index = np.searchsorted(words.bounds, positions, "right") - 1
    records = np.empty(len(positions), OCCURRENCE_DTYPE)
    records["shingle"], records["doc_id"] = (
        shingles[positions],
        batch["doc_id"].to_numpy()[doc_index],
    )
    records["position"] = positions - words.bounds[doc_index]
    records["open"] = _range_mask(
        start[is_uncovered], end[is_uncovered], len(shingles)
    )[positions]
    records["seen"] = _has_earlier_occurrence(records)
    records = records.compress(records["open"] | ~records["seen"])
    bucket_keys = np.where(
        records["seen"],
        hash_uint64(records["doc_id"].astype(np.uint64)),
        records["shingle"],
    )
    return pack(records, bucket_keys, n_buckets)


def _has_earlier_occurrence(sightings: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose shingle also appears in a document with a smaller id."""
    distinct, shingle_index = np.unique(sightings["shingle"], return_inverse=True)
    ids = sightings["doc_id"].copy()
    earliest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(earliest, shingle_index, ids)
    return ids > earliest[shingle_index]


def _pack_seen_positions(sightings: np.ndarray, n_buckets: int) -> dict:
    seen = sightings.compress(
        sightings["open"] & (sightings["seen"] | _has_earlier_occurrence(sightings))
    )
    positions = seen[list(POSITION_DTYPE.names)].astype(POSITION_DTYPE)
    return pack(
        positions, hash_uint64(positions["doc_id"].astype(np.uint64)), n_buckets
    )


def _group_positions_by_document(places: np.ndarray) -> dict:
    ids, doc_index, sizes = np.unique(
        places["doc_id"], return_inverse=True, return_counts=True
    )
    positions = np.sort(doc_index << 32 | places["position"]).astype(np.int32)
    return {
        "doc_id": ids,
        "seen": pa.ListArray.from_arrays(lengths_to_offsets(sizes), positions),
    }


def _find_candidate_words(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[tuple]:
    for index, doc_id in enumerate(batch["doc_id"].to_pylist()):
        seen = batch["seen"][index].values.to_numpy()
        starts, ends = find_dense_ranges(seen, search.span, search.similarity)
        if not len(starts):
            continue
        ends += search.shingle_words - 1
        is_candidate = _range_mask(starts, ends, ends.max())
        for passage in batch["passages"][index].as_py() or ():
            is_candidate[passage["start_word"] : passage["end_word"]] = False
        if not len(positions := np.flatnonzero(is_candidate)):
            continue
        for window in batch["items"][index].as_py():
            low, high = positions.searchsorted(
                [window["first"], window["last"] + search.min_words]
            )
            if low < high:
                yield window["signature"], doc_id, window["center"], positions[
                    low:high
                ].tolist()


def _extract_segments(batch: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    words = hash_words(batch["text"])
    windows = batch["items"].flatten()
    doc_index, start, end = _segment_bounds(batch, words.bounds, search)
    packed = words.hashes.astype(np.uint32)
    return {
        "signature": windows.field("signature"),
        "doc_id": batch["doc_id"].take(doc_index),
        "center": windows.field("center"),
        "origin": start - words.bounds[doc_index],
        "words": [
            packed[low:high].tobytes() for low, high in zip(start, end, strict=True)
        ],
        "wanted": windows.field("wanted"),
    }


def _compare_in_tiles(
    queries: DataFrame, sources: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Compare every query segment with each tile ``column`` of sources that share its signature."""
    n_rows = queries.groupBy("signature").agg(
        ceil(count("*") / TILE_SIZE).alias("n_rows")
    )
    columns = sources.groupBy("signature").agg(collect_set("column").alias("columns"))
    grid = materialize(n_rows.join(columns, "signature"))
    left = join_skewed(queries, grid, "signature").selectExpr(
        *queries.columns,
        "pmod(xxhash64(doc_id, center), n_rows) AS row",
        "explode(columns) column",
    )
    right = join_skewed(sources, grid, "signature").selectExpr(
        *sources.columns, "explode(sequence(0, n_rows - 1)) AS row"
    )
    sides = left.withColumn("offered", lit(False)), right.withColumn(
        "offered", lit(True)
    )
    tiles = sides[0].unionByName(sides[1], allowMissingColumns=True)
    tiles = tiles.withColumn("tile", xxhash64("signature", "row", "column"))
    n_tiles = grid.selectExpr("sum(n_rows * size(columns))").first()[0] or 0
    return _compare_segments(tiles, 2 * TILE_SIZE * n_tiles, search)


def _compare_segments(
    segments: DataFrame, n_segments: int, search: PassageSearchConfig
) -> DataFrame:
    """Align query segments (with ``wanted`` words) to sources (``offered``) within each ``tile``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(PASSAGES_SCHEMA))

    def compare(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(_align_tiles(bucket, search), arrow_schema)]
        )

    n_buckets = _choose_bucket_count(segments, n_segments // STRETCHES_PER_BUCKET)
    df = segments.select(
        "tile", "doc_id", "center", "origin", "words", "wanted", "offered"
    )
    df = df.withColumn("bucket", pmod(xxhash64("tile"), lit(n_buckets)))
    return df.groupBy("bucket").applyInArrow(compare, PASSAGES_SCHEMA)


def _align_tiles(bucket: pa.Table, search: PassageSearchConfig) -> Iterator[tuple]:
    """Prefilter all tiles in a bucket at once, then align only the segments that could match."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "center")]
    )
    data, bounds = utf8_bytes(bucket["words"].combine_chunks())
    hashes = hash_shingles(data.view(np.uint32).astype(np.uint64), search.shingle_words)
    sizes = np.diff(bounds) // 4 - search.shingle_words + 1
    positions = np.repeat(bounds[:-1] // 4, sizes) + local_positions(sizes)
    shingles = Words(hashes[positions], lengths_to_offsets(sizes))

    ids, centers, origins = (
        bucket[name].to_pylist() for name in ("doc_id", "center", "origin")
    )
    thresholds = (search.span, search.similarity)
    tail = search.shingle_words - 1
    for query_index, ranges in _prefilter_overlaps(bucket, shingles, search):
        query = shingles.of(query_index)
        origin = origins[query_index]
        last_source_index = None
        uncovered = bucket["wanted"][query_index].values.to_numpy().tolist()
        adds_coverage = partial(_covers_any_word, uncovered, origin, tail)
        for _, source_index, start, end in ranges:
            if not uncovered:
                break
            if source_index == last_source_index or not adds_coverage(start, end):
                continue
            source = shingles.of(source_index)
            source_origin = origins[source_index]
            last_source_index = source_index
            shift = (centers[source_index] - source_origin) - (
                centers[query_index] - origin
            )
            for match in find_similar_ranges(
                query, source, shift, *thresholds, adds_coverage
            ):
                query_range = origin + match.start, origin + match.end + tail
                source_range = (
                    source_origin + match.source_start,
                    source_origin + match.source_end + tail,
                )
                low, high = (
                    bisect_left(uncovered, endpoint) for endpoint in query_range
                )
                del uncovered[low:high]
                yield ids[query_index], *query_range, ids[
                    source_index
                ], *source_range, match.similarity


def _covers_any_word(
    words: list[int], origin: int, tail: int, start: int, end: int
) -> bool:
    """Return whether a segment's shingle range covers any of the sorted positions in ``words``."""
    return bisect_left(words, origin + start) < bisect_left(words, origin + end + tail)


def _prefilter_overlaps(
    bucket: pa.Table, shingles: Words, search: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield each query with its same-tile :func:`find_overlaps` ranges that cover a ``wanted`` word."""
    tiles = bucket["tile"].to_numpy()
    ids = bucket["doc_id"].to_numpy()
    is_group_start = np.append(True, (tiles[1:] != tiles[:-1]) | (ids[1:] != ids[:-1]))
    n_earlier = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
    uncovered = bucket["wanted"].combine_chunks()
    n_uncovered = uncovered.value_lengths().fill_null(0).to_numpy()
    # Offset each segment into a disjoint range so all uncovered positions form one sorted array.
    offsets = np.arange(len(ids)) << 32
    positions = offsets.repeat(n_uncovered) + uncovered.flatten().to_numpy()
    origins = offsets + bucket["origin"].to_numpy()

    keys = shingles.hashes ^ hash_uint64(tiles.view(np.uint64)).repeat(
        np.diff(shingles.bounds)
    )
    source_filters = bucket["offered"].to_numpy(), np.where(
        n_uncovered > 0, n_earlier, 0
    )
    overlaps = find_overlaps(
        keys, shingles.bounds, *source_filters, search.span, search.similarity
    )
    for queries, sources, starts, ends in overlaps:
        low = positions.searchsorted(origins[queries] + starts)
        adds_coverage = low < positions.searchsorted(
            origins[queries] + ends + search.shingle_words - 1
        )
        ranges = np.column_stack([queries, sources, starts, ends])[
            adds_coverage
        ].tolist()
        yield from groupby(ranges, itemgetter(0))


def _remove_covered_words(queries: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove words covered by ``passages`` from ``wanted``, and drop queries with none left."""
    is_covered = "exists(coalesce(items, array()), p -> p.start_word <= word AND word < p.end_word)"
    joined = queries.join(
        _collect_by_document(passages, "start_word", "end_word"), "doc_id", "left"
    )
    joined = joined.withColumn(
        "wanted", expr(f"filter(wanted, word -> NOT {is_covered})")
    )
    return joined.filter("size(wanted) > 0").drop("items")


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical ranges, keep the earliest source."""
    source_columns = "source_doc_id", "source_start_word", "source_end_word"
    order = "start_word", desc("end_word"), *source_columns
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.max("end_word").over(preceding))
    return with_max_end.filter("reached IS NULL OR reached < end_word").drop("reached")
