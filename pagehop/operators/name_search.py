"""Match names against page titles, using a single scan for a few names or joins for a table of them.

A name's *matches* are the pages in the strictest tier that has at least ``threshold`` pages,
falling back to all partial matches regardless of their count.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    struct,
    when,
)

from pagehop.functions.names import (
    ADJACENT,
    ORDERED,
    PARTIAL,
    TIERS,
    distinct_words,
    first_name,
    last_name,
    meets_tier,
    name_match_tier,
    parse_name,
    split_title,
)
from pagehop.operators.numbering import Order, top_per_group
from pagehop.operators.skew import join_skewed
from pagehop.sources.parts import prune_partitions
from pagehop.sources.scratch import materialize

DEFAULT_THRESHOLD = 3

# Maximum number of pages per tier in a preview.
PREVIEW_SIZES = {PARTIAL: 10, ORDERED: 20, ADJACENT: 20}

# Titles with up to this many distinct name words are matched by enumerating their word pairs.
# Longer titles are joined on the rarer word of each name instead.
MAX_SHORT_TITLE_WORDS = 6

_STRICT_TIER_COUNT_EXPRS = (
    f"count_if(tier = '{ADJACENT}') AS n_adjacent",
    f"count_if(tier != '{PARTIAL}') AS n_ordered",
)


def assign_match_tiers(pages: DataFrame, name: str, separator: str = " ") -> DataFrame:
    """Return ``(id, title, tier)`` with the strictest tier for each page that meets any tier."""
    tier = name_match_tier(col("title"), lit(parse_name(name)), separator)
    return pages.select("id", "title", tier.alias("tier")).filter(
        col("tier").isNotNull()
    )


def pages_in_tier(
    pages: DataFrame, name: str, tier: str, separator: str = " "
) -> DataFrame:
    """Return ``(id, title, tier)`` for the pages that meet the given tier, with no fallback."""
    if tier not in TIERS:
        raise ValueError(f"the tier must be one of {TIERS}, got {tier!r}")
    return assign_match_tiers(pages, name, separator).filter(
        meets_tier(col("tier"), lit(tier))
    )


def match_names(
    pages: DataFrame,
    names: Iterable[str],
    thresholds: Iterable[int],
    separator: str = " ",
) -> DataFrame:
    """Match a few names in a single scan and return ``(name, threshold, id, title, tier)``."""
    query_names = lit(sorted({parse_name(name) for name in names})).cast(
        "array<string>"
    )
    tiered = materialize(
        pages.select(explode(query_names).alias("name"), "id", "title")
        .withColumn("tier", name_match_tier(col("title"), col("name"), separator))
        .filter(col("tier").isNotNull())
    )
    required_tiers = (
        tiered.groupBy("name")
        .agg(*map(expr, _STRICT_TIER_COUNT_EXPRS))
        .withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .select("name", "threshold", _required_tier(col("threshold")).alias("required"))
    )
    return (
        join_skewed(tiered, required_tiers, "name")
        .filter(meets_tier(col("tier"), col("required")))
        .select("name", "threshold", "id", "title", "tier")
    )


def match_name(
    pages: DataFrame,
    name: str,
    threshold: int = DEFAULT_THRESHOLD,
    separator: str = " ",
) -> DataFrame:
    """Return ``(id, title, tier)`` for the matches of a single name."""
    return match_names(pages, [name], [threshold], separator).select(
        "id", "title", "tier"
    )


def _required_tier(threshold: Column | int) -> Column:
    """Return the strictest tier whose count reaches the threshold, falling back to ``PARTIAL``."""
    return (
        when(col("n_adjacent") >= threshold, ADJACENT)
        .when(col("n_ordered") >= threshold, ORDERED)
        .otherwise(PARTIAL)
    )


def preview_tiers(pages: DataFrame, name: str, separator: str = " ") -> DataFrame:
    """Return ``(tier, position, id, title)`` for the lowest-id pages that meet each tier."""
    matched_tiers = F.filter(
        lit(list(TIERS)), lambda required: meets_tier(col("tier"), required)
    )
    rows = assign_match_tiers(pages, name, separator).select(
        explode(matched_tiers).alias("tier"), "id", "title"
    )
    tier_limits = map_from_arrays(
        lit(list(PREVIEW_SIZES)), lit(list(PREVIEW_SIZES.values()))
    )
    return (
        top_per_group(rows, ["tier"], ["id"], max(PREVIEW_SIZES.values()))
        .filter(col("position") <= tier_limits[col("tier")])
        .select("tier", "position", "id", "title")
    )


def title_words(pages: DataFrame, separator: str = " ") -> DataFrame:
    """Tokenize titles into ``(id, place, word, repeated)`` rows for ``NameMatcher``."""
    tokenized = pages.select("id", split_title(col("title"), separator).alias("words"))
    words = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    repeated = (array_position("words", col("word")) <= col("place")).alias("repeated")
    return words.filter("word != ''").select("id", "place", "word", repeated)


class NameMatcher:
    """Matches any number of names against tokenized titles.

    A common word appears in many names and many titles, so listing all partial matches would cause
    a many-to-many join explosion. A name is joined only to pages that contain *both* of its words.
    Counts and top pages for the partial tier are derived from per-word results.
    """

    def __init__(self, words: DataFrame, names: DataFrame) -> None:
        """``names`` has a ``name`` column from ``normalize_name``; duplicates and nulls are allowed.

        ``words`` is scanned once, with partition pruning if it is partitioned by ``word``.
        """
        name_words = _explode_name_words(
            materialize(names.select("name").dropna().distinct())
        )
        query_words = materialize(name_words.select("word").distinct())
        matched_words = materialize(
            join_skewed(
                prune_partitions(words, query_words), query_words, "word", "left_semi"
            )
        )
        self._word_pages = matched_words.filter("NOT repeated").select("id", "word")
        self._pages = materialize(_abridged_titles(matched_words))
        self._names = materialize(self._with_word_counts(name_words))
        full_matches = self._in_short_titles()
        if not self._pages.filter(size("words") > MAX_SHORT_TITLE_WORDS).isEmpty():
            full_matches = full_matches.unionByName(self._in_long_titles())
        tier = name_match_tier(col("title"), col("name")).alias("tier")
        self._full_matches = materialize(full_matches.select("name", "id", tier))

    def candidates(self) -> DataFrame:
        """Return the ``id`` of every page whose title contains a word from any name."""
        return self._word_pages.select("id").distinct()

    def _with_word_counts(self, name_words: DataFrame) -> DataFrame:
        """Return ``(name, n_word_pages, rarer, commoner)`` based on each word's page count."""
        word_counts = materialize(self._word_pages.groupBy("word").count())
        name_word_counts = join_skewed(name_words, word_counts, "word", "left").fillna(
            0, ["count"]
        )
        return name_word_counts.groupBy("name").agg(
            F.sum("count").alias("n_word_pages"),
            F.min(struct("count", "word"))["word"].alias("rarer"),
            F.max(struct("count", "word"))["word"].alias("commoner"),
        )

    def _in_short_titles(self) -> DataFrame:
        candidate_names = (
            self._pages.filter(size("words") <= MAX_SHORT_TITLE_WORDS)
            .withColumn("first", explode("words"))
            .withColumn("last", explode("words"))
            .select(concat_ws(" ", "first", "last").alias("name"), "id", "title")
        )
        return join_skewed(
            candidate_names, self._names.select("name"), "name", "left_semi"
        )

    def _in_long_titles(self) -> DataFrame:
        long_titles = self._pages.filter(size("words") > MAX_SHORT_TITLE_WORDS)
        pages = long_titles.drop("words")
        words = long_titles.select("id", explode("words").alias("word"))
        rarer_word_matches = join_skewed(
            words.withColumnRenamed("word", "rarer"), self._names, "rarer"
        )
        full_matches = rarer_word_matches.join(
            words.withColumnRenamed("word", "commoner"), ["id", "commoner"], "left_semi"
        )
        return join_skewed(
            full_matches.select("name", "id"), pages, "id", keys_like=words
        )

    def tier_counts(self) -> DataFrame:
        """Return ``(name, n_adjacent, n_ordered, n_partial)``; counts include stricter tiers."""
        full_match_counts = self._full_matches.groupBy("name").agg(
            *map(expr, _STRICT_TIER_COUNT_EXPRS), count("*").alias("n_both")
        )
        has_distinct_words = first_name(col("name")) != last_name(col("name"))
        n_double_counted = when(has_distinct_words, col("n_both")).otherwise(0)
        n_partial = (col("n_word_pages") - n_double_counted).alias("n_partial")
        counts = self._names.join(full_match_counts, "name", "left").fillna(0)
        return counts.select("name", "n_adjacent", "n_ordered", n_partial)

    def match_counts(self, threshold: int) -> DataFrame:
        """Return ``(name, required, n_matches)``: each name's required tier and match count."""
        required = _required_tier(threshold)
        n_matches = coalesce(
            *(when(required == tier, col(f"n_{tier}")) for tier in TIERS)
        )
        counts = self.tier_counts()
        return counts.select(
            "name", required.alias("required"), n_matches.alias("n_matches")
        )

    def matches(self, threshold: int) -> DataFrame:
        """Return ``(name, id)`` for all matches of every name."""
        return self._matches_among(self._full_matches, self._word_pages, threshold)

    def best_matches(
        self, threshold: int, scores: DataFrame, order_by: Order, k: int
    ) -> DataFrame:
        """Return each name's top ``k`` matches by ``order_by``, with ``position`` and score columns.

        ``scores`` must have one row per ``id``; pages without a score row are excluded.
        """
        top_per_tier = top_per_group(
            join_skewed(self._full_matches, scores, "id"), ["name", "tier"], order_by, k
        )
        top_per_word = top_per_group(
            join_skewed(self._word_pages, scores, "id"), ["word"], order_by, k
        )
        candidates = self._matches_among(
            top_per_tier.drop("position"), top_per_word.drop("position"), threshold
        )
        return top_per_group(candidates, ["name"], order_by, k)

    def _matches_among(
        self, full_matches: DataFrame, word_pages: DataFrame, threshold: int
    ) -> DataFrame:
        tiers = materialize(self.match_counts(threshold).select("name", "required"))
        is_partial = col("required") == PARTIAL
        strict_matches = (
            join_skewed(full_matches, tiers.filter(~is_partial), "name")
            .filter(meets_tier(col("tier"), col("required")))
            .drop("tier", "required")
        )
        partial_matches = join_skewed(
            word_pages, _explode_name_words(tiers.filter(is_partial)), "word"
        )
        return strict_matches.unionByName(partial_matches.drop("word").distinct())


def _abridged_titles(matched_words: DataFrame) -> DataFrame:
    """Rebuild titles from only their matched words, returning ``(id, title, words)``.

    Titles with fewer than two matched words are dropped. A double space marks omitted words.
    """
    words_by_page = matched_words.groupBy("id").agg(
        expr("sort_array(collect_list(struct(place, word))) AS items")
    )
    padded_word_sql = (
        "concat(if(get(items, index - 1).place = item.place - 1, '', ' '), item.word)"
    )
    return words_by_page.filter(size("items") > 1).selectExpr(
        "id",
        f"array_join(transform(items, (item, index) -> {padded_word_sql}), ' ') AS title",
        "array_distinct(items.word) AS words",
    )


def _explode_name_words(names: DataFrame) -> DataFrame:
    return names.select("name", explode(distinct_words(col("name"))).alias("word"))
