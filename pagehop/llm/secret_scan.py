"""Scanning texts for secrets, with a random forest to remove false positives.

Broad patterns find every string that could be a key or a password. Most are long words, checksums
or placeholders, so a forest trained on labelled findings judges each by its length, its character
transitions, how much of it is dictionary words, its path and the words around it. Only built-in
functions are used, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    row_number,
    sha2,
    split,
    struct,
    transform,
)

from pagehop.llm.corpus import row_key
from pagehop.llm.forest import MAX_FEATURE_VALUE, RandomForest
from pagehop.sources.scratch import materialize_and_clean_up, materialize

# A quoted value of eight or more characters after = or :, or a long run of key characters.
CANDIDATE_PATTERN = (
    r"""(?<=["'])(?<=[=:]["']|[=:] ["'])[^\s"']{8,}+(?=["'])"""
    r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+=?=?"
)

CONTEXT_CHARS = 32

# Words that announce a credential, words that announce something harmless, and kinds of path.
SECRET_WORDS = r"secret|token|passw|pwd|key|auth|bearer|credential"
HARMLESS_WORDS = r"(?<![a-z])(sha[0-9]*|md5|hash|checksum|digest|commit|uuid|id|example|dummy|sample)(?![a-z])"
SAMPLE_PATHS = r"test|example|sample|fixture|docs?/|readme|\.lock|\.sum"
CONFIG_PATHS = r"\.env|config|settings|secret|deploy|\.ya?ml|\.properties"

# Values of any length and characters, which only their lead gives away: an unquoted one after a
# credential's name, and the password of a URL. Group 1 is the lead and group 2 the value.
SECRET_ASSIGNMENT_PATTERN = (
    rf"""((?i:{SECRET_WORDS})(?:(?!(?i:{SECRET_WORDS}))[\w.-])*+"""
    r"""["']?[ \t]*+(?>:=|=>|[=:])[ \t]*+(?:(?:Bearer|Basic) ++)?)([^\s"'](?:\S*[^\s"'])?)"""
)
URL_PASSWORD_PATTERN = r"(://[^\s:/]*+:)([^\s/]+)(?=@)"

SHORTEST_WORD, LONGEST_WORD = 3, 10

FINDING_COLUMNS = ("value", "before", "after", "path")


@materialize_and_clean_up
def scan_for_secrets(
    docs: DataFrame,
    findings: DataFrame,
    path: str = "path",
    dictionary_size: int = 4096,
) -> DataFrame:
    """``(doc_id, start, end, fingerprint, score, is_secret)`` for every candidate in the texts.

    ``docs`` has ``doc_id``, ``text`` and the column that ``path`` names. ``findings`` has the
    ``FINDING_COLUMNS`` of :func:`find_candidates` and a boolean ``is_secret`` to learn from; rows
    where that is null are left out. The dictionary is the ``dictionary_size`` commonest words of
    all texts. The result holds the SHA-256 of a value, never the value.

    Null and empty texts have no candidates, a null path is an empty one, and null ids are kept.
    Rows equal in id, text and path are reported once. A score of 0.5 counts as a secret, so without
    labelled findings nothing is removed. A long text is scanned to its end, other columns are
    ignored, and an empty table gives no rows.
    """
    features = candidate_features(common_words(docs, dictionary_size))

    def described(rows: DataFrame) -> DataFrame:
        return materialize(rows.fillna("", FINDING_COLUMNS).withColumns(features))

    examples = described(findings.select(*FINDING_COLUMNS, "is_secret"))
    forest = RandomForest.fit(examples, list(features), "is_secret")
    scored = described(find_candidates(docs, path)).withColumn(
        "score", forest.probability()
    )
    return scored.select(
        "doc_id",
        "start",
        "end",
        sha2("value", 256).alias("fingerprint"),
        "score",
        (col("score") >= 0.5).alias("is_secret"),
    )


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """``(doc_id, start, end, value, before, after, path)``, in code points with ends exclusive.

    A value that several patterns find is reported once. Different values may overlap.
    """
    matches = _extract_matches(docs, path, f"()({CANDIDATE_PATTERN})", 0)
    for rule, pattern in enumerate(
        (SECRET_ASSIGNMENT_PATTERN, URL_PASSWORD_PATTERN), start=1
    ):
        holders = docs.filter(col("text").rlike(pattern))
        matches = matches.unionByName(_extract_matches(holders, path, pattern, rule))
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("index"))
    rows = matches.distinct().repartition("key").withColumn("end", end)
    same = Window.partitionBy("key", "end", "value").orderBy("rule")
    rows = rows.withColumn("nth", row_number().over(same)).filter("nth = 1")
    start = col("end") - F.length("value")
    return rows.select("key.doc_id", start.alias("start"), "end", *FINDING_COLUMNS)


def _extract_matches(docs: DataFrame, path: str, pattern: str, rule: int) -> DataFrame:
    """A pattern's values with their context, and how far each ends beyond the one before."""
    # The gaps between a text's candidates give both their context and their positions.
    pieces = docs.select(
        row_key("text", path).alias("key"),
        col(path).alias("path"),
        regexp_extract_all("text", lit(pattern), 1).alias("leads"),
        regexp_extract_all("text", lit(pattern), 2).alias("values"),
        split("text", pattern).alias("gaps"),
    )

    def describe(value: Column, index: Column) -> Column:
        before = concat(get("gaps", index), get("leads", index))
        return struct(
            index.alias("index"),
            value.alias("value"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
            (F.length(before) + F.length(value)).alias("advance"),
        )

    candidates = inline(transform("values", describe))
    return pieces.select("key", "path", lit(rule).alias("rule"), candidates)


def common_words(docs: DataFrame, size: int) -> list[str]:
    """The ``size`` runs of lower-case ASCII letters that most texts hold, whatever the language."""
    word = f"(?<![a-z])[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![a-z])"
    words = array_distinct(regexp_extract_all("text", lit(word), 0))
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [row["word"] for row in counts.orderBy(desc("count"), "word").take(size)]


def candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """The forest's inputs, as small integers made from the ``FINDING_COLUMNS``."""
    length = F.length("value")

    def share(n_characters: Column) -> Column:
        return F.round(MAX_FEATURE_VALUE * (n_characters / greatest(length, lit(1))))

    def matches(pattern: str) -> Column:
        return regexp_count("value", lit(pattern))

    before, after, path = (lower(name) for name in ("before", "after", "path"))
    features = {
        "length": least(length / 2, lit(MAX_FEATURE_VALUE)),
        "class_changes": share(matches("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1),
        "digit_changes": share(matches("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])")),
        "repeats": share(matches(r"(.)(?=\1)")),
        "digits": share(matches("[0-9]")),
        "symbols": share(matches("[^a-zA-Z0-9]")),
        "dictionary_coverage": share(
            _count_covered_characters(lower("value"), dictionary)
        ),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "settings_path": path.rlike(CONFIG_PATHS),
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "secret_name": before.rlike(rf"({SECRET_WORDS})\w*\W*\z"),
        "secret_words": regexp_count(before, lit(SECRET_WORDS)),
        "harmless_words": regexp_count(
            concat_ws(" ", before, after), lit(HARMLESS_WORDS)
        ),
    }
    return {name: value.cast("int") for name, value in features.items()}


def _count_covered_characters(value: Column, dictionary: Sequence[str]) -> Column:
    """How many characters of ``value`` lie in some occurrence of a dictionary word."""
    if not dictionary:
        return lit(0)
    # The letters ahead of each position; indexing a long string again and again would be quadratic.
    ahead = regexp_extract_all(value, lit(f"(?=([a-z]{{0,{LONGEST_WORD}}}))."), 1)
    sizes = lit([*range(SHORTEST_WORD, LONGEST_WORD + 1)])

    def longest_word(letters: Column) -> Column:
        prefixes = transform(sizes, lambda size: left(letters, size))
        return F.length(
            array_max(F.filter(prefixes, lambda word: word.isin(*dictionary)))
        )

    def advance(state: Column, word_length: Column) -> Column:
        reach = greatest(state["reach"] - 1, word_length)
        covered = state["covered"] + (reach > 0).cast("int")
        return struct(reach.alias("reach"), covered.alias("covered"))

    start = struct(lit(0).alias("reach"), lit(0).alias("covered"))
    return aggregate(transform(ahead, longest_word), start, advance)["covered"]
