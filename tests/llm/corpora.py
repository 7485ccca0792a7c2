"""Small test corpora. All words and personal data are synthetic."""

import random

from pagehop.operators.frames import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "té",
    "vo",
    "zu",
]

# Column names that the operators use, for testing name collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "key row score threshold language toxic rejected fingerprint component keeper spans mentions"
    " edits new origin draw size copies epochs cutoff target signature items start end value"
    " before count token unlisted vector shard block factor position token_ids decoded"
).split()


def words(seed, count: int) -> list[str]:
    """Generate random words; different seeds rarely share a word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, count: int = 80) -> str:
    return " ".join(words(seed, count))


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = (
        (*row, "en", "web")[:4] if len(row) != 3 else (*row, "web") for row in rows
    )
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return literal_table(spark, rows_with_length, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def embeddings(spark, rows):
    return literal_table(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
