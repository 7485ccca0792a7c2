"""Helpers for parsing whitespace, integers and topics in user input and text dumps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    when,
)

# Characters treated as whitespace. Excludes the non-breaking space.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def parse_strict_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; return null otherwise.

    A plain cast would also accept surrounding whitespace.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def normalize_topic(text: Column) -> Column:
    """Trim and lowercase a topic for matching against titles."""
    return lower(trim_whitespace(text))


def parse_topic(text: str) -> str:
    """Trim and lowercase a topic string, as :func:`normalize_topic` does for a column."""
    return text.strip(ASCII_WHITESPACE).lower()


def distinct_ngrams(text: Column, length: Column) -> Column:
    """Extract the distinct character n-grams of a given length in one pass over the text."""
    ngram_pattern = concat(lit("(?s)(?=(.{"), length.cast("string"), lit("}))"))
    return array_distinct(regexp_extract_all(text, ngram_pattern, 1))
