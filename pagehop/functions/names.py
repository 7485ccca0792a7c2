"""Normalize person names and match them against page titles.

A normalized *name* is two lowercase words joined by one space. It is matched literally, never as a
pattern.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    concat,
    length,
    lit,
    lower,
    position,
    regexp_extract_all,
    size,
    split,
    substring_index,
    when,
)

ADJACENT = "adjacent"
ORDERED = "ordered"
PARTIAL = "partial"

# Strictest first. A page that meets a tier also meets the looser ones.
TIERS = (ADJACENT, ORDERED, PARTIAL)


def parse_name(text: str) -> str:
    """Normalize a name string, raising ``ValueError`` unless it has exactly two words."""
    words = re.findall(r"\S+", text.lower(), flags=re.ASCII)
    if len(words) != 2:
        raise ValueError(f"a name is exactly one first and one last name, got {text!r}")
    return " ".join(words)


def normalize_name(text: Column) -> Column:
    """Normalize a name column, returning null unless the value has exactly two words."""
    words = regexp_extract_all(lower(text), lit(r"\S+"), 0)
    return when(size(words) == 2, array_join(words, " "))


def first_name(name: Column) -> Column:
    """Return the first word of a name."""
    return substring_index(name, " ", 1)


def last_name(name: Column) -> Column:
    """Return the second word of a name."""
    return substring_index(name, " ", -1)


def distinct_words(text: Column) -> Column:
    """Split a name on single spaces and return its distinct words."""
    return array_distinct(split(text, " "))


def split_title(title: Column, separator: str = " ") -> Column:
    """Split a title on a literal separator. Consecutive separators produce empty strings."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return split(title, re.escape(separator))


def name_match_tier(title: Column, name: Column, separator: str = " ") -> Column:
    """Return the strictest tier at which a lowercase title matches a name, or null if none does.

    ``adjacent`` requires the first name directly before the last, ``ordered`` anywhere before it,
    and ``partial`` requires either as a whole word. Title words are delimited by single separators.
    """
    sep = lit(separator)
    first, last = first_name(name), last_name(name)
    padded_title = concat(sep, title, sep)
    padded_first = concat(sep, first, sep)
    padded_last = concat(sep, last, sep)
    first_pos = position(padded_first, padded_title)
    last_follows = (
        position(padded_last, padded_title, first_pos + len(separator) + length(first))
        > 0
    )
    return (
        when(padded_title.contains(concat(sep, first, padded_last)), ADJACENT)
        .when((first_pos > 0) & last_follows, ORDERED)
        .when((first_pos > 0) | padded_title.contains(padded_last), PARTIAL)
    )


def meets_tier(tier: Column, required_tier: Column) -> Column:
    """Check whether ``tier`` is at least as strict as ``required_tier``."""
    tiers = lit(list(TIERS))
    return array_position(tiers, tier) <= array_position(tiers, required_tier)
