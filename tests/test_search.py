"""Test name match tiers and topic search."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from pagehop.functions.names import name_match_tier, parse_name, normalize_name
from pagehop.operators.frames import literal_table
from pagehop.operators.name_search import (
    match_name,
    pages_in_tier,
    assign_match_tiers,
)
from tests import brute_force
from tests.comparing import collect_as_dict, rows

PAGES_SCHEMA = "id BIGINT, title STRING"


def ids(df) -> list[int]:
    return [page for (page,) in rows(df, "id")]


def test_assigns_strictest_matching_tier_to_each_page(small_graph):
    tiers = collect_as_dict(
        assign_match_tiers(small_graph.titles, " Ada  BYRON"), "id", "tier"
    )
    adjacent_matches = dict.fromkeys([1, 2, 7, 8], "adjacent")
    assert tiers == adjacent_matches | {3: "ordered", 4: "partial", 5: "partial"}
    assert ids(pages_in_tier(small_graph.titles, "ada byron", "ordered")) == [
        1,
        2,
        3,
        7,
        8,
    ]
    assert ids(assign_match_tiers(small_graph.titles, "ada byron", separator="_")) == [
        9
    ]


@pytest.mark.parametrize(
    ("name", "threshold", "expected"),
    [
        ("ada byron", 3, [1, 2, 7, 8]),
        ("ada byron", 5, [1, 2, 3, 7, 8]),
        ("ada byron", 6, [1, 2, 3, 4, 5, 7, 8]),
        ("alan turing", 1, [10]),
        ("alan turing", 3, [10, 11]),
        ("a.a .*", 1, []),
    ],
)
def test_matching_falls_back_to_looser_tiers(small_graph, name, threshold, expected):
    assert ids(match_name(small_graph.titles, name, threshold)) == expected


def test_name_must_have_exactly_two_words(spark):
    invalid_names = ["", " ", "ada", "ada king byron", "ada\xa0byron", "ada\x1fbyron"]
    for text in invalid_names:
        with pytest.raises(ValueError, match="first and one last name"):
            parse_name(text)
    valid_name = "\x0bÉVA \t Byron\f"
    texts_df = literal_table(spark, zip([*invalid_names, valid_name]), "text STRING")
    normalized = collect_as_dict(
        texts_df.withColumn("name", normalize_name(col("text"))), "text", "name"
    )
    assert normalized == dict.fromkeys(invalid_names) | {valid_name: "éva byron"}
    assert parse_name(valid_name) == "éva byron"


@pytest.mark.parametrize("separator", [" ", "_", "."])
@pytest.mark.parametrize("name", ["é b", "é é"])
def test_tiers_match_brute_force_for_all_short_titles(spark, name, separator):
    words = ["é", "b", "éb", ""]
    titles = {
        separator.join(t)
        for n in range(1, 5)
        for t in itertools.product(words, repeat=n)
    }
    tier_col = name_match_tier(col("title"), lit(name), separator)
    tiers_df = literal_table(spark, zip(titles), "title STRING").withColumn(
        "tier", tier_col
    )
    expected = {title: brute_force.tier(title, name, separator) for title in titles}
    assert collect_as_dict(tiers_df, "title", "tier") == expected
