"""Tests for title and link file I/O and sample data generators. Malformed lines are synthetic."""

import math
from collections import Counter

import pytest

from pagehop.operators.frames import literal_table
from pagehop.queries import files
from pagehop.session import session_settings
from pagehop.sources import generators
from pagehop.sources.link_files import (
    MalformedLinksError,
    malformed_lines,
    read_links,
    write_links,
)
from pagehop.sources.tables import (
    LINKS_SCHEMA,
    NAME_WORDS_SCHEMA,
    TITLES_SCHEMA,
    read_table,
)
from pagehop.sources.title_files import read_titles, write_titles
from tests.comparing import sort_null_safe, collect_as_dict, rows


def write_text_file(folder, *lines) -> str:
    path = folder / "lines.tsv"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_read_titles_tolerates_malformed_fields(spark, tmp_path):
    expected_by_line = {
        "1\tÉlan Vital ": (1, "élan vital "),
        "x\tBad Id": (None, "bad id"),
        " 2\tPadded": (None, "padded"),
        "٣\tOther Digits": (None, "other digits"),
        "9223372036854775808\tHuge": (None, "huge"),
        "# note": (None, None),
        "+03": (3, None),
        "-4\tExtra\tField": (-4, "extra"),
        '5\t"Tab\tInside"': (5, "tab\tinside"),
        '6\t"Odd Al" Song': (6, '"odd al" song'),
        "\x0c": (None, None),
        "\x00\t\x01": (None, "\x01"),
        "7\tWide" + "\tfield" * 25_000: (7, "wide"),
        '"8"\t"Wide"' + '\t"field"' * 25_000: (8, "wide"),
        '9\t""': (9, None),
    }
    path = write_text_file(tmp_path, "", " \t ", *expected_by_line)
    assert rows(read_titles(spark, path)) == sort_null_safe(expected_by_line.values())


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path):
    path = write_text_file(tmp_path, "\ufeff1\ta", "\ufeff2\tb")
    assert rows(read_titles(spark, path)) == [(None, "b"), (1, "a")]


def test_read_links_skips_comments_and_keeps_duplicates(spark, tmp_path):
    path = write_text_file(
        tmp_path, "", "  ", " # c", "1  2 x", " 1\t2 ", "-4 +05", "7 7"
    )
    assert rows(read_links(spark, path)) == [(-4, 5), (1, 2), (1, 2), (7, 7)]


def test_read_links_rejects_file_and_reports_malformed_line(spark, tmp_path):
    with pytest.raises(MalformedLinksError, match="'3,4'") as exc_info:
        read_links(spark, write_text_file(tmp_path, "1 2", "3,4", "5 x"))
    assert exc_info.value.n_lines == 2


def test_malformed_lines_report_first_failure_reason(spark):
    reasons = {
        "1": "one_field",
        "1\xa02": "one_field",
        "x y": "bad_src",
        "9223372036854775808 1": "bad_src",
        " 1 2.0": "bad_dst",
    }
    lines = literal_table(
        spark, zip([*reasons, "9223372036854775807 1"]), "line STRING"
    )
    assert collect_as_dict(malformed_lines(lines), "line", "reason") == reasons


def test_titles_round_trip(spark, tmp_path):
    chars = ["", "a", '"', "\\", "\t", " ", "#", "\x00", "塔"]
    texts = {a + b + c + d for a in chars for b in chars for c in chars for d in chars}
    titles = list(enumerate([*sorted(texts), "long " * 20_000]))
    edge_cases = [(None, "dropped"), (-1, None), (-2, "Two\r\nLines")]
    write_titles(
        literal_table(spark, titles + edge_cases, TITLES_SCHEMA), str(tmp_path)
    )
    expected = [(page, title or None) for page, title in titles] + [
        (-1, None),
        (-2, "two  lines"),
    ]
    assert rows(read_titles(spark, str(tmp_path))) == sort_null_safe(expected)


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    folder = str(tmp_path)
    write_links(literal_table(spark, [(1, 2)], LINKS_SCHEMA), folder)
    links = [(-(2**63), 2**63 - 1), (3, 3), (3, 3)]
    write_links(literal_table(spark, links, LINKS_SCHEMA), folder)
    failing_df = spark.range(1).selectExpr(
        "id AS src", "raise_error('lost the input') AS dst"
    )
    with pytest.raises(Exception, match="lost the input"):
        write_links(failing_df, folder)
    assert rows(read_links(spark, folder)) == links


def assert_uniform(counts: Counter, n_values: int) -> None:
    expected = counts.total() / n_values
    assert len(counts) == n_values
    assert all(abs(n - expected) <= 5 * math.sqrt(expected) for n in counts.values())


@pytest.fixture
def words(spark):
    first_names = [(word, "first") for word in ("ann", "ann", "bo", "cy")]
    return literal_table(
        spark, [*first_names, ("McLee", "last"), ("ode", "last")], NAME_WORDS_SCHEMA
    )


def test_generators_have_default_sizes(spark, words):
    assert rows(generators.numbered_pages(spark)) == [
        (n, f"page{n}") for n in range(500)
    ]
    assert generators.named_pages(words).count() == 500
    assert generators.random_links(spark).count() == 300


def test_names_are_sampled_uniformly_from_distinct_words(words):
    titles = collect_as_dict(
        generators.named_pages(words, 6000), "page_id", "page_title"
    )
    assert sorted(titles) == list(range(6000))
    assert "ann_McLee" in titles.values()
    assert_uniform(Counter(titles.values()), 6)


def test_empty_word_list_generates_no_pages(words):
    assert generators.named_pages(words.filter("kind = 'first'")).isEmpty()


def test_link_endpoints_are_sampled_uniformly_and_independently(spark):
    assert_uniform(Counter(rows(generators.random_links(spark, 8, 20_000))), 64)


def test_random_links_depend_on_seed_but_not_partitioning(spark):
    baseline = rows(generators.random_links(spark, seed=1))
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "7"}):
        assert rows(generators.random_links(spark, seed=1)) == baseline
    assert rows(generators.random_links(spark, seed=2)) != baseline


def test_generated_row_counts_scale_with_titles_table(spark, awkward_dir):
    n_pages = read_table(spark, awkward_dir, "page_titles").count()
    named_pages = files.generate_named_pages(spark, awkward_dir)
    assert rows(named_pages) == [(page, "ann_McLee") for page in range(n_pages)]
    links = rows(files.generate_random_links(spark, awkward_dir))
    assert len(links) == n_pages * 3 // 5
    assert all(0 <= endpoint < n_pages for link in links for endpoint in link)
