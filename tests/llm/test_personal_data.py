"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagehop.llm import queries
from pagehop.llm.corpus import read_documents
from pagehop.llm.mentions import find_mentions
from pagehop.llm.personal_data import BootstrapConfig, find_personal_data
from tests.comparing import collect_as_dict, rows
from tests.llm.corpora import documents


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 13 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.+- (🌋٣",
    "1",
    "007",
    "256",
    "1.2",
    "x@y.z",
    "4111 1111 1111 1111",
    "+44 20 7946",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_linear_scans_match_reference_regexes(text):
    assert [
        mention[:3] for mention in find_mentions(text) if mention.kind
    ] == reference_pii_spans(text)


@pytest.mark.parametrize("run", ["a", "1", "a.", "1 ", "+1", "a@"])
def test_finds_mention_after_very_long_run(run):
    text = f"{run * 300_000}; ann@example.org"
    assert [mention.value for mention in find_mentions(text)] == ["ann@example.org"]


@pytest.fixture(scope="module")
def chained_texts():
    """Return texts whose identifiers take multiple bootstrap iterations to discover.

    Seed emails establish one context pattern. The identifiers it matches establish a second
    pattern, which matches a new identifier.
    """
    texts = [f"please contact user{n}@example.org today" for n in range(150)]
    texts += [f"please contact KX-{n:05}" for n in range(14)]
    texts += [f"member KX-{n:05}" for n in range(14)] + [
        "member ZQ-777001",
        "🌋 ZQ-777001.",
    ]
    texts += [f"release 2.{n}.1000" for n in range(20)] + ["release 10.0.0.1"] * 50
    return list(enumerate(texts))


@pytest.mark.parametrize("iterations", [0, 1, 3])
def test_bootstrapping_discovers_identifiers_iteratively(
    spark, chained_texts, iterations
):
    pii_df = find_personal_data(
        documents(spark, chained_texts), BootstrapConfig(iterations=iterations)
    )
    spans = collect_as_dict(pii_df, "doc_id", "spans")
    identifiers = [
        text[start:end]
        for doc_id, text in chained_texts
        for kind, start, end in spans[doc_id]
        if kind == "identifier"
    ]
    first_pass = [f"KX-{n:05}" for n in range(14)] * 2
    assert (
        identifiers
        == {0: [], 1: first_pass, 3: first_pass + ["ZQ-777001"] * 2}[iterations]
    )


def test_sample_report_matches_reference_regexes(spark, sample_dir):
    texts = collect_as_dict(read_documents(spark, sample_dir), "doc_id", "text")
    report = rows(queries.personal_data_report(spark, sample_dir))
    assert [row[0] for row in report] == sorted(texts)
    assert any(row[-1] for row in report)
    for doc_id, *counts, digest, reported_spans in report:
        spans = reference_pii_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_FORMATS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert reported_spans.startswith(serialized_spans)
