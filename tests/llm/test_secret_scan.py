"""Tests for secret scanning and its random forest classifier. All credentials are synthetic."""

import hashlib
import random
import string

import pytest

from pagehop.llm.forest import RandomForest
from pagehop.llm.secret_scan import (
    candidate_features,
    common_words,
    find_candidates,
    scan_for_secrets,
)
from pagehop.operators.frames import literal_table
from tests.comparing import sort_null_safe, collect_as_dict, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

FINDINGS_SCHEMA = (
    "value STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
)
PLACEHOLDER_WORDS = [
    "your",
    "private",
    "value",
    "goes",
    "here",
    "change",
    "this",
    "later",
]


def make_finding(number: int) -> tuple:
    """Generate a secret, or a false positive that differs only in its value, context or path."""
    rng = random.Random(number)
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    return [
        (value, 'api_key = "', '"', "app/main.py", True),
        (value, "Authorization: Bearer ", "", "app/main.py", True),
        (
            "".join(rng.choices(PLACEHOLDER_WORDS, k=6)),
            'api_key = "',
            '"',
            "app/main.py",
            False,
        ),
        (value, 'checksum = "', '"', "app/main.py", False),
        (value, 'api_key = "', '"', "tests/fixtures.py", False),
    ][number % 5]


def test_forest_rejects_false_positives_in_held_out_findings(spark):
    held_out = {n: make_finding(n) for n in range(1000, 1100)}
    doc_rows = [
        (n, f"{before}{value}{after} {' '.join(PLACEHOLDER_WORDS)}", "en", path)
        for n, (value, before, after, path, _) in held_out.items()
    ]
    labelled = [
        *map(make_finding, range(400)),
        (None, None, None, None, False),
        ("x", "", "", "", None),
    ]
    findings = literal_table(spark, labelled, FINDINGS_SCHEMA)
    result = scan_for_secrets(
        with_conflicting_columns(documents(spark, doc_rows)), findings, "source"
    )
    assert rows(result, "doc_id", "start", "end", "fingerprint", "is_secret") == [
        (
            n,
            len(before),
            len(before + value),
            hashlib.sha256(value.encode()).hexdigest(),
            is_secret,
        )
        for n, (value, before, _, _, is_secret) in held_out.items()
    ]


def test_locates_candidates_in_edge_case_rows(spark):
    key = "k3y/" * 5
    long_text = generate_text("long", 150_000)
    texts = [
        (1, f"🌋 {key} é {key}== short"),
        (1, f"🌋 {key} é {key}== short"),
        (1, "password: 'pa$$w0rd!' and name = 'two words'"),
        (None, key),
        (2, f"{long_text} {key}"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in texts])
    )
    starts = [(1, 2, key), (1, 25, f"{key}=="), (1, 11, "pa$$w0rd!"), (None, 0, key)]
    starts.append((2, len(long_text) + 1, key))
    expected = sort_null_safe(
        (n, start, start + len(value), value) for n, start, value in starts
    )
    assert (
        rows(find_candidates(docs, "source"), "doc_id", "start", "end", "value")
        == expected
    )


def test_finds_unquoted_short_and_punctuated_passwords(spark):
    # Synthetic config snippets as (prefix, password, suffix) tuples.
    cases = [
        ("🌋\nDB_PASSWORD=", "hunter2", "\nPORT=80"),
        ("db:\n  password: ", "p@ss.w0rd!#", "\n  user: me"),
        ("app.secret.value = ", "a$b=c", ""),
        ("postgres://me:", "s3:cr@t!", "@db.invalid:5432/x"),
        ("redis://:", "pw", "@cache.invalid"),
        ("TOKEN=", "k3y/" * 5, ""),
    ]
    texts = [*map("".join, cases), "password:\nport: 80 http://a.invalid:80/me@b"]
    candidates = find_candidates(documents(spark, enumerate(texts)), "source")
    assert rows(candidates, "doc_id", "start", "end", "before", "value", "after") == [
        (n, len(before), len(before + value), before, value, after)
        for n, (before, value, after) in enumerate(cases)
    ]


def test_scan_handles_empty_training_data_and_empty_input(spark):
    docs = documents(spark, [(1, "z" * 200_000)])
    no_findings = literal_table(spark, [], FINDINGS_SCHEMA)
    result = scan_for_secrets(docs, no_findings, "source")
    assert rows(result, "end", "score", "is_secret") == [(200_000, 0.5, True)]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert scan_for_secrets(docs.limit(0), no_findings, "source").isEmpty()


def test_common_words_and_dictionary_coverage(spark):
    docs = documents(
        spark, [(1, "rare rare rare sun it"), (2, "sun flower it"), (3, "flower sun")]
    )
    assert common_words(docs, 2) == ["sun", "flower"]
    expected = {
        "SunFlower": 1,
        "sunset": 1,
        "sun123": 0.5,
        "xsunxxxxxxxx": 0.25,
        "qqq": 0,
        "": 0,
    }
    values = literal_table(spark, zip(expected), "value STRING")
    coverage = candidate_features(["sun", "flower", "low", "unset"])[
        "dictionary_coverage"
    ]
    actual = collect_as_dict(
        values.withColumn("share", coverage / 31), "value", "share"
    )
    assert actual == pytest.approx(expected, abs=0.02)


def test_forest_learns_feature_interaction_regardless_of_partitioning(spark):
    features = [
        f"int(pmod(xxhash64(id, '{name}'), 16)) AS {name}"
        for name in ("a", "b", "noise")
    ]
    df = (
        spark.range(3000)
        .selectExpr("id", *features)
        .selectExpr("*", "(a > 4) != (b > 9) AS y")
    )
    training = df.filter("id < 2500")
    model, repartitioned_model = (
        RandomForest.fit(examples, ["a", "b", "noise"], "y", n_trees=8, max_depth=4)
        for examples in (training, training.repartition(7))
    )
    assert model == repartitioned_model
    predictions = df.filter("id >= 2500").withColumn(
        "guess", model.probability() >= 0.5
    )
    assert predictions.filter("guess = y").count() >= 490
