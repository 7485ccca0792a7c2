"""Tests for the toxicity classifier and threshold calibration, using made-up insults."""

import random
import zlib

import numpy as np
import pytest

from pagehop.llm import queries, toxicity
from pagehop.llm.arrays import lengths_to_offsets
from pagehop.llm.corpus import read_labels
from pagehop.llm.text_cnn import TextCnn
from pagehop.llm.toxicity import (
    TrainingSampleLimits,
    calibrate_thresholds,
    drop_toxic,
    flag_toxic,
)
from pagehop.llm.words import Words
from pagehop.operators.frames import literal_table
from tests.comparing import collect_as_dict, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words

INSULTS = ["grolp", "Snarfle!", "“BLÖRT”"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_document_text(doc_id: int) -> str:
    tokens = words(doc_id, 60)
    rng = random.Random(doc_id)
    for insult in rng.sample(INSULTS, 2) if doc_id % 4 == 0 else []:
        tokens.insert(rng.randrange(60), insult)
    return " ".join(tokens)


def as_words(texts) -> Words:
    return Words(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )


def test_scores_unseen_and_edge_case_documents_by_text_only(spark):
    long_text = generate_text("long", 150_000)
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, long_text),
        (1003, f"{long_text} grolp snarfle"),
        *[(1004, make_document_text(4), None, None)] * 2,
        (1004, make_document_text(5), "xx", "other"),
        (None, make_document_text(4)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(n, make_document_text(n)) for n in range(400)] + edge_cases)
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (301, None),
        (None, 1),
        (9999, 1),
    ]
    flags = flag_toxic(
        docs,
        literal_table(spark, label_rows, LABELS_SCHEMA).selectExpr("*", "0 AS score"),
    )
    actual = rows(flags, "doc_id", "score", "rejected")
    assert len(actual) == 408
    assert all(0 <= score <= 1 for _, score, _ in actual)
    rejected_ids = [doc_id for doc_id, _, rejected in actual if rejected]
    assert rejected_ids == [None, *range(0, 400, 4), 1003, 1004, 1004]
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert scores[1000] == scores[1001]
    assert scores[None] == pytest.approx(scores[4]) == scores[1004]


def test_handles_empty_labels_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(4, make_document_text(4)), (5, None)])
    )
    assert rows(drop_toxic(docs, literal_table(spark, [], LABELS_SCHEMA))) == rows(docs)
    assert flag_toxic(
        docs.limit(0), literal_table(spark, [(4, 1)], LABELS_SCHEMA)
    ).isEmpty()


def test_training_sample_is_bounded_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(TextCnn, "fit", lambda texts, labels, seed: (texts, labels))
    texts = [(n, generate_text(n if n % 2 else "copy", 50)) for n in range(200)]
    labels_df = literal_table(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    limits = TrainingSampleLimits(max_texts=100, max_bytes=6000)
    sampled_texts, labels = toxicity.fit_classifier(
        documents(spark, texts), labels_df, limits
    )
    assert (labels == 0).sum() == 1
    assert 8 <= labels.sum() <= 3000 / 200
    assert all(len(text) == 50 for text in sampled_texts)
    retagged_docs = documents(
        spark, [(*row, "xx", "other") for row in texts]
    ).repartition(3)
    assert np.array_equal(
        toxicity.fit_classifier(retagged_docs, labels_df, limits)[0], sampled_texts
    )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scored_rows = [
        ("lax", 0.7, 0),
        ("lax", 0.9, 1),
        ("strict", 0.1, 0),
        ("strict", 0.3, 1),
    ] * 20
    scored_rows += [(None, 0.0, 0), (None, 1.0, 1), ("rare", 0.05, 1)]
    scored_df = literal_table(
        spark, scored_rows, "lang STRING, score DOUBLE, toxic INT"
    )
    thresholds = calibrate_thresholds(
        scored_df.selectExpr("struct(lang) AS language", "*")
    )
    actual = collect_as_dict(thresholds, "language.lang", "threshold")
    assert actual == pytest.approx(
        {"lax": 0.7, "strict": 0.3, None: 0.5, "rare": 0.5}, abs=0.01
    )
    assert actual["lax"] > 0.7 and actual["strict"] <= 0.3


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(2**63, size=40).astype(np.uint64)
    labels = np.arange(1200) % 2
    texts = [
        np.insert(rng.choice(vocabulary[2:], 12), rng.integers(12), bigram)
        for bigram in vocabulary[np.column_stack([labels, 1 - labels])]
    ]
    model = TextCnn.fit(texts[:1000], labels[:1000])
    assert (
        (model.predict(as_words(texts[1000:])) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    batch = as_words(
        [rng.integers(2**63, size=size).astype(np.uint64) for size in (9, 4, 14)]
    )
    labels = np.array([1, 0, 1])
    initial_model = TextCnn.fit([], np.zeros(0, np.int64))
    weights = {
        name: value.astype(float) for name, value in initial_model.weights.items()
    }
    model = TextCnn(rng.normal(0, 1, initial_model.embeddings.shape), weights)
    gradients, embedding_rows, row_gradients = model.gradients(batch, labels)

    def estimate_gradient(values, index) -> float:
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            values[index] += delta
            losses.append(-np.log(abs(1 - labels - model.predict(batch))).mean())
        return (losses[0] - losses[1]) / 2e-6

    for name, gradient in gradients.items():
        index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == pytest.approx(
            estimate_gradient(weights[name], index), rel=1e-4
        )
    row = embedding_rows[abs(row_gradients[:, 0]).argmax()]
    expected = estimate_gradient(model.embeddings, (row, 0))
    assert row_gradients[embedding_rows == row, 0].sum() == pytest.approx(
        expected, rel=1e-4
    )


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(
    spark, corpus_dir
):
    scores = queries.toxicity_scores(spark, corpus_dir)
    actual = rows(scores, "doc_id", "held_out", "score", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in actual
    )
    assert all(predicted == (score >= 0.5) for _, _, score, predicted in actual)
    labels = collect_as_dict(read_labels(spark, corpus_dir), "doc_id", "toxic")
    train_labels = collect_as_dict(
        queries.toxicity_training_labels(spark, corpus_dir), "doc_id", "toxic"
    )
    eval_pairs = [
        (labels[n], predicted)
        for n, held_out, _, predicted in actual
        if held_out and n in labels
    ]
    assert len(eval_pairs) + len(train_labels) == len(labels)
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) > 0.8
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) < 0.02
