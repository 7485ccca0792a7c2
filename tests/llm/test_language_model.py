"""Tests for the GRU language model: forward pass, gradients, token counts and training."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from pagehop.llm import gru, lexicon, queries
from pagehop.llm.corpus import read_documents
from pagehop.llm.language_model import LanguageModel
from tests.comparing import collect_as_dict, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial = gru.init_weights(rng.random(gru.N_SYMBOLS), seed=0)
    return {
        name: value + rng.normal(0, 0.3, value.shape) for name, value in initial.items()
    }


def reference_forward_pass(weights, text) -> list[float]:
    """Compute per-symbol log probabilities for one text, without batching or windowing."""
    state = np.zeros(gru.HIDDEN)
    previous = gru.END
    log_probs = []
    for symbol in text:
        projected = (
            weights["input"] @ weights["embedding"][previous]
            + weights["gate_bias"][:, 0]
        )
        inputs, recurrent = np.split(projected, 3), np.split(
            weights["recurrent"] @ state, 3
        )
        update, reset = (
            1 / (1 + np.exp(-inputs[gate] - recurrent[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            inputs[2] + reset * recurrent[2]
        )
        group, member = divmod(symbol, gru.CLASS_SIZE)
        classes = np.exp(weights["class"] @ state + weights["class_bias"][:, 0])
        members = np.exp(
            weights["member"][group] @ state + weights["member_bias"][group, :, 0]
        )
        log_probs.append(
            math.log(classes[group] / classes.sum() * members[member] / members.sum())
        )
        previous = symbol
    return log_probs


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "MAX_LANES", 3)
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, gru.N_SYMBOLS, n), gru.END]
        for n in (0, 5, 700, 0, 16, 40, 90, 3)
    ]
    actual = gru.log_probabilities(weights, np.concatenate(texts).astype(np.int16))
    assert actual == pytest.approx(
        np.concatenate([reference_forward_pass(weights, text) for text in texts])
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    texts = np.column_stack([[*rng.integers(1, 60, 5), gru.END] for _ in range(3)])
    texts[2, 1] = gru.END
    window = np.roll(texts, 1, axis=0), texts, np.ones(texts.shape, bool)
    gradients, _ = gru.gradients(weights, *window, np.zeros((gru.HIDDEN, 3)))
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            -gru.log_probabilities(weights | {name: perturbed}, texts.T.ravel()).mean()
            for perturbed in (weights[name] + delta, weights[name] - delta)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=0
        )


def reference_tokenize(text) -> list:
    return [*(text or "").encode().lower().split(), None]


def assert_counts_are_exact(scored: list[tuple], training_texts) -> None:
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    total = counts.total()
    for text, *actual in scored:
        freqs = [counts[token] for token in reference_tokenize(text)]
        baseline = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1))) for n in freqs
        )
        assert actual == pytest.approx(
            [len(freqs), sum(n > 0 for n in freqs), total, baseline], rel=1e-9
        )


def test_learns_word_order_and_counts_out_of_lexicon_tokens_exactly(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_LISTED", 30)
    phrase = "one two three four five "
    training = [
        f"{phrase * (5 + n % 9)} {generate_text(n, 5)} {'long' * 20}"
        for n in range(300)
    ]
    training += [None, "", training[0]]
    model = LanguageModel.fit(
        with_conflicting_columns(documents(spark, enumerate(training)))
    )

    texts = {
        1: phrase * 4,
        2: "five four three two one " * 4,
        3: None,
        4: " \n",
        None: training[7],
    }
    texts |= {5: generate_text("long", 40_000), 6: f"ONE É\xa0x {'long' * 20}"}
    docs = documents(
        spark, [(*row, None, None) for row in [*texts.items(), (6, texts[6])]]
    )
    scored = rows(model.score(with_conflicting_columns(docs)))
    assert [row[0] for row in scored] == [None, 1, 2, 3, 4, 5, 6, 6]
    assert_counts_are_exact(
        [(texts[doc_id], *counts) for doc_id, *counts, _ in scored], training
    )
    scores = {doc_id: score for doc_id, *_, score in scored}
    assert scores[1] > scores[2] + 5
    assert scores[3] == pytest.approx(scores[4])
    assert all(-math.inf < score < 0 for score in scores.values())


def test_smoothed_token_counts_sum_to_symbol_counts(spark):
    counts = lexicon.count_tokens(documents(spark, [(1, generate_text(1, 9000))]))
    vocabulary = lexicon.Lexicon.of(counts)
    table = counts.toArrow()
    symbols = vocabulary.symbols(table["token"].combine_chunks())
    smoothed_totals = np.bincount(
        symbols, table["count"].to_numpy() + 0.5, gru.N_SYMBOLS
    )
    smoothed_totals[lexicon.N_WORD_SYMBOLS :] += 0.5
    assert table.num_rows > gru.N_SYMBOLS
    assert smoothed_totals == pytest.approx(vocabulary.symbol_counts)


def test_model_fit_on_empty_input_still_scores(spark):
    model = LanguageModel.fit(documents(spark, []))
    [(*counts, score)] = rows(model.score(documents(spark, [(1, "a b")])))
    assert counts == [1, 3, 0, 0, 0] and -math.inf < score < 0
    assert model.score(documents(spark, [])).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = collect_as_dict(read_documents(spark, sample_dir), "doc_id", "text")
    scored = rows(queries.language_model_scores(spark, sample_dir))
    folds = [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 1) for doc_id in sorted(texts)]
    assert [row[:2] for row in scored] == folds
    training = [texts[doc_id] for doc_id, held_out in folds if not held_out]
    assert_counts_are_exact(
        [(texts[n], *counts) for n, _, *counts, _ in scored], training
    )
    assert (
        np.mean(
            [
                score > baseline
                for _, held_out, *_, baseline, score in scored
                if held_out
            ]
        )
        > 0.8
    )
