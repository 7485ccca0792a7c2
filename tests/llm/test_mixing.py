"""Tests that water-filling matches an exact reference and that sampling meets its targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from pagehop.llm import mixing, queries
from pagehop.llm.corpus import read_documents
from pagehop.llm.mixing import plan_mix
from tests.comparing import rows
from tests.llm.corpora import documents


def exact_targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    targets, remaining = {}, Fraction(budget) * sum(sizes.values())
    while pending := sizes.keys() - targets.keys():
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def assert_matches_training_mix(allocation, texts_and_sources):
    sizes, max_doc_size = Counter(), Counter()
    for text, source in texts_and_sources:
        sizes[source] += len((text or "").encode().split())
        max_doc_size[source] = max(
            max_doc_size[source], len((text or "").encode().split())
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = exact_targets(sizes, dict(zip(sorted_sources, cycle((3, 1, 2)))), 1.5, 2)
    sampled = Counter()
    for row in allocation:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled[row.source] += row.taken
    assert len(allocation) == len(texts_and_sources)
    assert all(
        abs(sampled[source] - targets[source]) <= max_doc_size[source] / 2
        for source in sizes
    )


def test_mix_depends_on_seed_but_not_on_partitions_or_slices(spark, monkeypatch):
    docs = documents(spark, [(n, "w " * (1 + n % 7)) for n in range(200)])

    def collect_allocation(df, seed):
        return rows(
            plan_mix(df, [1], budget=0.5, seed=seed).allocation(), "doc_id", "taken"
        )

    baseline = collect_allocation(docs, 1)
    monkeypatch.setattr(mixing, "_slice_bits", lambda n_rows: 14)
    assert (
        collect_allocation(docs.repartition(7), 1)
        == baseline
        != collect_allocation(docs, 2)
    )


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs = documents(
        spark, [(n, "a b", "en", source) for n, source in enumerate(["x", None, "y"])]
    )
    mix = plan_mix(docs, {"x": 5, None: 1, "absent": 9}, budget=100, max_epochs=3)
    assert rows(mix.allocation(), "doc_id", "target", "taken") == [
        (0, 6, 6),
        (1, 6, 6),
        (2, 0, 0),
    ]
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, [1, -1])


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir)
    texts_and_sources = rows(read_documents(spark, sample_dir), "text", "source")
    assert_matches_training_mix(mix.collect(), texts_and_sources)
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()
