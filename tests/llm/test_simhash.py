"""Tests for SimHash fingerprints and the trie self-join against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from pagehop.llm import bit_trie, hamming_join, queries
from pagehop.llm.corpus import read_documents
from pagehop.llm.hamming_join import link_fingerprints
from pagehop.llm.simhash import fingerprint, near_duplicate_groups
from pagehop.operators.frames import literal_table
from tests.brute_force import shortest_path_lengths, reverse_links
from tests.comparing import collect_as_dict, rows
from tests.llm.corpora import documents, generate_text


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles)
    bit_counts = (
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    )
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingles))


def label_components(vertices, links) -> dict[int, int]:
    labels = {}
    undirected_links = [*links, *reverse_links(links)]
    for vertex in sorted(vertices):
        if vertex not in labels:
            labels |= dict.fromkeys(
                shortest_path_lengths(undirected_links, [vertex]), vertex
            )
    return labels


def close_pairs(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate boundary values and loose fingerprint clusters where only some pairs are close."""
    rng = random.Random(seed)
    values = {0, 1, 2**63, 2**64 - 1}
    for size in (150, 40, *[3] * 30):
        center = rng.getrandbits(64)
        for _ in range(size):
            values.add(
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            )
    return sorted(values)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a É\xa0b\tc",
        "a b c d",
        "a a a a a b",
        generate_text(0),
        "x y z " * 30_000,
    ],
    ids=len,
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("budget", [0, 4, 7])
def test_trie_traversal_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(bit_trie, "PAIRS_AT_ONCE", 50)
    values = make_clustered_fingerprints(seed=budget)
    tries = bit_trie.Tries.build(
        np.array(values, np.uint64), np.array([0, len(values)])
    )
    batches = tries.close_pairs(np.array([0]), np.array([0]), budget)
    actual = [
        (values[min(pair)], values[max(pair)])
        for batch in batches
        for pair in zip(*batch)
    ]
    assert sorted(actual) == close_pairs(values, budget)


@pytest.mark.parametrize(
    ("setting", "value"), [("ROOT_SIZE", 0.01), ("MAX_NODE_SIZE", 40)]
)
def test_links_yield_same_components_as_brute_force(spark, monkeypatch, setting, value):
    monkeypatch.setattr(hamming_join, setting, value)
    values = make_clustered_fingerprints(seed=1)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = rows(
        link_fingerprints(literal_table(spark, zip(signed), "fingerprint BIGINT"), 4)
    )
    actual = label_components(
        values, [(src % 2**64, dst % 2**64) for src, dst in links]
    )
    assert actual == label_components(values, close_pairs(values, 4))
    assert 10 < len(set(actual.values())) < len(values) - 30


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least one word"):
        near_duplicate_groups(documents(spark, []), shingle_words=0)
    with pytest.raises(ValueError, match="bit distance"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 64)


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = collect_as_dict(read_documents(spark, sample_dir), "doc_id", "text")
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    links = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    groups = label_components(hashes, links)
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", groups[doc_id]) for doc_id in sorted(hashes)
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected
