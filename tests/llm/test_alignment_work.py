"""Tests that the passage search skips redundant work."""

import numpy as np

from pagehop.llm import alignment, passages


def test_shared_passage_is_reported_for_only_one_source(monkeypatch):
    monkeypatch.setattr(alignment, "HITS_PER_SLICE", 100 * 50)
    segments = [np.r_[1000 * n : 1000 * n + 10, 0:50] for n in range(1, 101)]
    shingles = alignment.hash_uint64(np.concatenate(segments).astype(np.uint64))
    roles = np.ones(100, bool), np.arange(100)
    [overlaps] = alignment.find_overlaps(shingles, 60 * np.arange(101), *roles, 46, 0.8)
    assert np.column_stack(overlaps).tolist() == [
        [query, 0, 10, 60] for query in range(1, 100)
    ]


def test_link_bucket_links_later_and_hot_windows_to_earliest():
    occurrences = [(7, 3, 1), (7, -2, 9), (7, -2, 4), (8, 1, 0), (9, 5, 2)]
    windows = np.array(
        [(*row, 0, 0, True) for row in occurrences], passages.WINDOW_DTYPE
    )
    links = passages._link_bucket(windows, hot=[9])
    assert links["center"].tolist() == [9, 1, 2]
    assert links["source"].field("center").to_pylist() == [4, 4, 2]
