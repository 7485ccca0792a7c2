"""Tests that the passage search shuffles each text once and packs small records compactly."""

import re

import numpy as np

from pagehop.llm import passages
from pagehop.llm.packs import pack
from tests.comparing import rows
from tests.llm.corpora import documents, generate_text


def test_text_join_uses_bucketed_scan_and_drops_temp_table(spark, monkeypatch):
    plans = []
    original_with_texts = passages._with_texts

    def spy_with_texts(*args):
        joined = original_with_texts(*args)
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    monkeypatch.setattr(passages, "_with_texts", spy_with_texts)
    tables_before = spark.catalog.listTables()
    docs = documents(spark, [(doc_id, generate_text("twice", 60)) for doc_id in (1, 2)])
    assert rows(passages.find_repeated_passages(docs)) == [(2, 0, 60, 1, 0, 60, 1.0)]
    assert plans and all(re.search(r"text#.*Bucketed: true", plan) for plan in plans)
    assert spark.catalog.listTables() == tables_before


def test_packed_positions_average_under_two_bytes():
    positions = np.empty(10_000, passages.POSITION_DTYPE)
    positions["doc_id"], positions["position"] = np.divmod(np.arange(10_000), 200)
    packed = pack(positions, positions["doc_id"].astype(np.uint64), 4)["records"]
    assert sum(map(len, packed)) < 2 * len(positions)
