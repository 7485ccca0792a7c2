"""Tests for each stage of the corpus pipeline. The email address is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from pagehop.llm import queries
from pagehop.llm.corpus import read_documents, read_labels
from pagehop.sources.scratch import materialize
from pagehop.sources.versions import VersionedFolder
from tests.comparing import collect_as_dict, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_tokenizing import expected_ids

STAGES = dict(corpus_pipeline.STAGES)


def run_pipeline_stages(spark, docs, data_dir) -> dict:
    """Run each stage with conflicting columns added to its input and return outputs by stage."""
    outputs = {}
    for name, stage in STAGES.items():
        docs = outputs[name] = materialize(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
    return outputs


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    edge_cases = [
        (9000, None, None, None),
        (9001, ""),
        (None, generate_text("no id")),
        *[(9002, f"{generate_text('twice')} ann@example.org")] * 2,
        (9003, generate_text("long", 30_000)),
    ]
    return materialize(
        read_documents(spark, sample_dir).unionByName(documents(spark, edge_cases))
    )


@pytest.fixture(scope="module")
def outputs(spark, docs, sample_dir):
    return run_pipeline_stages(spark, docs, sample_dir)


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in rows(df, "doc_id"))


def count_words(df) -> int:
    return sum(len(text.split()) for (text,) in rows(df, "text") if text)


def test_all_but_last_stage_preserve_documents_schema(docs, outputs):
    assert [df.dtypes == docs.dtypes for df in outputs.values()] == [True] * 4 + [False]


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample_dir, docs, outputs):
    dropped = count_doc_ids(docs) - count_doc_ids(outputs["toxicity"])
    labels = collect_as_dict(
        queries.toxicity_training_labels(spark, sample_dir), "doc_id", "toxic"
    )
    clean = count_doc_ids(read_labels(spark, sample_dir).filter("toxic = 0"))
    assert sum(labels.get(doc_id, 0) for doc_id in dropped) >= 0.6 * sum(
        labels.values()
    )
    assert len(dropped & clean) <= 0.05 * len(clean)
    assert outputs["toxicity"].exceptAll(docs).isEmpty()


def test_deduplication_keeps_one_document_per_group(outputs):
    before, after = (
        rows(outputs[name], "text") for name in ("toxicity", "near_duplicates")
    )
    assert len(set(after)) == len(after) > 0.95 * len(set(before))
    id_counts = count_doc_ids(outputs["near_duplicates"])
    assert [id_counts[doc_id] for doc_id in (9000, 9001, None, 9002, 9003)] == [
        1,
        0,
        1,
        1,
        1,
    ]


def test_redacts_pii_and_leaves_other_texts_unchanged(outputs):
    before = collect_as_dict(outputs["near_duplicates"], "doc_id", "text")
    after = collect_as_dict(outputs["personal_data"], "doc_id", "text")
    assert before.keys() == after.keys() and after[9002].endswith(" [EMAIL]")
    assert not any(reference_pii_spans(text or "") for text in after.values())
    assert all(
        after[n] == text
        for n, text in before.items()
        if not reference_pii_spans(text or "")
    )


def test_source_mix_upsamples_documents_to_budget(outputs):
    before = outputs["personal_data"]
    after = outputs["source_mix"]
    assert (
        after.distinct().exceptAll(before).isEmpty()
        and max(count_doc_ids(after).values()) == 2
    )
    assert count_words(after) == pytest.approx(1.5 * count_words(before), rel=0.15)


def test_every_copy_is_tokenized(outputs):
    mixed = rows(outputs["source_mix"], "doc_id", "text")
    expected = [(doc_id, expected_ids(text or "")) for doc_id, text in mixed]
    assert rows(outputs["tokens"], "doc_id", "token_ids") == expected


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    read_labels(spark, sample_dir).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    result = VersionedFolder(spark, str(tmp_path / "tokens")).read_table()
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result.isEmpty()
