"""Test that streaming jobs give consistent results across micro-batches, a crash and a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagehop.operators.frames import literal_table
from pagehop.operators.weak_components import with_member_counts
from pagehop.queries import files_sql, updates, updates_sql
from pagehop.queries.inputs import load_main_graph
from pagehop.sources import parts
from pagehop.sources.link_files import valid_links
from pagehop.sources.tables import SCHEMAS, read_table, stream_files, table_path
from pagehop.sources.upsert_table import UpsertTable
from pagehop.sources.versions import VersionedFolder
from pagehop.streaming.components import IncrementalComponents
from pagehop.streaming.link_ingest import LinkIngest
from pagehop.streaming.mutual_links import IncrementalMutualLinks
from pagehop.streaming.running import await_queries
from pagehop.streaming.searches import DailyTopNames, SearchAnswers
from pagehop.streaming.titles import IncrementalTitles
from tests.comparing import assert_matches_sql, rows, corrupt_unneeded_part_files


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table as three files, crashing the job partway through the first and restarting."""
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    original_merge = UpsertTable.merge

    def merge_and_crash(table, batch_df):
        original_merge(table, batch_df)
        raise RuntimeError("crashed on purpose")

    def run(job_class, table_name, *args):
        source_table = pq.read_table(table_path(awkward_dir, table_name))

        def write_input_file(index):
            pq.write_table(source_table[index::3], input_dir / f"{index}.parquet")

        def run_once():
            job = job_class(spark, job_dir)
            stream_df = stream_files(
                spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
            )
            await_queries(job.start(stream_df, *args))
            return job

        write_input_file(2)
        with monkeypatch.context() as patch:
            patch.setattr(UpsertTable, "merge", merge_and_crash)
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                run_once()
        write_input_file(0)
        write_input_file(1)
        return run_once()

    return run


def test_title_upserts(spark, awkward_dir, run_with_a_crash):
    titles_df = read_table(spark, awkward_dir, "page_titles")
    job = run_with_a_crash(IncrementalTitles, "title_changes", titles_df)
    assert_matches_sql(job.read(), updates_sql.CURRENT_TITLES, awkward_dir)


def test_link_ingest(spark, awkward_dir, run_with_a_crash):
    job = run_with_a_crash(LinkIngest, "link_lines")
    assert_matches_sql(job.read(), updates_sql.INGESTED_LINK_COUNTS, awkward_dir)
    assert_matches_sql(job.quarantined(), files_sql.MALFORMED_LINK_LINES, awkward_dir)
    assert rows(job.links()) == rows(
        valid_links(read_table(spark, awkward_dir, "link_lines"))
    )


def test_mutual_links(spark, awkward_dir, run_with_a_crash):
    links_df = read_table(spark, awkward_dir, "page_links")
    job = run_with_a_crash(IncrementalMutualLinks, "link_changes", links_df)
    assert set(rows(job.shifts(), "outcome")) == {("gained",), ("lost",)}
    assert_matches_sql(job.shifts(), updates_sql.MUTUAL_LINK_SHIFTS, awkward_dir)


def test_weak_components(spark, awkward_dir, run_with_a_crash):
    titles_df = read_table(spark, awkward_dir, "page_titles")
    job = run_with_a_crash(IncrementalComponents, "page_links", titles_df)
    assert_matches_sql(
        with_member_counts(job.read()), updates_sql.SIZED_WEAK_COMPONENTS, awkward_dir
    )


def test_search_answers(spark, awkward_dir, run_with_a_crash):
    job = run_with_a_crash(
        SearchAnswers, "name_searches", load_main_graph(spark, awkward_dir)
    )
    assert_matches_sql(job.read(), updates_sql.SEARCH_ANSWERS, awkward_dir)


def test_daily_top_names(awkward_dir, run_with_a_crash):
    job = run_with_a_crash(DailyTopNames, "name_searches")
    assert_matches_sql(job.read(), updates_sql.DAILY_TOP_NAMES, awkward_dir)


def test_late_link_updates_component_labels_incrementally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    input_dir = str(tmp_path / "inbox")
    job = IncrementalComponents(spark, str(tmp_path))
    labels = VersionedFolder(spark, str(tmp_path / "labels"))

    def ingest_links(links):
        literal_table(spark, links, SCHEMAS["page_links"]).write.parquet(
            input_dir, mode="append"
        )
        stream_df = stream_files(spark, input_dir, SCHEMAS["page_links"])
        await_queries(
            job.start(stream_df, literal_table(spark, [], SCHEMAS["page_titles"]))
        )

    ingest_links([(page, page % 2) for page in range(2, 1001)])
    corrupt_unneeded_part_files(
        spark, Path(labels.current().path), "id IN (4, 5) OR id = parent"
    )
    ingest_links([(4, 5)])
    assert rows(labels.read_table()) == [(999, 1000, 1001, 0), (1000, 1000, 1001, 0)]


def test_streaming_job_uses_rocksdb_state_store(spark, awkward_dir, tmp_path):
    updates.stream_daily_top_names(spark, awkward_dir, folder=str(tmp_path))
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()


def test_predefined_job_ingests_files_appended_to_table(spark, awkward_dir, tmp_path):
    searches = pq.read_table(table_path(awkward_dir, "name_searches"))
    table_dir = tmp_path / "name_searches.parquet"
    table_dir.mkdir()
    for index in range(2):
        pq.write_table(searches[index::2], table_dir / f"{index}.parquet")
        top_names_df = updates.stream_daily_top_names(
            spark, str(tmp_path), folder=str(tmp_path / "job")
        )
    assert_matches_sql(top_names_df, updates_sql.DAILY_TOP_NAMES, awkward_dir)
