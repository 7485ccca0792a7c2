"""Test stored graphs, cached results, upsert tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from pagehop import Iterations, graph, open_graph
from pagehop.operators.frames import literal_table
from pagehop.operators.iteration import loop_settings
from pagehop.sources import filesystem, parts, upsert_table
from pagehop.sources.link_files import MalformedLinksError
from pagehop.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    shared_folder,
    temporary_tables,
)
from pagehop.sources.upsert_table import UpsertTable
from pagehop.sources.versions import VersionedFolder
from tests.comparing import collect_as_dict, rows, corrupt_unneeded_part_files
from tests.shuffles import get_shuffle_ids_on_disk, get_new_shuffle_ids


def write_dump(folder, titles: str, links: str) -> tuple[str, str]:
    folder.mkdir(exist_ok=True)
    (folder / "titles.tsv").write_text(titles)
    (folder / "links.tsv").write_text(links)
    return str(folder / "titles.tsv"), str(folder / "links.tsv")


def stop(*_):
    raise InterruptedError


def test_results_are_cached_until_files_or_parameters_change(
    spark, tmp_path, monkeypatch
):
    dump_paths = write_dump(tmp_path, "1\ta\n", "1 2\n")
    initial_ranks = rows(open_graph(spark, *dump_paths).ranks(Iterations(1)))
    monkeypatch.setattr(graph, "pagerank", stop)
    assert rows(open_graph(spark, *dump_paths).ranks(Iterations(1))) == initial_ranks
    with pytest.raises(InterruptedError):
        open_graph(spark, *dump_paths).ranks(Iterations(2))
    with pytest.raises(InterruptedError):
        open_graph(spark, *write_dump(tmp_path, "1\ta\n", "1 22\n")).ranks(
            Iterations(1)
        )


def test_discards_only_versions_written_by_same_instance(spark, tmp_path):
    existing_version = VersionedFolder(spark, str(tmp_path)).write_table(spark.range(1))
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write_table(spark.range(2))
    latest_version = folder.write_table(spark.range(3))
    folder.discard_own_versions(keep=[latest_version.name])
    assert folder.names() == [existing_version.name, latest_version.name]


def test_upsert_table_keeps_latest_records_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MERGES_PER_REWRITE", 2)
    schema = "key INT, time INT, value STRING"
    table = UpsertTable(spark, str(tmp_path), ["key"], ["time"])
    table.create_if_absent(
        literal_table(spark, [(1, None, "start"), (2, None, "start")], schema)
    )
    batches = [
        [(1, 5, "newest"), (1, 4, "older")],
        [(3, 1, "first")],
        [(1, 3, "late")],
        [(3, 1, "equal but merged later")],
        [(4, 1, "new")],
    ]
    for batch in batches:
        table.merge(literal_table(spark, batch, schema))
    table.create_if_absent(literal_table(spark, [], schema))
    expected = {1: "newest", 2: "start", 3: "equal but merged later", 4: "new"}
    assert collect_as_dict(table.read(), "key", "value") == expected
    assert len(list(tmp_path.iterdir())) == 5


def test_small_upserts_avoid_full_table_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "MERGES_PER_REWRITE", 2)
    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.create_if_absent(spark.range(1000).selectExpr("id", "0 AS value"))
    [snapshot_dir] = tmp_path.iterdir()
    corrupt_unneeded_part_files(spark, snapshot_dir, "id = 7")
    for value in (1, 2, 3):
        table.merge(spark.range(2000, 2001).selectExpr("id", f"{value} AS value"))
    assert rows(table.lookup(spark.range(7, 8))) == [(7, 0)]
    assert (
        VersionedFolder(spark, str(tmp_path)).current().facts["builds_on"][0]
        == snapshot_dir.name
    )


def test_broadcast_join_prunes_unmatched_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    folder = VersionedFolder(spark, str(tmp_path))
    version = folder.write_table(parts.hash_partition(spark.range(1000), ["id"], 1000))
    corrupt_unneeded_part_files(spark, tmp_path / version.name, "id = 7")
    small_df = materialize(spark.range(9).selectExpr("id", "-id AS value")).filter(
        "value = -7"
    )
    with loop_settings(spark, 1000):
        assert rows(parts.broadcast_join(folder.read_table(), small_df, ["id"])) == [
            (7, -7)
        ]


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    outer_file = materialize(spark.range(1)).inputFiles()[0]
    with temporary_tables():
        inner_file = materialize(spark.range(1)).inputFiles()[0]
    assert filesystem.exists(spark, outer_file)
    assert not filesystem.exists(spark, inner_file)


def test_materialize_and_clean_up_leaves_one_table_owned_by_caller(spark):
    def list_tables() -> set[str]:
        return set(filesystem.list_names(spark, shared_folder(spark), "table-*"))

    job = materialize_and_clean_up(lambda: materialize(materialize(spark.range(2))))
    tables_before = list_tables()
    with temporary_tables():
        assert rows(job()) == [(0,), (1,)]
        assert len(list_tables() - tables_before) == 1
    assert list_tables() == tables_before


def make_mock_cluster_session(conf: dict[str, str]):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session({}))


def test_materialize_cleans_up_shuffle_files(spark):
    shuffle_ids_before = get_shuffle_ids_on_disk(spark)
    materialized_df = materialize(spark.range(100).repartition(3, "id"))
    assert not get_new_shuffle_ids(spark, shuffle_ids_before, 0)
    assert materialized_df.count() == 100
