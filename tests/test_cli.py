"""Tests for the command-line interface."""

import pytest

from pagehop.cli import main
from pagehop.operators.frames import literal_table
from pagehop.sources.tables import REQUESTS_SCHEMA
from pagehop.sources.versions import VersionedFolder
from tests.comparing import rows
from tests.graphs import SMALL_LINKS, SMALL_TITLES


@pytest.fixture(scope="module")
def small_files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    for name, records in (("titles", SMALL_TITLES.items()), ("links", SMALL_LINKS)):
        (folder / name).write_text(
            "".join(f"{left}\t{right}\n" for left, right in records)
        )
    return ["--files", str(folder / "titles"), str(folder / "links")]


def test_generate_load_and_query_end_to_end(spark, tmp_path, capsys):
    titles_path, links_path, store_path = (
        str(tmp_path / name) for name in ("titles", "links", "store")
    )
    main(["numbered-pages", titles_path])
    main(
        [
            "named-pages",
            titles_path,
            "--pages",
            "20",
            "--first",
            "Ann",
            "--last",
            "Lee",
            "Ode",
        ]
    )
    main(["random-links", links_path, "--pages", "20"])
    main(["load", titles_path, links_path, store_path])
    assert "Loaded 20 pages and 300 links: 20 vertices" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["load", titles_path, f"{links_path}-mistyped", store_path])
    main(["path", "ann lee", "ann ode", "--separator", "_", "--store", store_path])
    stdout = capsys.readouterr().out
    assert stdout.index("ann_ode") < stdout.index("ann_lee")

    requests_path = str(tmp_path / "requests")
    output_path = str(tmp_path / "answers")
    request_rows = [(1, "rank", "Ann Lee", None, None), (2, "deep", "ann ode", None, 1)]
    literal_table(spark, request_rows, REQUESTS_SCHEMA).write.parquet(requests_path)
    options = [
        "--iterations",
        "2",
        "--personal-iterations",
        "2",
        "--max-iterations",
        "1",
    ]
    options += ["--separator", "_"]
    for _ in range(2):
        main(
            [
                "answer",
                requests_path,
                *options,
                "--store",
                store_path,
                "--output",
                output_path,
            ]
        )
        assert (
            rows(VersionedFolder(spark, output_path).read_table(), "status")
            == [("ok",)] * 2
        )


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        (["rank-name", "Alan Turing", "--personal-iterations", "2"], "id", [10, 11]),
        (["separation", "lord byron", "young ada"], "steps", [4]),
        (["related", "prize", "--distinct", "--iterations", "2"], "neighbor_id", [1]),
        (
            ["deep", "lord", "5", "--max-iterations", "1", "--tolerance", "0.1"],
            "id",
            [5],
        ),
    ],
)
def test_query_commands_write_results(
    spark, small_files, tmp_path, command, column, expected
):
    output_path = str(tmp_path / "output")
    main([*command, *small_files, "--output", output_path])
    assert rows(VersionedFolder(spark, output_path).read_table(), column) == list(
        zip(expected)
    )


def test_run_command_passes_options_to_builtin_job(spark, awkward_dir, capsys):
    main(["run", "search.match_name_tiers", awkward_dir, "name=塔 zelk"])
    assert "|塔 🌋 zelk|ordered|" in capsys.readouterr().out
    for invalid_args in (
        ["search.nothing", awkward_dir],
        ["search.match_name_tiers", awkward_dir, "x=1"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["run", *invalid_args])


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["report", "ada byron"], "required: folder"),
        (["rank-name", "ada"], "one first and one last name"),
        (["related", "ada", "--tolerance=-1"], "must not be negative"),
        (["related", "ada", "--iterations", "0"], "at least 1"),
        (["deep", "ada", "1", "--max-iterations", "0"], "at least 1"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, small_files, capsys, command, message
):
    with pytest.raises(SystemExit, match="2"):
        main([*command, *small_files])
    assert message in capsys.readouterr().err
