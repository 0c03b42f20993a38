import pytest

from rimeforge.cli import main
from rimeforge.queries.catalog import QUERIES
from rimeforge.sources.datasets import read_table
from rimeforge.sources.releases import open_release
from rimeforge.streaming.edits import current_states
from rimeforge.streaming.lines import ACCEPTED, ORPHANS, read_routed
from rimeforge.streaming.lookups import hourly_hits
from tests import golden
from tests.support import delete, rows, table


def test_build_maintain_and_query_end_to_end(spark, tmp_path, target, capsys):
    syllables, headwords = golden.write_source_files(tmp_path)
    edits, counts, sql_out = (
        str(tmp_path / name) for name in ("edits", "counts", "answer")
    )
    table(spark, "syllable_edits", [delete(1, day=1, key=2)]).write.parquet(edits)
    for command in (
        ["build", syllables, headwords, target, "--strict"],
        ["append", target, headwords],
        ["compact", target, "--files", "2"],
        ["store-view", target],
        ["upsert", target, syllables],
        ["apply-edits", target, edits],
        ["refresh-view", target],
        ["query", "initial_by_division", target, "--output", counts],
        [
            "sql",
            target,
            "SELECT headword_id, outcome FROM entry_changes",
            "--output",
            sql_out,
        ],
        ["sql", target, "SELECT `音韻描述` FROM `字頭全` WHERE `字頭號` = 15"],
    ):
        assert main(command) == 0

    stdout = capsys.readouterr().out
    assert (
        "is at version 7" in stdout
        and " 20 headwords" in stdout
        and "羣開三B支平" in stdout
    )
    assert (7, "定", 0, 0, 1, 0) in rows(spark.read.parquet(counts))
    assert rows(spark.read.parquet(sql_out)) == [(1, "removed"), (11, "removed")]


def test_merge_fetch_and_export_commands(spark, awkward_dir, tmp_path, target, capsys):
    fetch_dir = str(tmp_path / "fetched")
    export_dir = tmp_path / "files"
    for command in (
        ["merge-books", awkward_dir, target],
        ["fetch-syllables", target, "5000", "--output", fetch_dir],
        ["fetch-entries", target, "0"],
        ["export", target, str(export_dir)],
    ):
        assert main(command) == 0
    assert rows(spark.read.parquet(fetch_dir), "syllable_id", "found") == [
        (5000, False)
    ]
    assert "separator" in capsys.readouterr().out and (export_dir / "_SUCCESS").exists()

    assert main(["insert", target, golden.write_source_files(tmp_path)[0]]) == 1
    assert "primary_key" in capsys.readouterr().err


def test_rejected_command_prints_error_and_exits_nonzero(
    spark, release, target, capsys
):
    assert main(["publish", release.root, target]) == 0
    assert main(["publish", release.root, target]) == 1
    assert "already holds a published release" in capsys.readouterr().err
    assert open_release(spark, target).version == 1


def test_missing_table_and_invalid_sql_print_errors(spark, release, capsys):
    assert main(["query", "search_glosses", release.root]) == 1
    assert "lookups.parquet" in capsys.readouterr().err
    assert main(["sql", release.root, "SELECT colour FROM syllables"]) == 1
    assert "colour" in capsys.readouterr().err


def test_standalone_scan_load_and_compact_commands(spark, tmp_path, awkward_dir):
    syllables, headwords = golden.write_source_files(tmp_path)
    out = {
        name: str(tmp_path / name)
        for name in ("scan", "sounds", "entries", "editions", "few")
    }
    for command in (
        [
            "scan",
            headwords,
            "--columns",
            "key",
            "rest",
            "--sep",
            "，",
            "--output",
            out["scan"],
        ],
        ["load-syllables", syllables, out["sounds"]],
        ["load-headwords", headwords, out["entries"]],
        ["build-editions", f"{awkward_dir}/source_files.parquet", out["editions"]],
        ["compact-table", out["scan"], out["few"], "--key", "file_name", "line_no"],
    ):
        assert main(command) == 0

    assert rows(spark.read.parquet(out["few"]).dropna(), "rest") == [("water lily",)]
    assert open_release(spark, out["sounds"]).table("syllables").count() == 10
    assert open_release(spark, out["entries"]).table("headwords").count() == 10
    assert "verdicts" in open_release(spark, out["editions"])


@pytest.mark.parametrize(
    ("command", "source", "needs_release", "read"),
    [
        (
            "stream-syllables",
            "syllable_lines",
            False,
            lambda s, t: read_routed(s, t, ACCEPTED),
        ),
        (
            "stream-headwords",
            "headword_lines",
            True,
            lambda s, t: read_routed(s, t, ORPHANS),
        ),
        ("stream-edits", "syllable_edits", False, current_states),
        ("stream-lookups", "lookups", True, hourly_hits),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, awkward_dir, release, tmp_path, target, command, source, needs_release, read
):
    input_dir = str(tmp_path / "inbox")
    read_table(spark, awkward_dir, source).write.parquet(input_dir)
    assert (
        main([command, input_dir, *([release.root] if needs_release else []), target])
        == 0
    )
    assert not spark.streams.active
    assert not read(spark, target).isEmpty()


def test_list_prints_every_query_with_one_line_summary(capsys):
    assert main(["list"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(QUERIES)
    assert all(line.endswith(".") for line in output_lines)
