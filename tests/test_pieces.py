"""Tests for reading, writing and concatenating ordered part files, and building from an export."""

import gzip
import zlib
from pathlib import Path

import pytest

from rimeforge.cli import main
from rimeforge.errors import IncompleteInputError, TargetExistsError
from rimeforge.plans import deliveries, exporting, loading
from rimeforge.settings import configured
from rimeforge.sources.datasets import read_tables
from rimeforge.sources.delimited import PARTS_MARKER_FILE, read_lines, scan_delimited
from rimeforge.sources.pieces import concat_part_files, write_part_files
from rimeforge.sources.releases import is_published, open_release
from tests.support import rows


def write_folder(path, files):
    for name, content in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(content)
    return str(path)


def make_numbered_lines(spark, n_lines):
    lines = spark.range(1, n_lines + 1).selectExpr(
        "id AS line_no", "'東' || id AS line_text"
    )
    return lines.repartition(5, "line_text")


def test_line_numbers_continue_across_part_files_but_restart_for_other_files(
    spark, tmp_path
):
    files = {
        "a +%/_PIECES": b"",
        "a +%/part-9": b"header\n2\r",
        "a +%/part-10": b"",
        "a +%/part-11": b"3\r\n\n",
        "a +%/part-100000": b"5",
        "b/_PIECES": b"2\n",
        "b/x": b"header\n",
        "b/y.gz": gzip.compress(b"2\n"),
        "c/x": b"header\n2\n",
        "c/y": b"header\n2\n",
    }
    scanned_df = scan_delimited(spark, write_folder(tmp_path, files), ["x"])
    assert rows(scanned_df, "file_name", "line_no", "x") == [
        *[
            ("a +%", line_no, text)
            for line_no, text in enumerate(["2", "3", "", "5"], 2)
        ],
        *[(name, 2, "2") for name in ("b", "c/x", "c/y")],
    ]
    no_marker_df = scan_delimited(spark, str(tmp_path / "c"), ["x"], as_one_file=True)
    assert rows(no_marker_df, "file_name", "line_no") == [("c", 2), ("c", 3), ("c", 4)]


@pytest.mark.parametrize("n_lines, n_pieces", [(0, 0), (3, 3), (4, 4), (20_000, 9)])
def test_part_files_round_trip_with_small_input_splits(
    spark, target, n_lines, n_pieces
):
    write_part_files(make_numbered_lines(spark, n_lines), target, piece_bytes=20_000)
    assert len(list(Path(target).glob("part-*"))) == n_pieces
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "7001",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, split_conf):
        lines = read_lines(spark, target)
    assert rows(lines) == [("target", i, f"東{i}") for i in range(1, n_lines + 1)]
    with pytest.raises(TargetExistsError):
        write_part_files(make_numbered_lines(spark, 1), target)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_concatenates_part_files_byte_for_byte(spark, tmp_path, is_mounted):
    parts_dir = tmp_path / "some pieces"
    output_file = tmp_path / "whole.txt"
    write_part_files(make_numbered_lines(spark, 5000), str(parts_dir))
    target = str(output_file) if is_mounted else "viewfs://joined/out/whole.txt"
    with configured(
        spark, {"fs.viewfs.mounttable.joined.link./out": tmp_path.as_uri()}
    ):
        concat_part_files(spark, str(parts_dir), target, task_bytes=4099)
        with pytest.raises(TargetExistsError):
            concat_part_files(spark, str(parts_dir), target)
    assert output_file.read_text("utf-8") == "".join(f"東{i}\n" for i in range(1, 5001))


def test_rejects_input_with_missing_part_file(spark, tmp_path, target):
    source = write_folder(
        tmp_path / "in", {PARTS_MARKER_FILE: b"3", "0": b"header\n", "2": b"1,a,b\n"}
    )
    with pytest.raises(IncompleteInputError, match="2 lines"):
        loading.load_headwords(spark, source, target)
    with pytest.raises(IncompleteInputError, match="2 lines"):
        concat_part_files(spark, source, str(tmp_path / "whole"))
    assert not is_published(spark, target) and not (tmp_path / "whole").exists()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write 400 lines and return the bytes of the marker file and the four 100-line part files."""
    parts_dir = tmp_path_factory.mktemp("written") / "file"
    write_part_files(make_numbered_lines(spark, 400), str(parts_dir))
    return [
        path.read_bytes()
        for path in (parts_dir / PARTS_MARKER_FILE, *sorted(parts_dir.glob("part-*")))
    ]


# Synthetic corruptions, all of which preserve the line count.
CORRUPTIONS = {
    "swapped": lambda a, b, c, d: (a, c, b, d),
    "one in place of another": lambda a, b, c, d: (a, b, b, d),
    "cut off in the last line": lambda a, b, c, d: (a, b, c, d[:-2]),
    "one byte changed": lambda a, b, c, d: (a, b.replace(b"150", b"151"), c, d),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_checksum_detects_corrupted_or_reordered_part_files(
    spark, tmp_path, written, damage
):
    marker, *parts = written
    files = {f"part-{i}": part for i, part in enumerate(CORRUPTIONS[damage](*parts))}
    source = write_folder(tmp_path / "in", {PARTS_MARKER_FILE: marker, **files})
    with pytest.raises(IncompleteInputError, match="checksum"):
        read_lines(spark, source)
    with pytest.raises(IncompleteInputError, match="checksum"):
        concat_part_files(spark, source, str(tmp_path / "whole"))
    assert not (tmp_path / "whole").exists()


@pytest.mark.parametrize("as_one_file", [False, True])
def test_marker_is_independent_of_splits_line_endings_and_compression(
    spark, tmp_path, written, as_one_file
):
    marker, a, b, c, d = written
    files = {
        f"x/{PARTS_MARKER_FILE}": marker,
        "x/1.gz": gzip.compress(a + b),
        "x/2": (c + d).replace(b"\n", b"\r\n").removesuffix(b"\r\n"),
        f"y/{PARTS_MARKER_FILE}": marker,
        "y/all": a + b + c + d,
        "z": b"header\n",
    }
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "701",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, split_conf):
        assert (
            read_lines(
                spark, write_folder(tmp_path, files), as_one_file=as_one_file
            ).count()
            == 801
        )


def test_marker_can_be_computed_by_external_tools(spark, tmp_path, written):
    def compute_marker(lines):
        weighted_sum = sum(
            line_no * zlib.crc32(line) for line_no, line in enumerate(lines, 1)
        )
        return f"{len(lines)} {weighted_sum % (2**31 - 1)}\n".encode()

    assert written[0] == compute_marker(b"".join(written[1:]).splitlines())
    # The invalid UTF-8 bytes are synthetic test data.
    lines = [b"header", b"", b"\xff\xfe", b"last"]
    source = write_folder(
        tmp_path, {PARTS_MARKER_FILE: compute_marker(lines), "0": b"\n".join(lines)}
    )
    assert read_lines(spark, source).count() == 4


@pytest.mark.parametrize("mark", [b"many", b"1 2 3", b"1 -2"])
def test_rejects_malformed_marker(spark, tmp_path, mark):
    with pytest.raises(IncompleteInputError, match="must be empty or"):
        read_lines(
            spark, write_folder(tmp_path, {PARTS_MARKER_FILE: mark, "0": b"header\n"})
        )


def test_concat_rejects_part_file_ending_mid_line(spark, tmp_path, target):
    with pytest.raises(IncompleteInputError):
        concat_part_files(
            spark,
            write_folder(tmp_path / "in", {"0": b"header\n1", "1": b"2\n"}),
            target,
        )


def test_rejects_incomplete_export(spark, tmp_path, target):
    with pytest.raises(IncompleteInputError, match="no finished export"):
        exporting.build_from_export(spark, str(tmp_path), target)


def test_export_round_trips_through_every_build_command(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    export_dir = tmp_path / "export"
    concat_dir = tmp_path / "joined"
    assert main(["export", data_dir, str(export_dir), "--pieces", "6"]) == 0
    assert main(["join-export", str(export_dir), str(concat_dir)]) == 0
    assert len(list(export_dir.glob("*_file/part-*"))) == 12
    syllables, headwords = map(
        rows, read_tables(spark, data_dir, "syllables", "headwords")
    )
    renumbered = [
        (headword_id, *entry[1:]) for headword_id, entry in enumerate(headwords, 1)
    ]

    build_commands = (
        [
            "build",
            f"{export_dir}/syllable_file",
            f"{export_dir}/headword_file",
            "--strict",
        ],
        [
            "build",
            f"{concat_dir}/syllables.csv",
            f"{concat_dir}/headwords.csv",
            "--strict",
        ],
        ["build-export", str(export_dir)],
    )
    for i, command in enumerate(build_commands):
        assert main([*command, str(tmp_path / str(i))]) == 0
        rebuilt = open_release(spark, str(tmp_path / str(i)))
        assert rows(rebuilt.table("syllables")) == syllables
        assert rows(rebuilt.table("headwords")) == renumbered
    appended = deliveries.append_headwords(rebuilt, f"{export_dir}/headword_file")
    assert appended.table("headwords").count() == 2 * len(headwords)
