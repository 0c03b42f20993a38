import gzip
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rimeforge.errors import HiddenInputError
from rimeforge.settings import configured
from rimeforge.sources.delimited import explode_lines, read_lines, scan_delimited
from tests.support import make_df, max_partition_fraction, rows, collect_job_metrics


def test_fields_are_neither_unquoted_nor_trimmed(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        'h\n"a,b", c\n\n,\nx，y\x85z\u2028\n', encoding="utf-8"
    )
    scanned = scan_delimited(spark, str(tmp_path / "f.csv"), ["one", "two"])
    assert rows(scanned, "file_name", "line_no", "n_fields", "one", "two") == [
        ("f.csv", 2, 3, '"a', 'b"'),
        ("f.csv", 3, 1, "", None),
        ("f.csv", 4, 2, "", ""),
        ("f.csv", 5, 1, "x，y\x85z\u2028", None),
    ]


@pytest.mark.parametrize("sep", ["\t", "|", ".", "\\", "，", "::", "d"])
def test_separator_is_matched_literally(spark, tmp_path, sep):
    (tmp_path / "f").write_text(f"h\na,a{sep}b{sep}\n", encoding="utf-8")
    scanned = scan_delimited(spark, str(tmp_path), ["x", "y", "z"], sep)
    assert rows(scanned, "n_fields", "x", "y", "z") == [(3, "a,a", "b", "")]


def test_reads_directory_recursively_with_edge_case_files(spark, tmp_path):
    input_dir = tmp_path / "a delivery"
    (input_dir / "day=1").mkdir(parents=True)
    (input_dir / "day=1" / "小韻 +%20.csv").write_bytes(b"h\r1\r2")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"h\r\n3\r\n"))
    (input_dir / "empty.csv").write_bytes(b"")
    (input_dir / "header.csv").write_bytes(b"4\n")
    assert rows(
        scan_delimited(spark, str(input_dir), ["x"]), "file_name", "line_no", "x"
    ) == [
        ("day=1/小韻 +%20.csv", 2, "1"),
        ("day=1/小韻 +%20.csv", 3, "2"),
        ("packed.csv.gz", 2, "3"),
    ]


@pytest.mark.parametrize(
    "name", ["_b.csv", ".c.csv", "_late/d.csv", "x/y/_e.csv", "f._COPYING_"]
)
def test_files_spark_would_skip_raise_error_with_name(spark, tmp_path, name):
    for file in (tmp_path / "a.csv", tmp_path / name):
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("h\n1\n")
    with pytest.raises(HiddenInputError, match=name.removesuffix("/d.csv")):
        read_lines(spark, str(tmp_path))


def test_ignores_marker_files_but_rejects_explicit_hidden_path(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("in/_day=1", "in/_SUCCESS", "in/.gone.csv.crc", "_alone.csv"):
        (tmp_path / name).write_text("h\n")
    assert rows(read_lines(spark, str(tmp_path / "in"))) == [("_day=1", 1, "h")]
    with pytest.raises(HiddenInputError, match="_alone.csv"):
        read_lines(spark, str(tmp_path / "_alone.csv"))


def test_distinguishes_invalid_utf8_from_literal_replacement_character(spark, tmp_path):
    # The first data line intentionally contains invalid UTF-8.
    (tmp_path / "f").write_bytes(b"h\n\xe6\x9d,x\n" + "\ufffd,x".encode())
    scanned = scan_delimited(spark, str(tmp_path), ["a"])
    assert rows(scanned, "line_no", "n_fields", "a") == [
        (2, None, None),
        (3, 2, "\ufffd"),
    ]


@pytest.mark.parametrize("max_broadcast_splits", [1, 1000])
def test_line_numbers_are_correct_across_splits(
    spark, as_if_large, tmp_path, max_broadcast_splits
):
    endings = ["\n", "\r\n", "\r"]
    for name, n in (("long", 30_000), ("short", 900)):
        text = "".join(f"{i}{endings[i % 3]}" for i in range(1, n + 1))
        (tmp_path / name).write_bytes(text.encode())
    conf = {
        "spark.sql.files.maxPartitionBytes": "7001",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, conf):
        lines = read_lines(spark, str(tmp_path), max_broadcast_splits)
    actual = rows(lines)
    assert len(actual) == 30_900
    assert all(line_no == int(text) for _, line_no, text in actual)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\r\n\x85\xe6\xffa,")).map(bytes), min_size=25)
)
def test_explode_lines_splits_only_on_line_endings(spark, contents):
    files = make_df(spark, list(enumerate(contents)), "file int, content binary")
    expected = [
        (file, line_no, line)
        for file, content in enumerate(contents)
        for line_no, line in enumerate(content.splitlines() or [b""], 1)
    ]
    lines = explode_lines(files, "content")
    assert rows(lines, "file", "line_no", col("line_text").cast("binary")) == expected


def test_large_file_is_split_across_partitions(spark, as_if_large):
    content = "".join(f"{i}\r\n" for i in range(1, 2**17 + 1)).encode()
    lines = explode_lines(
        make_df(spark, [(1, content)], "file int, content binary"), "content"
    )
    assert lines.filter("line_no = bigint(line_text)").count() == lines.count() == 2**17
    assert max_partition_fraction(lines) < 1 / 3


@pytest.mark.parametrize("block_bytes", [1, 2, 3])
def test_handles_block_boundary_at_any_byte(spark, block_bytes):
    contents = [bytes(seq) for n in range(7) for seq in product(b"\r\n\xe6 ", repeat=n)]
    files = make_df(
        spark, [(-1, None), *enumerate(contents)], "file int, content binary"
    )
    expected = [
        (file, line_no, line)
        for file, content in enumerate(contents)
        for line_no, line in enumerate(content.splitlines() or [b""], 1)
    ]
    lines = explode_lines(files, "content", block_bytes)
    actual = rows(lines, "file", "line_no", col("line_text").cast("binary"))
    assert actual == [(-1, None, None), *expected]


def test_large_file_is_shuffled_once_as_raw_blocks(spark, as_if_large):
    texts = ["東" * 100_000, *(f"{i},東,德紅切" for i in range(50_000)), "同" * 100_000]
    content = "\r\n".join(texts).encode()
    files = make_df(spark, [(1, content)], "file int, content binary")
    lines = explode_lines(files, "content", block_bytes=2**16)
    actual = []
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        metrics = collect_job_metrics(spark, lambda: actual.extend(rows(lines)))
    assert [text for *_, text in actual] == texts
    assert 10 < metrics.rows_shuffled < 30 and metrics.bytes_shuffled < len(content)


def test_rejects_empty_separator(spark, tmp_path):
    (tmp_path / "f").write_text("h\n")
    with pytest.raises(ValueError, match="separator"):
        scan_delimited(spark, str(tmp_path), ["a"], sep="")
