import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PythonException

from rimeforge.errors import TargetExistsError
from rimeforge.llm import queries, warc
from rimeforge.llm.warc import read_warc, write_warc
from rimeforge.llm.warc_records import (
    CorruptArchiveError,
    build_gzip_member,
    read_records_in_range,
)
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import make_df, sort_rows, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def resource(block):
    return build_gzip_member({"WARC-Type": "resource"}, block)


def read_blocks_by_range(archive, n_bytes):
    return [
        record.block
        for start in range(0, len(archive), n_bytes)
        for record in read_records_in_range(
            io.BytesIO(archive), len(archive), start, start + n_bytes
        )
    ]


@pytest.mark.parametrize("n_bytes", [1, 2, 3, 97, 10**6])
def test_each_record_belongs_to_exactly_one_range(n_bytes):
    blocks = [
        b"",
        b"\r\n\r\n",
        b"\x1f\x8b\x08" * 5,
        random.Random(1).randbytes(300),
        b"last",
    ]
    assert read_blocks_by_range(b"".join(map(resource, blocks)), n_bytes) == blocks


def test_archive_nested_in_payload_is_not_parsed_as_records():
    rng = random.Random(2)
    nested_members = [resource(rng.randbytes(3000)) for _ in range(60)]
    blocks = [
        b"first",
        b"".join(nested_members),
        gzip.compress(b"no record") + rng.randbytes(9000),
    ]
    archive = b"".join(
        gzip.compress(gzip.decompress(resource(block)), 0) for block in blocks
    )
    assert any(member in archive for member in nested_members)
    assert read_blocks_by_range(archive, 5000) == blocks


@pytest.mark.parametrize("n_bytes", [50, 10**6])
def test_corrupt_archive_raises(n_bytes):
    # These archives are corrupted on purpose.
    first, second, third = map(resource, (b"one", b"two", b"three"))
    for corrupt_archive in (
        first + second[:-3],
        first + b"junk" + second,
        first + second[5:] + third,
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupt_archive, n_bytes)


@pytest.mark.parametrize("min_revisit_bytes", [0, 2])
def test_round_trip_with_revisits_nulls_and_ties(
    spark, as_if_large, target, min_revisit_bytes
):
    long_text = random_text(random.Random(3), 300_000)
    html_bodies = [
        "é",
        "b",
        "é",
        None,
        "",
        long_text,
        long_text,
        "\r\n\r\nWARC/1.1\r\n",
        "b",
    ]
    pages = [(i, f"http://example.com/{i}", html) for i, html in enumerate(html_bodies)]
    pages += [pages[2], (None, None, "é"), (-5, "http://example.com/a b\r\nX: y", "é")]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, PAGE_SCHEMA), "payload", "content", "original"
    )
    assert write_warc(pages_df, target, min_revisit_bytes=min_revisit_bytes) == len(
        pages
    )

    revisits = {0: 2, -5: 2, 5: 6} | ({} if min_revisit_bytes else {1: 8, 3: 4})
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    records_df = read_warc(spark, target, split_bytes=50_000)
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert rows(records_df, *columns) == sort_rows(
        (
            page_id,
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            None if page_id in revisits else payload,
        )
        for page_id, payload in payloads
    )
    records_by_page_id = {
        record.page_id: record for record in records_df.drop("payload").collect()
    }
    assert (
        records_by_page_id[0].headers["warc-refers-to"]
        == records_by_page_id[2].record_id
    )
    assert records_by_page_id[None].url == "about:blank"
    assert records_by_page_id[-5].url == "http://example.com/a%20b%0D%0AX:%20y"


def test_writes_deterministic_size_bounded_gzip_files(spark, tmp_path):
    ids_df = spark.range(300, numPartitions=2)
    pages_df = ids_df.selectExpr("id AS page_id", "'' AS url", "hex(id) AS html")
    outputs = []
    for name in ("one run 100%", "another"):
        write_warc(
            pages_df,
            str(tmp_path / name),
            datetime(2024, 5, 1, tzinfo=UTC),
            file_bytes=10_000,
        )
        outputs.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).glob("*.gz")}
        )
    assert outputs[0] == outputs[1] and max(map(len, outputs[0].values())) < 11_000
    decompressed = b"".join(map(gzip.decompress, outputs[0].values()))
    assert decompressed.count(b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n") == 300
    records_df = read_warc(spark, str(tmp_path / "one run 100%"), split_bytes=4000)
    assert rows(records_df, "page_id") == [(i,) for i in range(300)]


def test_handles_empty_table_existing_target_and_truncated_file(spark, target):
    assert write_warc(make_df(spark, [], PAGE_SCHEMA), target) == 0
    assert rows(read_warc(spark, target)) == []
    with pytest.raises(TargetExistsError):
        write_warc(make_df(spark, [], PAGE_SCHEMA), target)
    Path(target, "cut.warc.gz").write_bytes(resource(b"cut off on purpose")[:-9])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_warc(spark, target).collect()


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").to_view("pages")
        expected = sort_rows(connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall())
    assert rows(queries.archived_pages(spark, sample_dir)) == expected


def test_only_committed_task_attempt_is_visible(spark, target):
    blocks = [b"%d" % i for i in range(9)]
    target_uri = f"file:{target}"
    accepted_files = list(
        warc._write_files(map(resource, blocks), target_uri, "part", 500)
    )
    abandoned_files = list(
        warc._write_files(map(resource, blocks[::-1]), target_uri, "part", 1)
    )
    assert 1 < len(accepted_files) < len(abandoned_files)
    for _ in range(2):
        warc._commit_files(accepted_files, target_uri)
    assert rows(read_warc(spark, target), "payload") == [(block,) for block in blocks]
    with pytest.raises(OSError):
        warc._commit_files(
            [{"pending": ".lost.pending", "name": "lost.warc.gz"}], target_uri
        )


def test_normalizes_s3a_uri_for_arrow(monkeypatch):
    monkeypatch.setattr(warc, "FileSystem", SimpleNamespace(from_uri=str))
    # The bucket name is a placeholder.
    assert warc._resolve_filesystem("s3a://example/a b") == "s3://example/a%20b"
