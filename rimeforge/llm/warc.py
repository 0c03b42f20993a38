"""Write web pages as compressed WARC archives and read archives of any size in parallel.

Gzip is not splittable, but a WARC archive is a sequence of independent gzip members. The reader
splits files into byte ranges. Each task scans its range for the gzip magic bytes, validates a
candidate by decoding it, and reads the records that start inside the range. No index is needed.

Tasks open files through ``pyarrow.fs``, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimeforge.errors import TargetExistsError
from rimeforge.llm.tasks import map_batches, sanitize_text
from rimeforge.llm.warc_records import (
    CorruptArchiveError,
    Record,
    digest,
    build_gzip_member,
    build_message,
    read_records_in_range,
    parse_message,
)
from rimeforge.operators.joins import join_dimension
from rimeforge.sources.folders import Folder
from rimeforge.sources.scratch import materialize

RECORDS = """
    file string, offset bigint, compressed_bytes bigint, record_type string, record_id string,
    url string, page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string,
    payload binary, headers map<string, string>
"""

_FILES = "pending string, name string, n_records bigint"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:blank"
_URL_SIGNS = "!#$%&'()*+,/:;=?@[]"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**22
_ROWS_AT_A_TIME = 64


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    The payload is the full HTML in UTF-8. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID becomes a *response*, and the others become
    *revisits* that reference it and omit the payload. ``captured_at`` sets the record date and
    defaults to the current time.

    Null HTML becomes an empty payload, a null or empty URL is written as about:blank, and invalid
    URL characters are percent-encoded. Pages with a null ID and rows tied for the largest ID are
    always responses. Other columns are ignored. Empty input produces a directory with no archives.

    ``output_dir`` must not exist. Files roll over once they reach ``file_bytes``. They are staged
    under hidden names until all are written, and only those from each task's accepted attempt are
    committed, so failed or speculative attempts add no records. ``_SUCCESS`` is written last.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.exists("."):
        raise TargetExistsError(f"{output_dir} exists already")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    target_uri = target.path()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (_serialize_page(page, date) for page in _iter_rows(batches))
        file_prefix = f"part-{TaskContext.get().partitionId():05d}"
        for file in _write_files(members, target_uri, file_prefix, file_bytes):
            yield pa.RecordBatch.from_pylist([file])

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _commit_files(batch.to_pylist(), target_uri)
            yield batch

    staged = map_batches(
        _add_revisit_targets(pages, min_revisit_bytes), write_partition, _FILES
    )
    committed = map_batches(
        materialize(staged, "archive-files"), commit_partition, _FILES
    )
    n_records = committed.agg(F.sum("n_records")).first()[0] or 0
    target.create("_SUCCESS", b"")
    return n_records


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or under ``path`` into one ``RECORDS`` row per record.

    ``payload`` is the HTTP body, or the whole block for non-HTTP records; its size and base32 SHA-1
    are computed on read. Revisits have no payload, so both values come from their headers.
    ``page_id`` and ``refers_to`` are null for archives written by other tools. A corrupt file fails
    the job with an error that names the file.

    Each task reads ``split_bytes``, by default a quarter of ``spark.sql.files.maxPartitionBytes``.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = split_bytes or sql_conf.filesMaxPartitionBytes() // 4
    read_options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**read_options)
        .load(path)
        .where("length > 0")
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select("path", "length", explode(starts).alias("start"))
    n_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(n_bytes // split_bytes + 1, spark.sparkContext.defaultParallelism)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            for rows in _read_split(
                split["path"], split["length"], split["start"], split_bytes
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(splits.repartition(n_tasks), read_partition, RECORDS)


def _add_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page that each duplicate refers to, or null otherwise.

    The aggregation uses hashes rather than payloads. Pages are shuffled only if the table of
    duplicates is too large to broadcast.
    """
    payload = sanitize_text("html").cast("binary")
    can_deduplicate = col("page_id").isNotNull() & (
        length(payload) >= min_revisit_bytes
    )
    hashed = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        when(can_deduplicate, unhex(sha2(payload, 256))).alias("content"),
    )
    content_hashes = materialize(hashed.drop("payload"), "contents")
    duplicates = (
        content_hashes.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("least"),
        )
        .where(col("least") < col("original.page_id"))
    )
    duplicates = materialize(duplicates.drop("least"), "repeated")
    joined = join_dimension(
        hashed, duplicates, "content", "left", ["page_id", "url"], content_hashes
    )
    original = when(col("page_id") < col("original.page_id"), col("original"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest, date),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return build_gzip_member(
        headers,
        build_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _record_id(page: dict, payload_digest: str, date: str) -> str:
    """Build a deterministic record ID that revisits and task retries can reproduce."""
    name = f"{page['url']} {page['page_id']} {payload_digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URL_SIGNS) or _NO_URL


def _write_files(
    members: Iterator[bytes], uri: str, file_prefix: str, file_bytes: int
) -> Iterator[dict]:
    """Write hidden staging files and yield a ``_FILES`` row for each."""
    fs, output_dir = _resolve_filesystem(uri)
    for file_idx, first_member in zip(count(), members):
        pending = f".{uuid.uuid4().hex}.pending"
        n_records = 0
        fs.create_dir(output_dir)
        with fs.open_output_stream(
            f"{output_dir}/{pending}", None, _BUFFER_BYTES
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                n_records += 1
                if archive.tell() >= file_bytes:
                    break
        yield {
            "pending": pending,
            "name": f"{file_prefix}-{file_idx:03d}.warc.gz",
            "n_records": n_records,
        }


def _commit_files(files: Iterable[dict], uri: str) -> None:
    """Rename staged files to their final names, unless an earlier attempt already did."""
    fs, output_dir = _resolve_filesystem(uri)
    for file in files:
        final_path = f"{output_dir}/{file['name']}"
        try:
            fs.move(f"{output_dir}/{file['pending']}", final_path)
        except OSError:
            if not fs.get_file_info(final_path).is_file:
                raise


def _read_split(uri: str, size: int, start: int, n_bytes: int) -> Iterator[list[dict]]:
    fs, path = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
        try:
            for record in read_records_in_range(archive, size, start, start + n_bytes):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from None
    if rows:
        yield rows


def _record_to_row(uri: str, record: Record) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        n_bytes = _parse_int(http_headers.get("content-length"))
        payload_digest = headers.get("warc-payload-digest", "")
    else:
        n_bytes = len(payload)
        payload_digest = digest(payload)
    return {
        "file": uri,
        "offset": record.start,
        "compressed_bytes": record.end - record.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("warc-page-id")),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload_bytes": n_bytes,
        "payload_digest": payload_digest.removeprefix("sha1:") or None,
        "payload": payload,
        "headers": headers,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_A_TIME):
            yield from batch.slice(start, _ROWS_AT_A_TIME).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, ':/@')}"
    )
