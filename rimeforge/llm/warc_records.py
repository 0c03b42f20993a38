"""Serialize WARC 1.1 records as individual gzip members and read them from any byte offset."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from rimeforge.errors import RimeforgeError

# A gzip member starts with two magic bytes and the deflate compression method byte.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"

# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload therefore
# cannot appear as a contiguous sequence of members longer than this many bytes.
_MAX_STORED_BYTES = 65_535
_SCAN_BYTES = 2**16
_INFLATE_BYTES = 2**13


class CorruptArchiveError(RimeforgeError):
    """Raised when no valid record is found at an expected record offset."""


@dataclass(frozen=True)
class Record:
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC record or HTTP response, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message in the ``build_message`` format into its headers and body."""
    head, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member. The output is deterministic."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        build_message("WARC/1.1", headers, block) + _BLANK_LINE, 6, mtime=0
    )


def read_records_in_range(
    archive: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield each record that starts in ``[start, end)``, reading past ``end`` to finish the last.

    Ranges that partition a file yield each record exactly once. Corruption is never silently
    skipped: the preceding reader validates as far ahead as the next range needs to locate its first
    record, and raises on failure.
    """
    offset = _find_first_record_offset(archive, file_size, start, end) if start else 0
    if offset is None:
        return
    while offset < min(end, file_size):
        record = _read_record_at(archive, offset)
        yield record
        offset = record.end
    _validate_record_sequence(archive, file_size, offset)


def _find_first_record_offset(
    archive: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    """Scan a range for gzip magic bytes and return the first top-level record's offset, or None."""
    for chunk_start in range(start, end, _SCAN_BYTES):
        archive.seek(chunk_start)
        data = archive.read(min(_SCAN_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        candidate = data.find(_GZIP_MAGIC)
        while candidate >= 0:
            try:
                _validate_record_sequence(archive, file_size, chunk_start + candidate)
                return chunk_start + candidate
            except CorruptArchiveError:
                candidate = data.find(_GZIP_MAGIC, candidate + 1)
    return None


def _validate_record_sequence(archive: BinaryIO, file_size: int, start: int) -> None:
    """Raise unless valid records continue to EOF or further than a nested archive's could."""
    offset = start
    while offset < file_size and offset - start <= _MAX_STORED_BYTES:
        offset = _read_record_at(archive, offset).end


def _read_record_at(archive: BinaryIO, start: int) -> Record:
    """Decompress a gzip member and validate its checksum, WARC header and Content-Length."""
    archive.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    try:
        while not decompressor.eof and _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            if not (data := archive.read(_INFLATE_BYTES)):
                break
            content += decompressor.decompress(data)
    except zlib.error as error:
        raise CorruptArchiveError(f"no gzip member at byte {start}: {error}") from None
    headers, body = parse_message(bytes(content))
    is_complete = (
        decompressor.eof
        and content.startswith(_VERSION_PREFIX)
        and body.endswith(_BLANK_LINE)
    )
    block = body.removesuffix(_BLANK_LINE)
    content_length = headers.get("content-length", "")
    if not (
        is_complete and content_length.isdecimal() and int(content_length) == len(block)
    ):
        raise CorruptArchiveError(f"no single whole WARC record at byte {start}")
    return Record(start, archive.tell() - len(decompressor.unused_data), headers, block)
