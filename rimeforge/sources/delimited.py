"""Read unquoted delimited text as numbered lines and positional fields.

Spark's CSV reader is not used because it strips quotes, skips blank lines and converts empty
fields to nulls. This reader treats quotes and whitespace as data and preserves every line.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    count,
    encode,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    try_validate_utf8,
    url_decode,
    when,
    zeroifnull,
)

from rimeforge.errors import HiddenInputError
from rimeforge.sources.folders import Folder
from rimeforge.sources.marks import (
    PARTS_MARKER_FILE,
    Mark,
    sum_checksums,
    checksum,
    shift_checksum,
)
from rimeforge.sources.scratch import materialize, materialize_measured

# Target block size for splitting a file held in a binary column, and the block limit per file.
# Blocks are hash-partitioned, so the load is only balanced when each task gets several.
_BLOCK_BYTES = 2**14
_MAX_BLOCKS = 1024
# Latin-1 maps bytes to characters one-to-one, so invalid UTF-8 survives a split unchanged.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# File names that Spark skips, excluding the marker and checksum files created by writers.
_HIDDEN_FILE_PATTERN = re.compile(
    rf"/(?!_SUCCESS$|{PARTS_MARKER_FILE}$|[^/]*\.crc$)(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)$"
)
_MAX_REPORTED_FILES = 20


def scan_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = ",",
    as_one_file: bool = False,
) -> DataFrame:
    """Read the data lines of a file or folder, mapping fields to ``columns`` by position."""
    return split_fields(
        drop_header_lines(read_lines(spark, path, as_one_file=as_one_file)),
        columns,
        sep,
    )


def read_lines(
    spark: SparkSession,
    path: str,
    max_broadcast_splits: int = 2**20,
    as_one_file: bool = False,
) -> DataFrame:
    """Read every line of a file or folder as ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel, one split per task. A line's number is its position in its
    split plus the line counts of the preceding splits, so no task needs more than one split.
    The lines are materialized first because both passes must see the same splits.

    A folder at any depth that contains a ``PARTS_MARKER_FILE`` is read as one logical file named
    after the folder. Line numbers continue across its part files in ``part_file_sort_key`` order,
    and the folder is rejected if its lines do not match its ``Mark``. ``as_one_file`` reads the
    entire source as one logical file without requiring a marker.

    The default ``max_broadcast_splits`` covers 128 TB of large files. Above that limit, the
    broadcast join is replaced by a single shuffle of the lines.

    Spark cannot read files or subfolders whose names start with ``_`` or ``.``. A source with any
    of these is rejected with an error naming them, except for empty files, ``_SUCCESS`` and
    ``*.crc``.
    """
    source = Folder(spark, path)
    reject_hidden_input(source)
    marker_dirs = (
        marker_path.rpartition("/")[0]
        for marker_path in source.find(PARTS_MARKER_FILE, min_bytes=0)
    )
    markers = {folder: Mark.read(Folder(spark, folder)) for folder in marker_dirs}
    lines = materialize(_scan_lines(spark, path), "lines")
    file_path = decode_file_uri(col("file"))
    folder = regexp_replace(file_path, "/[^/]*$", "")
    logical_file = when(folder.isin(list(markers)), folder).otherwise(file_path)
    logical_file = lit(source.path()) if as_one_file else logical_file
    # Skip reading the line text in this pass unless there is a checksum to verify.
    has_checksums = any(marker.checksum is not None for marker in markers.values())
    splits = _aggregate_split_stats(lines).select(
        "file",
        "split",
        "n_lines",
        (_checksum_within(folder) if has_checksums else lit(0)).alias("checksum"),
        folder.alias("folder"),
        _relative_file_name(logical_file, source.path()).alias("file_name"),
        _line_offset_within(logical_file).alias("shift"),
    )
    splits, n_splits = materialize_measured(splits, "splits", count("*"))
    _verify_fingerprints(splits, markers)
    can_broadcast = n_splits <= max_broadcast_splits
    numbered_lines = lines.join(
        broadcast(splits) if can_broadcast else splits, ["file", "split"]
    ).select("file_name", (col("arrival") + col("shift")).alias("line_no"), "line_text")
    return (
        numbered_lines
        if can_broadcast
        else materialize(numbered_lines, "numbered-lines")
    )


def compute_file_fingerprint(spark: SparkSession, path: str) -> Mark:
    """Compute a file's line count and checksum in a single pass, without materializing it."""
    splits = _aggregate_split_stats(_scan_lines(spark, path)).withColumn(
        "checksum", _checksum_within(col("file"))
    )
    return Mark(*splits.agg(*_fingerprint_aggregates()).first())


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file, its split and an ``arrival`` ID, consecutive per split."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .text(str(path))
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("arrival"),
            col("value").alias("line_text"),
        )
    )


def _aggregate_split_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file", "split").agg(
        count("*").alias("n_lines"),
        F.min("arrival").alias("first_arrival"),
        checksum(col("arrival")).alias("by_arrival"),
        checksum(lit(1)).alias("at_one"),
    )


def _line_offset_within(logical_file: Column) -> Column:
    """Return the per-split offset from ``arrival`` to the line number in ``logical_file``."""
    window = Window.partitionBy(logical_file).orderBy(
        part_file_sort_key(decode_file_uri(col("file"))), "split"
    )
    return F.sum("n_lines").over(window) - col("n_lines") + 1 - col("first_arrival")


def _checksum_within(logical_file: Column) -> Column:
    return shift_checksum(
        col("by_arrival"), col("at_one"), _line_offset_within(logical_file)
    )


def _fingerprint_aggregates() -> tuple[Column, Column]:
    return zeroifnull(F.sum("n_lines")), sum_checksums(col("checksum"))


def reject_hidden_input(source: Folder) -> None:
    """Raise ``HiddenInputError`` if Spark would skip any input because of its name."""
    candidate_paths = (
        [source.path()] if source.is_file() else source.find("{[_.]*,*._COPYING_}")
    )
    hidden_paths = list(
        islice(
            filter(_HIDDEN_FILE_PATTERN.search, candidate_paths), _MAX_REPORTED_FILES
        )
    )
    if hidden_paths:
        raise HiddenInputError(
            f"Spark would skip these; rename or move them: {', '.join(hidden_paths)}"
        )


def part_file_sort_key(file_path: Column) -> Column:
    """Return a natural sort key for part files, so ``part-9`` sorts before ``part-10``."""
    padded = regexp_replace(file_path, "[0-9]+", "0" * 20 + "$0")
    return array(regexp_replace(padded, "0*([0-9]{20,})", "$1"), file_path)


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a scanned file's URI to match the path format used by ``Folder``."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _verify_fingerprints(splits: DataFrame, markers: Mapping[str, Mark]) -> None:
    folders_to_verify = [
        folder for folder, marker in markers.items() if marker != Mark()
    ]
    if not folders_to_verify:
        return
    totals = (
        splits.filter(col("folder").isin(folders_to_verify))
        .groupBy("folder")
        .agg(*_fingerprint_aggregates())
    )
    actual = {folder: Mark(*values) for folder, *values in totals.collect()}
    for folder in folders_to_verify:
        markers[folder].require(actual.get(folder, Mark(0, 0)), folder)


def _relative_file_name(file_path: Column, source_path: str) -> Column:
    """Return a file's path relative to the source folder, or its name if it is the source."""
    prefix = source_path.rstrip("/") + "/"
    return (
        when(file_path.startswith(prefix), substr(file_path, lit(len(prefix) + 1)))
        .when(file_path == source_path, substring_index(file_path, "/", -1))
        .otherwise(file_path)
    )


def explode_lines(
    files: DataFrame, content_col: str, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Explode a binary column of file contents into ``line_no`` and ``line_text`` rows.

    Lines end with LF, CRLF or CR, and a trailing line ending does not add a line. Every file
    produces at least one row: a blank line 1 if it is empty, or a row of nulls if it is null.

    The task that reads a file only counts its line endings, one byte range at a time, and emits
    line-aligned blocks. These are repartitioned and split in parallel, so no single task has to
    hold all of a file's lines.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive, not {block_bytes}")
    other_cols = [name for name in files.columns if name != content_col]
    block_size_sql = (
        f"greatest({block_bytes}, int(ceil(length(`{content_col}`) / {_MAX_BLOCKS})))"
    )
    normalized_sql = _replace_line_endings_sql("_block", crlf=r"\n")
    trimmed_sql = (
        r"substring(_text, 1, length(_text) - int(substring(_text, -1) = binary('\n')))"
    )
    lines_sql = rf"split(decode({trimmed_sql}, '{_BYTE_PRESERVING_ENCODING}'), '\n')"
    # Each reference to a binary column copies its value, so bind it to a lambda variable once.
    blocks_sql = f"transform(array(`{content_col}`), file -> {_file_blocks_sql()})[0]"
    return (
        files.withColumn("_size", expr(block_size_sql))
        .select(*other_cols, expr(f"inline_outer({blocks_sql})"))
        .repartition(*other_cols, "_first")
        .select(*other_cols, "_first", expr(f"{normalized_sql} AS _text"))
        .select(
            *other_cols,
            "_first",
            expr(f"posexplode_outer({lines_sql}) AS (_at, line_text)"),
        )
        .select(
            *other_cols,
            expr("_first + _at AS line_no"),
            encode("line_text", _BYTE_PRESERVING_ENCODING)
            .cast("string")
            .alias("line_text"),
        )
    )


def _replace_line_endings_sql(bytes_sql: str, crlf: str) -> str:
    """Build SQL that replaces each CRLF with ``crlf`` and each remaining CR with LF.

    Spark replaces at the byte level without decoding, so invalid UTF-8 is preserved.
    """
    return (
        rf"binary(replace(replace(string({bytes_sql}), '\r\n', '{crlf}'), '\r', '\n'))"
    )


def _file_blocks_sql() -> str:
    """Build SQL that splits ``file`` into line-aligned blocks.

    Each element holds the bytes (``_block``) and the starting line number (``_first``).
    Every ``_size``-byte range except the last is split after its last line ending, if it has one.
    A line ending belongs to the range containing its last byte, which needs one byte of lookahead.
    """
    normalized_sql = _replace_line_endings_sql(
        "substring(file, upto - _size + 1, _size + 1)", crlf=r" \n"
    )
    return rf"""aggregate(
        IF(length(file) > _size, sequence(_size, length(file) - 1, _size), array()),
        array(struct(0 AS at, 1L AS line)),
        (cuts, upto) -> cuts || transform(
            filter(array(string(substring({normalized_sql}, 1, _size))), text -> contains(text, '\n')),
            text -> struct(
                upto - octet_length(substring_index(text, '\n', -1)) AS at,
                element_at(cuts, -1).line + octet_length(text) - octet_length(replace(text, '\n'))
                    AS line)),
        cuts -> transform(cuts, (cut, no) -> struct(
            cut.line AS _first,
            substring(file, cut.at + 1, coalesce(get(cuts, no + 1).at, length(file)) - cut.at)
                AS _block)))"""


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop line 1 of each file, treating it as the header regardless of its content."""
    return lines.filter(col("line_no") != 1)


def split_fields(lines: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Split ``line_text``, adding ``n_fields`` and one string column per name in ``columns``.

    Empty fields become empty strings and missing fields become null. For lines that are not valid
    UTF-8, ``n_fields`` and all fields are null.
    """
    if not sep:
        raise ValueError("the separator must not be empty")
    escaped_sep = "".join(
        f"\\{c}" if c.isascii() and not c.isalnum() else c for c in sep
    )
    fields = split(try_validate_utf8("line_text"), escaped_sep)
    # Use a generator so each line is split only once. With a projection, every filter on a field
    # would be pushed down with its own copy of the split expression.
    return lines.select("*", explode(array(fields)).alias("_fields")).select(
        *lines.columns,
        array_size("_fields").alias("n_fields"),
        *(
            get("_fields", position).alias(name)
            for position, name in enumerate(columns)
        ),
    )
