"""Text files stored as ordered part files so they can be written in parallel.

A logical file is a folder of part files split on line boundaries, plus a marker file that records
the line count and checksum::

    <file>/_PIECES
    <file>/part-00000-*.txt
    <file>/part-00001-*.txt

``delimited.read_lines``, and therefore every loader, reads the folder as one file with one header.
"""

import math
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, octet_length, sequence

from rimeforge.errors import TargetExistsError
from rimeforge.sources.delimited import (
    decode_file_uri,
    compute_file_fingerprint,
    part_file_sort_key,
    reject_hidden_input,
)
from rimeforge.sources.folders import Folder
from rimeforge.sources.marks import Mark, checksum
from rimeforge.sources.shipping import ship_library

MIN_PART_FILES = 4
PART_FILE_BYTES = 2**27

_FILE_SCHEME = "file:"
_BUFFER_BYTES = 2**22


def write_part_files(
    lines: DataFrame,
    path: str,
    min_parts: int = MIN_PART_FILES,
    piece_bytes: int = PART_FILE_BYTES,
) -> None:
    """Write ``line_text`` as part files in a new folder, ordered by the 1-based ``line_no``.

    Lines are divided evenly into parts of about ``piece_bytes`` each. At least ``min_parts`` are
    written if there are enough lines. The marker is written first so that readers reject the
    partial output of an interrupted job.
    """
    folder = Folder(lines.sparkSession, path)
    if folder.exists("."):
        raise TargetExistsError(f"{path} exists already")
    size_expr = F.sum(octet_length("line_text") + 1)
    n_bytes, n_lines, file_checksum = lines.agg(
        size_expr, count("*"), checksum(col("line_no"))
    ).first()
    n_parts = min(max(math.ceil((n_bytes or 0) / piece_bytes), min_parts), n_lines)
    Mark(n_lines, file_checksum).write(folder)
    if n_lines:
        partition_id = expr(
            f"int(CAST(line_no - 1 AS DECIMAL(20)) * {n_parts} DIV {n_lines})"
        )
        sorted_lines = lines.repartitionById(
            n_parts, partition_id
        ).sortWithinPartitions("line_no")
        writer = (
            sorted_lines.select("line_text")
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
        )
        writer.text(path, compression="none", lineSep="\n")


def concat_part_files(
    spark: SparkSession, path: str, target: str, task_bytes: int = PART_FILE_BYTES
) -> str:
    """Concatenate a folder's part files, byte for byte, into the new file ``target``.

    If both paths are on a mounted file system shared by the executors, each task copies up to
    ``task_bytes`` to its offset in the target. Other file systems allow only one writer per file,
    so the parts are streamed sequentially; building directly from the parts is much faster.

    The output is renamed to ``target`` only after verifying that it contains every line. This
    rejects compressed parts, parts that end mid-line, and any corruption the ``Mark`` detects.
    """
    source = Folder(spark, path)
    target_file = Folder(spark, target)
    if target_file.exists("."):
        raise TargetExistsError(f"{target} exists already")
    reject_hidden_input(source)
    marker = Mark.read(source)
    if marker.n_lines is None:
        marker = Mark(spark.read.text(path).count())

    parent_path, target_name = target_file.path().rsplit("/", 1)
    target_dir = Folder(spark, f"{parent_path}/")
    temp_name = f"unfinished-{uuid.uuid4().hex}-{target_name}"
    files = spark.read.format("binaryFile").load(path)
    part_files = files.select(
        decode_file_uri(col("_metadata.file_path")).alias("piece"), "length"
    )
    if source.path().startswith(_FILE_SCHEME) and parent_path.startswith(_FILE_SCHEME):
        _copy_in_parallel(
            part_files,
            target_dir.path(temp_name).removeprefix(_FILE_SCHEME),
            task_bytes,
        )
    else:
        sorted_parts = part_files.orderBy(
            part_file_sort_key(col("piece"))
        ).toLocalIterator()
        target_dir.create_from(temp_name, (row.piece for row in sorted_parts))

    temp_path = target_dir.path(temp_name)
    marker.require(
        compute_file_fingerprint(spark, temp_path), f"{temp_path}, joined from {path},"
    )
    target_dir.move(temp_name, target_name)
    return target


def _copy_in_parallel(part_files: DataFrame, file: str, task_bytes: int) -> None:
    """Copy the part files into ``file`` in parallel.

    Tasks are idempotent: a retry writes the same bytes at the same offset.
    """
    window = Window.partitionBy(lit(0)).orderBy(part_file_sort_key(col("piece")))
    range_starts = sequence(lit(0), col("length") - 1, lit(task_bytes))
    byte_ranges = (
        part_files.filter("length > 0")
        .withColumn("offset", F.sum("length").over(window) - col("length"))
        .withColumn("start", explode(range_starts))
        .selectExpr(
            "piece", "start", f"least(length - start, {task_bytes})", "offset + start"
        )
    )
    n_tasks = math.ceil((part_files.agg(F.sum("length")).first()[0] or 1) / task_bytes)
    Path(file).parent.mkdir(parents=True, exist_ok=True)
    Path(file).touch(exist_ok=False)
    ship_library(part_files.sparkSession)
    copied_ranges = byte_ranges.repartition(n_tasks).mapInArrow(
        partial(_copy_byte_ranges, file=file), byte_ranges.schema
    )
    copied_ranges.write.format("noop").mode("append").save()


def _copy_byte_ranges(
    batches: Iterator[pa.RecordBatch], file: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part_path, source_offset, n_bytes, target_offset in zip(
            *batch.to_pydict().values()
        ):
            with open(part_path.removeprefix(_FILE_SCHEME), "rb") as source, open(
                file, "r+b"
            ) as target:
                source.seek(source_offset)
                target.seek(target_offset)
                for remaining in range(n_bytes, 0, -_BUFFER_BYTES):
                    target.write(source.read(min(remaining, _BUFFER_BYTES)))
        yield batch
