"""Export a stored dictionary to its two source files, and rebuild it from an export."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from rimeforge.errors import ConstraintError, IncompleteInputError, TargetExistsError
from rimeforge.functions.fields import format_numeral, null_to_empty
from rimeforge.functions.sounds import spelling
from rimeforge.operators.ordering import assign_ids
from rimeforge.plans.lines import (
    get_accepted_lines,
    screen_headword_delivery,
    screen_syllable_delivery,
)
from rimeforge.plans.loading import build_release
from rimeforge.schemas import HEADWORD_FIELDS, SYLLABLE_FIELDS, TABLES
from rimeforge.sources.delimited import read_lines
from rimeforge.sources.folders import Folder
from rimeforge.sources.pieces import MIN_PART_FILES, concat_part_files, write_part_files
from rimeforge.sources.releases import Release
from rimeforge.sources.scratch import materialize
from rimeforge.sources.tables import write_table


@dataclass(frozen=True)
class _FileSpec:
    """Field layout and parser for one of the two source files."""

    kind: str
    fields: Sequence[str]
    screen: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        """Column names of the corresponding table, primary key first."""
        return TABLES[f"{self.kind}s"].names

    def separator_problem(self) -> Column:
        values = concat_ws("", *(null_to_empty(col(name)) for name in self.columns))
        return when(values.rlike(r"[,\r\n]"), "separator")


_SYLLABLE_FILE_SPEC = _FileSpec("syllable", SYLLABLE_FIELDS, screen_syllable_delivery)
_HEADWORD_FILE_SPEC = _FileSpec("headword", HEADWORD_FIELDS, screen_headword_delivery)


def export_source_files(
    syllables: DataFrame,
    headwords: DataFrame,
    target: str,
    min_part_files: int = MIN_PART_FILES,
) -> DataFrame:
    """Write both files to a new directory, and return each row's line or its ``problem``.

    ``syllable_file`` and ``headword_file`` have one header and rows sorted by key. Each is a
    directory of ordered part files with a marker, which every loader reads as a single file.

    A row with a comma or a line break in a value (``separator``), or with only one speller
    (``half_spelling``), is quarantined in ``unexported_syllables`` or ``unexported_headwords``.
    ``_SUCCESS`` is written once both files have been read back and verified against the other rows.
    """
    folder = Folder(syllables.sparkSession, target)
    if folder.exists("."):
        raise TargetExistsError(f"{target} exists already")
    has_partial_spelling = isnull("upper_speller") != isnull("lower_speller")
    problem = _SYLLABLE_FILE_SPEC.separator_problem().when(
        has_partial_spelling, "half_spelling"
    )
    syllables = syllables.withColumns(
        {
            "division": format_numeral(col("division_no")),
            "fanqie": spelling(),
            "problem": problem,
        }
    )
    headwords = headwords.withColumn("problem", _HEADWORD_FILE_SPEC.separator_problem())
    report = _export_file(syllables, _SYLLABLE_FILE_SPEC, folder, min_part_files)
    report = report.union(
        _export_file(headwords, _HEADWORD_FILE_SPEC, folder, min_part_files)
    )
    folder.create("_SUCCESS", b"")
    return report


def build_from_export(spark: SparkSession, export_path: str, target: str) -> Release:
    """Build a release in strict mode from a completed export. Entries are renumbered from 1."""
    return build_release(
        spark, *_get_completed_export_paths(spark, export_path), target, strict=True
    )


def concatenate_export_parts(
    spark: SparkSession, export_path: str, target: str
) -> list[str]:
    """Concatenate parts into ``syllables.csv`` and ``headwords.csv`` for single-file readers."""
    return [
        concat_part_files(spark, parts_dir, f"{target}/{file.kind}s.csv")
        for parts_dir, file in zip(
            _get_completed_export_paths(spark, export_path),
            (_SYLLABLE_FILE_SPEC, _HEADWORD_FILE_SPEC),
        )
    ]


def _get_completed_export_paths(spark: SparkSession, export_path: str) -> list[str]:
    folder = Folder(spark, export_path)
    if not folder.exists("_SUCCESS"):
        raise IncompleteInputError(f"{export_path} holds no finished export")
    return [
        folder.path(f"{file.kind}_file")
        for file in (_SYLLABLE_FILE_SPEC, _HEADWORD_FILE_SPEC)
    ]


def _export_file(
    df: DataFrame, file: _FileSpec, folder: Folder, min_part_files: int
) -> DataFrame:
    spark = df.sparkSession
    key = file.columns[0]
    path = folder.path(f"{file.kind}_file")
    line_text = concat_ws(",", *(null_to_empty(col(name)) for name in file.fields))
    valid_rows = df.filter("problem IS NULL").select(
        *file.columns, line_text.alias("line_text")
    )
    exported = materialize(
        assign_ids(valid_rows, [key], "line_no", 2, sample_from=df), "exported"
    )
    header = spark.range(1, 2, numPartitions=1).select("id", lit(",".join(file.fields)))
    write_part_files(
        exported.select("line_no", "line_text").union(header), path, min_part_files
    )

    reloaded = get_accepted_lines(file.screen(read_lines(spark, path)))
    if _checksum(reloaded, file) != _checksum(exported, file):
        raise ConstraintError(
            f"{path} does not load back to the rows that were exported"
        )

    invalid_rows = df.filter("problem IS NOT NULL").select(*file.columns, "problem")
    quarantine_path = write_table(
        invalid_rows, invalid_rows.schema, folder.path(f"unexported_{file.kind}s")
    )
    unexported = spark.read.schema(invalid_rows.schema).parquet(quarantine_path)
    return exported.unionByName(unexported, allowMissingColumns=True).selectExpr(
        f"'{file.kind}' AS file_kind",
        f"{key} AS row_id",
        "line_no",
        "line_text",
        "problem",
    )


def _checksum(df: DataFrame, file: _FileSpec) -> Row:
    """Checksum the rows and their line numbers, excluding ``headword_id``, which is not exported."""
    payload = struct(
        "line_no", *(name for name in file.columns if name != "headword_id")
    )
    return df.agg(count("*"), bit_xor(xxhash64(to_json(payload)))).first()
