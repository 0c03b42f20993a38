"""Load a delivery of text files into typed tables and build a release from them.

A source is a file or directory path, or a DataFrame of previously read lines. A directory of
marked part files, such as an export, is treated as one file. Rejected lines are published alongside
each table as ``rejected_syllable_lines`` and ``rejected_headword_lines``. In strict mode, any
rejected line fails the job instead.
"""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.operators.constraints import require_no_violations
from rimeforge.operators.ordering import assign_ids
from rimeforge.plans.lines import (
    get_accepted_lines,
    fingerprint,
    get_first_line_per_key,
    mark_duplicate_keys,
    get_quarantined_lines,
    screen_headword_delivery,
    screen_syllable_delivery,
)
from rimeforge.plans.view_definitions import VIEWS, get_view_definitions
from rimeforge.schemas import FILE_ORDER, HEADWORDS, SYLLABLES
from rimeforge.sources.delimited import read_lines
from rimeforge.sources.releases import Draft, Release, begin_release
from rimeforge.sources.tables import range_partition_and_sort

Source = str | DataFrame


def read_source_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read numbered lines from a path, or return ``source`` unchanged if it is a DataFrame."""
    return source if isinstance(source, DataFrame) else read_lines(spark, source)


def build_headword_tables(lines: DataFrame, first_id: int = 1) -> dict[str, DataFrame]:
    """Return the entries, with IDs in file order, and the rejected lines, keyed by table name."""
    parsed_lines = screen_headword_delivery(lines)
    entries = get_accepted_lines(parsed_lines)
    numbered_entries = assign_ids(
        entries, FILE_ORDER, "headword_id", first_id, sample_from=lines
    )
    return {
        "headwords": numbered_entries.to(HEADWORDS),
        "rejected_headword_lines": get_quarantined_lines(parsed_lines),
    }


def load_syllables(
    spark: SparkSession, source: Source, target: str, strict: bool = False
) -> Release:
    """Load syllable lines and publish them as the ``syllables`` table of a new release."""
    draft = begin_release(spark, target)
    _write_syllables(draft, read_source_lines(spark, source))
    return _validate_draft(draft, "syllable", strict).publish()


def load_headwords(
    spark: SparkSession, source: Source, target: str, strict: bool = False
) -> Release:
    """Load headword lines and publish them as the ``headwords`` table of a new release."""
    return _load_headwords_and_publish(begin_release(spark, target), source, strict)


def build_release(
    spark: SparkSession,
    syllable_source: Source,
    headword_source: Source,
    target: str,
    strict: bool = False,
) -> Release:
    """Build both tables from a delivery and publish them together.

    An interrupted build can be resumed on the same target. The syllable table is not rebuilt if
    it was already completed from the same input lines.
    """
    draft = stage_syllables(spark, syllable_source, target, strict)
    draft.notes[VIEWS] = get_view_definitions()
    return _load_headwords_and_publish(draft, headword_source, strict)


def stage_syllables(
    spark: SparkSession, source: Source, target: str, strict: bool = False
) -> Draft:
    """Write the syllable table without publishing it, as the first step of ``build_release``."""
    draft = begin_release(spark, target)
    lines = read_source_lines(spark, source)
    draft.once(
        f"syllables-{fingerprint(lines)}", lambda: _write_syllables(draft, lines)
    )
    return _validate_draft(draft, "syllable", strict)


def _write_syllables(draft: Draft, lines: DataFrame) -> None:
    """Write syllables range-partitioned by key. ``syllable_sources`` adds their file and line."""
    parsed_lines = screen_syllable_delivery(lines)
    draft.write(
        syllable_sources=range_partition_and_sort(
            get_first_line_per_key(parsed_lines), "syllable_id"
        )
    )
    draft.project("syllables", "syllable_sources", SYLLABLES)
    flagged_lines = mark_duplicate_keys(parsed_lines, draft.table("syllable_sources"))
    draft.write(rejected_syllable_lines=get_quarantined_lines(flagged_lines))


def _load_headwords_and_publish(draft: Draft, source: Source, strict: bool) -> Release:
    draft.write(**build_headword_tables(read_source_lines(draft.spark, source)))
    return _validate_draft(draft, "headword", strict).publish()


def _validate_draft(draft: Draft, record_type: str, strict: bool) -> Draft:
    if strict:
        require_no_violations(
            draft.table(f"rejected_{record_type}_lines"),
            f"some {record_type} lines were rejected",
        )
    draft.mark_checked(f"{record_type}s")
    return draft
