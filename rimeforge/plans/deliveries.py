"""Incrementally load a new delivery into a published release.

Each job publishes the next version atomically, so readers never see a mix of old and new tables.
A version is not published if its changed table fails schema, key or rule validation.
Rejected lines are appended to the earlier ones with a ``delivery_id`` and ``version_no``, which are
null for lines from the initial build. Multi-edition releases are rejected, because a delivery does
not specify an edition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from rimeforge.plans.lines import (
    fingerprint,
    get_first_line_per_key,
    mark_duplicate_keys,
    get_quarantined_lines,
    screen_syllable_delivery,
)
from rimeforge.plans.loading import Source, build_headword_tables, read_source_lines
from rimeforge.plans.publishing import validate_and_publish
from rimeforge.plans.readings import with_entry_counts
from rimeforge.schemas import SYLLABLE_VALUES, SYLLABLES
from rimeforge.sources.datasets import require_standard_columns
from rimeforge.sources.releases import Draft, Release
from rimeforge.sources.scratch import materialize
from rimeforge.sources.tables import range_partition_and_sort

_APPENDED_DELIVERIES = "appended_deliveries"
_MERGED_DELIVERIES = "merged_deliveries"

_PRIMARY_KEYS = {"syllables": "syllable_id", "headwords": "headword_id"}


def join_old_and_new(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Join two syllable tables on their key, with the values in structs ``old`` and ``new``."""
    values = struct(*SYLLABLE_VALUES)
    return old.select("syllable_id", values.alias("old")).join(
        new.select("syllable_id", values.alias("new")), "syllable_id", how
    )


def insert_syllables(release: Release, source: Source) -> Release:
    """Insert new syllables. The whole delivery fails if any key already exists."""
    require_standard_columns(release, "syllables")
    lines = read_source_lines(release.spark, source)
    screened = screen_syllable_delivery(lines)
    incoming = materialize(get_first_line_per_key(screened), "delivered-syllables")
    draft = release.revise()
    draft.append(syllables=range_partition_and_sort(incoming, "syllable_id"))
    rejected = get_quarantined_lines(mark_duplicate_keys(screened, incoming))
    _append_rejected(draft, "rejected_syllable_lines", rejected, fingerprint(lines))
    return validate_and_publish(draft, "syllables")


def rewrite_table(release: Release, name: str, rows: DataFrame) -> Release:
    """Overwrite the syllables or headwords table with ``rows``."""
    require_standard_columns(release, name)
    draft = release.revise()
    draft.write(**{name: range_partition_and_sort(rows, rows.columns[0])})
    return validate_and_publish(draft, name)


def upsert_syllables(release: Release, source: Source) -> Release:
    """Upsert syllables by key: update matching rows, insert new ones and keep the rest.

    The table ``merged_syllables`` has the same rows, each with the ``outcome`` of this merge.
    """
    require_standard_columns(release, "syllables")
    lines = read_source_lines(release.spark, source)
    screened = screen_syllable_delivery(lines)
    incoming = materialize(get_first_line_per_key(screened), "delivered-syllables")
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = (
        join_old_and_new(release.table("syllables"), incoming, "full")
        .withColumn("row", coalesce(new, old))
        .select("syllable_id", "row.*", outcome.alias("outcome"))
    )
    draft = release.revise()
    draft.write(merged_syllables=range_partition_and_sort(merged, "syllable_id"))
    draft.project("syllables", "merged_syllables", SYLLABLES)
    delivery_id = fingerprint(lines)
    processed_ids = release.notes.get(_MERGED_DELIVERIES, [])
    if delivery_id not in processed_ids:
        rejected = get_quarantined_lines(mark_duplicate_keys(screened, incoming))
        _append_rejected(draft, "rejected_syllable_lines", rejected, delivery_id)
        draft.notes[_MERGED_DELIVERIES] = [*processed_ids, delivery_id]
    return validate_and_publish(draft, "syllables")


def append_headwords(release: Release, source: Source) -> Release:
    """Append entries with ids continuing from the current maximum, without rewriting any files.

    The release tracks processed deliveries, so retries are idempotent.
    """
    require_standard_columns(release, "headwords")
    lines = read_source_lines(release.spark, source)
    delivery_id = fingerprint(lines)
    processed_ids = release.notes.get(_APPENDED_DELIVERIES, [])
    if delivery_id in processed_ids:
        return release
    max_id = release.table("headwords").agg(F.max("headword_id")).first()[0]
    tables = build_headword_tables(lines, first_id=1 if max_id is None else max_id + 1)
    draft = release.revise()
    draft.append(headwords=tables["headwords"])
    _append_rejected(
        draft, "rejected_headword_lines", tables["rejected_headword_lines"], delivery_id
    )
    draft.notes[_APPENDED_DELIVERIES] = [*processed_ids, delivery_id]
    return validate_and_publish(draft, "headwords")


def _append_rejected(
    draft: Draft, name: str, rejected: DataFrame, delivery_id: str
) -> None:
    audit_cols = {"delivery_id": lit(delivery_id), "version_no": lit(draft.version)}
    annotated = rejected.withColumns(audit_cols)
    if name in draft:
        draft.project(name, name, annotated.schema.toNullable())
    draft.append(**{name: annotated})


def compact_release(release: Release, n_files: int | None = None) -> Release:
    """Compact the syllables and headwords tables into a few files each, sorted by key."""
    compacted = {}
    for name in filter(release.__contains__, _PRIMARY_KEYS):
        table = release.table(name)
        sort_keys = [
            column
            for column in ("edition_id", _PRIMARY_KEYS[name])
            if column in table.columns
        ]
        compacted[name] = range_partition_and_sort(table, sort_keys, n_files)
    draft = release.revise()
    draft.rearrange(**compacted)
    return draft.publish()


def diff_syllables(
    syllables: DataFrame, lines: DataFrame, headwords: DataFrame
) -> DataFrame:
    """Return each value that a delivery would change, with the number of affected entries."""
    value_pairs = (
        struct(
            lit(name).alias("column_name"),
            col(f"old.{name}").cast("string").alias("old_value"),
            col(f"new.{name}").cast("string").alias("new_value"),
        )
        for name in SYLLABLE_VALUES
    )
    differences = (
        join_old_and_new(
            syllables, get_first_line_per_key(screen_syllable_delivery(lines)), "inner"
        )
        .select("syllable_id", inline(array(*value_pairs)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
    return with_entry_counts(differences, headwords)
