"""Merge multiple books into one dictionary, deduplicating sounds and readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    min_by,
    struct,
    when,
)

from rimeforge.functions.sounds import sound
from rimeforge.operators.joins import join_dimension
from rimeforge.plans.publishing import validate_and_publish
from rimeforge.plans.view_definitions import VIEWS, get_view_definitions
from rimeforge.schemas import FEATURES, HEADWORDS, SPELLERS, SYLLABLES
from rimeforge.sources.releases import Release, begin_release
from rimeforge.sources.scratch import materialize
from rimeforge.sources.tables import range_partition_and_sort

# Glosses with no standalone meaning: the empty string and "same as above".
_BLANK_GLOSSES = ("", "上同")
_READING_KEY = ["kept_syllable_id", "headword"]


def merge_books(
    syllables: DataFrame, headwords: DataFrame, book_entries: DataFrame, target: str
) -> Release:
    """Publish a release with one syllable per sound and one entry per sound and headword.

    The lowest ID in each group becomes the canonical ID. The release also contains:

    - ``merged_headwords``: each entry with its source counts, ``n_entries`` and ``n_books``;
    - ``syllable_concordance`` and ``headword_concordance``: original-to-canonical ID mappings;
    - ``unmerged_headwords``: the remaining entries, with reason ``orphan`` or ``empty_headword``.
    """
    draft = begin_release(syllables.sparkSession, target)
    draft.notes[VIEWS] = get_view_definitions()
    first_syllable = F.min(struct("syllable_id", *SPELLERS)).alias("first")
    unique_syllables = (
        syllables.groupBy(*FEATURES).agg(first_syllable).select(*FEATURES, "first.*")
    )
    draft.write(
        syllables=range_partition_and_sort(
            unique_syllables.select(*SYLLABLES.names), "syllable_id"
        )
    )
    id_mapping = draft.table("syllables").select(
        sound(), col("syllable_id").alias("kept_syllable_id")
    )
    id_mapping = join_dimension(
        syllables.select("syllable_id", sound()), id_mapping, "sound"
    )
    draft.write(syllable_concordance=id_mapping.drop("sound"))

    reason = when(isnull("kept_syllable_id"), "orphan")
    reason = reason.when(col("headword") == "", "empty_headword")
    flagged_entries = join_dimension(
        headwords,
        draft.table("syllable_concordance"),
        "syllable_id",
        "left",
        ["headword_id"],
    )
    flagged_entries = flagged_entries.join(
        book_entries, "headword_id", "left"
    ).withColumn("reason", reason)
    flagged_entries = materialize(flagged_entries, "entries")
    valid_entries = flagged_entries.filter("reason IS NULL")
    merged = materialize(_merged(valid_entries), "merged")
    id_mapping = merged.select(
        *_READING_KEY, col("headword_id").alias("kept_headword_id")
    )
    id_mapping = join_dimension(
        valid_entries.select("headword_id", *_READING_KEY), id_mapping, _READING_KEY
    )
    merged = merged.withColumnRenamed("kept_syllable_id", "syllable_id")
    draft.write(
        merged_headwords=range_partition_and_sort(merged, "headword_id"),
        headword_concordance=id_mapping.drop(*_READING_KEY),
        unmerged_headwords=flagged_entries.dropna(subset="reason").select(
            *HEADWORDS.names, "reason"
        ),
    )
    draft.project("headwords", "merged_headwords", HEADWORDS)
    return validate_and_publish(draft, "syllables", "headwords")


def _merged(entries: DataFrame) -> DataFrame:
    """Return one row per reading, with the non-blank gloss that appears in the most books.

    Ties are broken by the lowest ``headword_id``.
    """
    first_id = F.min("headword_id").alias("headword_id")
    n_books = count_distinct("book_id").alias("n_books")
    top_glosses = (
        entries.filter(~col("gloss").isin(*_BLANK_GLOSSES))
        .groupBy(*_READING_KEY, "gloss")
        .agg(first_id, n_books)
        .groupBy(*_READING_KEY)
        .agg(min_by("gloss", struct(-col("n_books"), "headword_id")).alias("gloss"))
    )
    return (
        entries.groupBy(*_READING_KEY)
        .agg(first_id, count("*").alias("n_entries"), n_books)
        .join(top_glosses, _READING_KEY, "left")
        .fillna({"gloss": ""})
        .select("headword_id", *_READING_KEY, "gloss", "n_entries", "n_books")
    )
