"""Queries that extract and compare the books in a collection."""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import correspondences, extraction, publishing
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_tables
from rimeforge.sources.scratch import scratch_path

_TABLES = ("syllables", "headwords", "book_entries")


def extract_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the collection and extract each book as a standalone dictionary."""
    syllables, headwords, book_entries = read_tables(spark, data_dir, *_TABLES)
    release = publishing.publish_dataset(
        syllables, headwords, scratch_path(spark, "release")
    )
    books = extraction.extract_books(
        release, book_entries, scratch_path(spark, "books")
    )
    return extraction.get_extracted_entries(books)


EXTRACT_BOOKS_SQL = f"""
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY headword_id) AS new_headword_id,
       headword_id, syllable_id, headword, {sql.DESCRIPTION_EXPR} AS description, gloss,
       count(DISTINCT syllable_id) OVER (PARTITION BY book_id) AS n_syllables
FROM headwords JOIN syllables USING (syllable_id) JOIN book_entries USING (headword_id)"""


def sound_correspondences(
    spark: SparkSession, data_dir: str, base_id: int | None = None
) -> DataFrame:
    """Compute how each book's phonological categories correspond to those of a base book.

    The base defaults to the book with the most distinct headwords.
    """
    return correspondences.compute_sound_correspondences(
        *read_tables(spark, data_dir, *_TABLES), base_id
    )


SOUND_CORRESPONDENCES_SQL = f"""
WITH readings AS (
    SELECT DISTINCT book_id, headword, {sql.SOUND_COLUMNS}
    FROM headwords JOIN syllables USING (syllable_id) JOIN book_entries USING (headword_id)
    WHERE headword <> ''),
base AS (
    SELECT book_id FROM readings GROUP BY book_id
    ORDER BY count(DISTINCT headword) DESC, book_id LIMIT 1),
single AS (SELECT * FROM readings QUALIFY count(*) OVER (PARTITION BY book_id, headword) = 1),
cells AS (
    SELECT book_id, headword, feature, coalesce(symbol, '') AS symbol
    FROM single, LATERAL (VALUES
        ('initial', initial), ('rounding', rounding), ('division_no', division_no::TEXT),
        ('chongniu', chongniu), ('rhyme', rhyme), ('tone', tone)) AS features(feature, symbol))
SELECT o.book_id, feature, b.symbol AS base_value, o.symbol AS book_value, count(*) AS n_headwords,
       count(*) / sum(count(*)) OVER (PARTITION BY o.book_id, feature, b.symbol) AS share
FROM cells o JOIN cells b USING (headword, feature)
WHERE b.book_id IN (FROM base) AND o.book_id <> b.book_id
GROUP BY o.book_id, feature, b.symbol, o.symbol"""
