"""Queries over dictionary entries and their glosses (definitions)."""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import entries, glosses
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_table, read_tables


def homophone_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's position in its homophone group, the group size and first headword."""
    return entries.compute_homophone_positions(read_table(spark, data_dir, "headwords"))


HOMOPHONE_POSITIONS_SQL = """
SELECT headword_id, syllable_id, row_number() OVER in_order AS entry_no,
       count(*) OVER (PARTITION BY syllable_id) AS n_entries,
       first_value(headword) OVER in_order AS lead_headword
FROM headwords WINDOW in_order AS (PARTITION BY syllable_id ORDER BY headword_id)"""


def polyphonic_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headwords with multiple readings, and rank their readings by entry count."""
    return entries.find_polyphonic_headwords(
        *read_tables(spark, data_dir, "headwords", "syllables")
    )


POLYPHONIC_HEADWORDS_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT headword, description, count(*) OVER (PARTITION BY headword) AS n_readings,
       count(*) AS n_entries,
       row_number() OVER (
           PARTITION BY headword ORDER BY count(*) DESC, min(headword_id)) AS reading_rank
FROM entries WHERE headword <> '' GROUP BY headword, description QUALIFY n_readings > 1"""


def approx_distinct_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of headwords and glosses per rhyme."""
    return entries.approx_distinct_by_rhyme(
        *read_tables(spark, data_dir, "headwords", "syllables")
    )


def resolve_ditto_glosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each "same as above" gloss to the preceding non-ditto gloss in its syllable."""
    return glosses.resolve_dittos(read_table(spark, data_dir, "headwords"))


RESOLVE_DITTO_GLOSSES_SQL = """
SELECT d.headword_id, s.headword_id AS source_headword_id, s.headword AS source_headword,
       s.gloss AS resolved_gloss
FROM (SELECT * FROM headwords WHERE gloss = '上同') d
ASOF LEFT JOIN (SELECT * FROM headwords WHERE gloss <> '上同') s
    ON d.syllable_id = s.syllable_id AND d.headword_id > s.headword_id"""


def gloss_alternate_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract "also spelled" notes, and check whether the dictionary lists each noted reading."""
    return glosses.alternate_spellings(
        *read_tables(spark, data_dir, "headwords", "syllables")
    )


GLOSS_ALTERNATE_SPELLINGS_SQL = f"""
WITH {sql.ENTRIES_CTE},
notes AS (
    SELECT headword_id, headword, unnest(found) AS note, generate_subscripts(found, 1) AS match_no
    FROM (SELECT *, regexp_extract_all(gloss, '(?s)又..切') AS found FROM headwords))
SELECT n.headword_id, match_no::INT AS match_no, note[2] AS upper_speller, note[3] AS lower_speller,
       u.initial, l.rhyme, l.tone,
       EXISTS (SELECT 1 FROM entries e WHERE e.headword = n.headword AND e.initial = u.initial
               AND e.rhyme = l.rhyme AND e.tone = l.tone) AS confirmed
FROM notes n LEFT JOIN homes u ON u.headword = note[2] LEFT JOIN homes l ON l.headword = note[3]"""


def variant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variant forms linked by "also written" notes into connected components."""
    return glosses.variant_sets(read_table(spark, data_dir, "headwords"))


VARIANT_SETS_SQL = """
WITH RECURSIVE notes AS (
    SELECT headword, unnest(regexp_extract_all(gloss, '(?s)亦作(.)', 1)) AS other
    FROM headwords WHERE headword <> ''),
links(a, b) AS (
    SELECT DISTINCT unnest([headword, other]), unnest([other, headword])
    FROM notes WHERE headword <> other),
reached(origin, form) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN links ON a = form AND b > origin)
SELECT form, min(origin) AS set_form, count(*) OVER (PARTITION BY min(origin)) AS set_size
FROM reached GROUP BY form"""


def transcribe_glosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe each gloss into readings, character by character."""
    return glosses.transcribe_glosses(
        *read_tables(spark, data_dir, "headwords", "syllables")
    )


TRANSCRIBE_GLOSSES_SQL = f"""
WITH {sql.ENTRIES_CTE},
glyphs AS (
    SELECT headword_id, unnest(regexp_extract_all(gloss, '(?s).')) AS glyph,
           unnest(range(length(gloss))) AS place
    FROM headwords),
words AS (
    SELECT g.headword_id, place, coalesce(description, '?') AS word, description IS NULL AS unread
    FROM glyphs g LEFT JOIN homes ON headword = glyph)
SELECT headword_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS transcription,
       count(place)::INT AS n_characters, (count(*) FILTER (unread))::INT AS n_unread
FROM headwords LEFT JOIN words USING (headword_id) GROUP BY headword_id"""


def undefined_gloss_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CJK characters that appear in glosses but have no headword entry."""
    return glosses.undefined_characters(read_table(spark, data_dir, "headwords"))


UNDEFINED_GLOSS_CHARACTERS_SQL = """
SELECT glyph, count(*) AS n_uses, count(DISTINCT headword_id) AS n_entries,
       min(headword_id) AS first_headword_id
FROM (SELECT headword_id, unnest(regexp_extract_all(gloss, '.')) AS glyph FROM headwords)
WHERE (unicode(glyph) BETWEEN '0x3400'::INT AND '0x9FFF'::INT
       OR unicode(glyph) BETWEEN '0xF900'::INT AND '0xFAFF'::INT
       OR unicode(glyph) BETWEEN '0x20000'::INT AND '0x3FFFF'::INT)
  AND glyph NOT IN (SELECT headword FROM headwords)
GROUP BY glyph"""


def approx_frequent_gloss_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which character bigrams account for at least 0.1% of all bigrams in glosses."""
    return glosses.frequent_pairs(read_table(spark, data_dir, "headwords"))


def approx_gloss_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of gloss length for each incoming file."""
    return glosses.gloss_length_quantiles(read_table(spark, data_dir, "headword_lines"))
