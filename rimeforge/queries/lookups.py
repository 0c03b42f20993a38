"""Queries that return results for user searches."""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import lookups
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_tables


def lookup_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings of each searched headword, with the first gloss for each reading."""
    tables = read_tables(spark, data_dir, "lookups", "headwords", "syllables")
    return lookups.lookup_headwords(*tables)


LOOKUP_HEADWORDS_SQL = f"""
WITH {sql.ENTRIES_CTE},
terms AS (
    SELECT term, count(DISTINCT lookup_id) AS n_lookups
    FROM lookups WHERE lookup_kind = 'headword' AND term <> '' GROUP BY term)
SELECT term, description, n_lookups, count(headword_id) AS n_entries,
       min(headword_id) AS first_headword_id, arg_min(gloss, headword_id) AS gloss
FROM terms LEFT JOIN entries ON headword = term GROUP BY ALL"""


def lookup_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each searched description into features, and count matching syllables and entries."""
    tables = read_tables(spark, data_dir, "lookups", "syllables", "headwords")
    return lookups.lookup_descriptions(*tables)


LOOKUP_DESCRIPTIONS_SQL = f"""
WITH pieces AS (
    SELECT DISTINCT term, regexp_extract(term,
        '^([' || {sql.INITIAL_LIST} || '])([開合]?)([一二三四])([AB]?)(['
            || {sql.RHYME_LIST} || '諄桓戈])([平上去入])$', ['i', 'o', 'd', 'c', 'r', 't']) AS p
    FROM lookups WHERE lookup_kind = 'description' AND term IS NOT NULL),
terms AS (
    SELECT term, p.i <> '' AS well_formed, nullif(p.i, '') AS initial, nullif(p.o, '') AS rounding,
           strpos('一二三四', nullif(p.d, ''))::INT AS division_no, nullif(p.c, '') AS chongniu,
           nullif(p.r, '') AS rhyme, nullif(p.t, '') AS tone
    FROM pieces),
counted AS (SELECT ({sql.SOUND_COLUMNS}) AS sound, {sql.ENTRY_COUNT_SUBQUERY} AS n FROM syllables s)
SELECT terms.*, count(n) AS n_syllables, coalesce(sum(n), 0)::BIGINT AS n_entries
FROM terms LEFT JOIN counted ON sound IS NOT DISTINCT FROM ({sql.SOUND_COLUMNS}) GROUP BY ALL"""


def lookup_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each searched fanqie spelling to a reading, and count the matching syllables."""
    tables = read_tables(spark, data_dir, "lookups", "syllables", "headwords")
    return lookups.lookup_spellings(*tables)


LOOKUP_SPELLINGS_SQL = f"""
WITH {sql.ENTRIES_CTE},
spelled AS (
    SELECT DISTINCT term, term[1] AS upper_speller, term[2] AS lower_speller,
           u.initial, l.rounding, l.division_no, l.chongniu, l.rhyme, l.tone
    FROM lookups LEFT JOIN homes u ON u.headword = term[1] LEFT JOIN homes l ON l.headword = term[2]
    WHERE lookup_kind = 'spelling' AND length(term) >= 2),
counted AS (SELECT ({sql.SOUND_COLUMNS}) AS sound, count(*) AS n FROM syllables GROUP BY ALL)
SELECT term, upper_speller, lower_speller, {sql.DESCRIPTION_EXPR} AS description,
       coalesce(n, 0) AS n_syllables
FROM spelled LEFT JOIN counted ON sound IS NOT DISTINCT FROM ({sql.SOUND_COLUMNS})"""


def search_glosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, count the entries whose gloss contains it."""
    return lookups.search_glosses(*read_tables(spark, data_dir, "lookups", "headwords"))


SEARCH_GLOSSES_SQL = """
SELECT term, count(headword_id) AS n_entries, count(DISTINCT headword) AS n_headwords,
       min(headword_id) AS first_headword_id
FROM (SELECT DISTINCT term FROM lookups WHERE lookup_kind = 'gloss' AND term <> '')
LEFT JOIN headwords ON contains(gloss, term) GROUP BY term"""
