"""Queries that build and select from the enriched views."""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import categories, views
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_table, read_tables

# Unrounded rising-tone syllables with a voiced initial, which later shifted to the departing tone.
_VOICED_RISING = categories.Category(
    having={"voicing": ["全濁"], "tone": ["上"]}, lacking={"rounding": ["合"]}
)

_ENTRIES_BY_CLASS = """
SELECT `攝` AS rhyme_group, `音` AS place, `清濁` AS voicing, count(*) AS n_entries,
       count(DISTINCT `小韻號`) AS n_syllables, count(DISTINCT `字頭`) AS n_headwords
FROM `字頭全`
GROUP BY `攝`, `音`, `清濁`"""


def syllables_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every syllable enriched with its description, classes and sort ordinals."""
    return views.syllables_full(read_table(spark, data_dir, "syllables"))


SYLLABLES_FULL_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT syllable_id, description, initial, rounding, division, chongniu, rhyme, tone, voicing, place,
       initial_group, rhyme_group, initial_no, rhyme_group_no, division_no, rhyme_no,
       upper_speller, lower_speller
FROM full_syllables"""


def headwords_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry enriched with the features, classes and spelling of its syllable."""
    return views.headwords_full(*read_tables(spark, data_dir, "headwords", "syllables"))


HEADWORDS_FULL_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT {sql.ENTRY_COLUMNS} FROM headwords JOIN full_syllables USING (syllable_id)"""


def sql_over_views(
    spark: SparkSession, data_dir: str, text: str = _ENTRIES_BY_CLASS
) -> DataFrame:
    """Run SQL on the tables and views; by default, count entries by rhyme group, place and voicing."""
    return views.run_sql(*read_tables(spark, data_dir, "syllables", "headwords"), text)


SQL_OVER_VIEWS_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT rhyme_group, place, voicing, count(*) AS n_entries,
       count(DISTINCT syllable_id) AS n_syllables, count(DISTINCT headword) AS n_headwords
FROM headwords JOIN full_syllables USING (syllable_id) GROUP BY ALL"""


def select_by_category(
    spark: SparkSession, data_dir: str, category: categories.Category = _VOICED_RISING
) -> DataFrame:
    """Filter entries by category; by default, select voiced, unrounded, rising-tone entries."""
    tables = read_tables(spark, data_dir, "syllables", "headwords")
    return categories.select_by_category(*tables, category)


SELECT_BY_CATEGORY_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT headword_id, headword, description, upper_speller || lower_speller AS fanqie, gloss
FROM headwords JOIN full_syllables USING (syllable_id)
WHERE voicing = '全濁' AND tone = '上' AND rounding IS DISTINCT FROM '合'"""


def classify_by_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every syllable's ordinal and class in each user-defined taxonomy."""
    return categories.classify_by_taxonomy(
        *read_tables(spark, data_dir, "syllables", "taxonomies")
    )


CLASSIFY_BY_TAXONOMY_SQL = """
WITH wanted AS (
    SELECT syllable_id, unnest((SELECT list(DISTINCT taxonomy) FROM taxonomies)) AS taxonomy
    FROM syllables),
symbols AS (
    SELECT syllable_id, unnest(['initial', 'rhyme', 'tone']) AS feature,
           unnest([initial, rhyme, tone]) AS symbol
    FROM syllables),
matches AS (
    SELECT * FROM symbols JOIN taxonomies USING (feature, symbol)
    QUALIFY row_number() OVER (PARTITION BY syllable_id, taxonomy ORDER BY member_no) = 1)
SELECT syllable_id, taxonomy, member_no, class_label
FROM wanted LEFT JOIN matches USING (syllable_id, taxonomy)"""
