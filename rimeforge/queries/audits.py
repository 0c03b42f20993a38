"""Data quality checks for delivered files, edits and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rimeforge.operators.constraints import check_foreign_key
from rimeforge.plans import audits
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_table, read_tables

_DELIVERY = ("syllable_lines", "headword_lines")


def audit_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input lines with the wrong number of fields."""
    return audits.find_wrong_field_counts(*read_tables(spark, data_dir, *_DELIVERY))


AUDIT_FIELD_COUNT_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT 'syllable' AS file_kind, file_name, line_no, len(f)::INT AS n_fields, line_text
FROM syllable_rows WHERE len(f) <> 8
UNION ALL
SELECT 'headword', file_name, line_no, len(f)::INT, line_text
FROM headword_rows WHERE len(f) <> 3"""


def audit_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input syllable lines with duplicate primary keys, whether identical or conflicting."""
    return audits.find_duplicate_key_lines(
        read_table(spark, data_dir, "syllable_lines")
    )


AUDIT_PRIMARY_KEY_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT file_name, line_no, syllable_id, count(*) OVER same_key AS n_lines,
       count(DISTINCT f[2:]) OVER same_key AS n_versions
FROM syllable_rows WHERE len(f) = 8 AND syllable_id IS NOT NULL
WINDOW same_key AS (PARTITION BY syllable_id) QUALIFY n_lines > 1"""


def audit_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input fields that cannot be parsed or would violate a column constraint."""
    return audits.find_invalid_fields(*read_tables(spark, data_dir, *_DELIVERY))


AUDIT_LINE_FIELDS_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT 'syllable' AS file_kind, file_name, line_no, field_name, rule, field_text
FROM syllable_rows, LATERAL (VALUES
    ('syllable_id', 'key', f[1], syllable_id IS NULL),
    ('initial', 'length', f[2], length(f[2]) <> 1),
    ('rounding', 'domain', f[3], f[3] NOT IN ('開', '合', '')),
    ('division', 'range', f[4], f[4] = '' OR NOT contains('一二三四', f[4])),
    ('chongniu', 'domain', f[5], f[5] NOT IN ('A', 'B', '')),
    ('rhyme', 'length', f[6], length(f[6]) <> 1),
    ('fanqie', 'length', f[8], length(f[8]) = 1)) AS tests(field_name, rule, field_text, fails)
WHERE len(f) = 8 AND fails
UNION ALL
SELECT 'headword', file_name, line_no, 'syllable_id', 'key', f[1]
FROM headword_rows WHERE len(f) = 3 AND syllable_id IS NULL"""


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column values in editors' upserts that violate a syllable table constraint."""
    return audits.find_invalid_upserts(read_table(spark, data_dir, "syllable_edits"))


AUDIT_CONSTRAINTS_SQL = """
WITH cells AS (
    SELECT DISTINCT edit_id,
           unnest(['syllable_id', 'initial', 'rounding', 'division_no', 'chongniu', 'rhyme', 'tone',
                   'upper_speller', 'lower_speller']) AS c,
           unnest([syllable_id::TEXT, initial, rounding, division_no::TEXT, chongniu, rhyme, tone,
                   upper_speller, lower_speller]) AS v
    FROM syllable_edits WHERE edit_kind = 'upsert')
SELECT edit_id, c AS column_name, CASE
    WHEN c IN ('syllable_id', 'initial', 'division_no', 'rhyme', 'tone') AND v IS NULL
        THEN 'not_null'
    WHEN c = 'rounding' AND v NOT IN ('開', '合') OR c = 'chongniu' AND v NOT IN ('A', 'B')
        THEN 'domain'
    WHEN c = 'division_no' AND v NOT IN ('1', '2', '3', '4') THEN 'range'
    WHEN c IN ('initial', 'rhyme', 'upper_speller', 'lower_speller') AND length(v) <> 1
        THEN 'length' END AS rule, v AS bad_value
FROM cells WHERE rule IS NOT NULL"""


def audit_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored entries excluded from the full view because their syllable does not exist."""
    return check_foreign_key(
        *read_tables(spark, data_dir, "headwords", "syllables"), "syllable_id"
    )


AUDIT_FOREIGN_KEY_SQL = """
SELECT *, 'foreign_key' AS rule FROM headwords ANTI JOIN syllables USING (syllable_id)"""


def audit_unused_syllables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored syllables with no entries, flagging those whose sound has entries elsewhere."""
    return audits.find_unused_syllables(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


AUDIT_UNUSED_SYLLABLES_SQL = f"""
SELECT syllable_id, {sql.DESCRIPTION_EXPR} AS description,
       bool_or(used) OVER (PARTITION BY {sql.SOUND_COLUMNS}) AS attested_elsewhere
FROM (SELECT *, {sql.ENTRY_COUNT_SUBQUERY} > 0 AS used FROM syllables s) QUALIFY NOT used"""


def audit_unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find initials, rhymes and tones that have no ordinal, and count the affected rows."""
    return audits.find_unlisted_symbols(
        *read_tables(spark, data_dir, "syllables", "headwords")
    )


AUDIT_UNLISTED_SYMBOLS_SQL = f"""
WITH symbols AS (
    SELECT syllable_id, {sql.ENTRY_COUNT_SUBQUERY} AS n, unnest(['initial', 'rhyme', 'tone']) AS feature,
           unnest([initial, rhyme, tone]) AS symbol,
           unnest([{sql.INITIAL_LIST}, {sql.RHYME_LIST}, '平上去入']) AS listed
    FROM syllables s)
SELECT feature, symbol,
       if(feature = 'rhyme' AND symbol IN ('諄', '桓', '戈'), 'unnumbered', 'unlisted') AS problem,
       count(*) AS n_syllables, min(syllable_id) AS first_syllable_id, sum(n)::BIGINT AS n_entries
FROM symbols WHERE NOT list_contains(split(listed, ''), symbol) GROUP BY ALL"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered file by load outcome."""
    return audits.build_delivery_report(*read_tables(spark, data_dir, *_DELIVERY))


DELIVERY_REPORT_SQL = f"""
WITH {sql.DELIVERY_CTE},
fates(file_kind, file_name, fate) AS (
    SELECT 'syllable', file_name, CASE
        WHEN len(f) <> 8 THEN 'count' WHEN NOT is_valid THEN 'field'
        WHEN row_number() OVER (PARTITION BY is_valid, syllable_id ORDER BY file_name, line_no) > 1
            THEN 'repeat' ELSE 'loaded' END
    FROM syllable_rows
    UNION ALL
    SELECT 'headword', file_name, CASE
        WHEN len(f) <> 3 THEN 'count' WHEN NOT is_valid THEN 'field'
        WHEN syllable_id IN (SELECT syllable_id FROM delivered_syllables) THEN 'loaded'
        ELSE 'orphan' END
    FROM headword_rows
    UNION ALL SELECT 'syllable', file_name, NULL FROM syllable_lines WHERE line_no = 1
    UNION ALL SELECT 'headword', file_name, NULL FROM headword_lines WHERE line_no = 1)
SELECT file_kind, file_name, count(fate) AS n_lines,
       count(*) FILTER (fate = 'count') AS n_bad_field_count,
       count(*) FILTER (fate = 'field') AS n_bad_fields,
       count(*) FILTER (fate = 'repeat') AS n_repeated_keys,
       count(*) FILTER (fate IN ('loaded', 'orphan')) AS n_loaded,
       count(*) FILTER (fate = 'orphan') AS n_orphans
FROM fates GROUP BY ALL"""


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate headwords within the same syllable."""
    return audits.find_duplicate_entries(read_table(spark, data_dir, "headwords"))


REPEATED_ENTRIES_SQL = """
SELECT syllable_id, headword, count(*) AS n_entries, count(DISTINCT gloss) AS n_glosses,
       min(headword_id) AS first_headword_id, max(headword_id) AS last_headword_id
FROM headwords GROUP BY ALL HAVING count(*) > 1"""


def repeated_sounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sounds shared by multiple syllables and report how consistently they are spelled."""
    return audits.find_duplicate_sounds(read_table(spark, data_dir, "syllables"))


REPEATED_SOUNDS_SQL = f"""
WITH spelled AS (
    SELECT *, upper_speller || lower_speller AS spelling,
           count(*) OVER (PARTITION BY {sql.VALUE_COLUMNS}) AS n
    FROM syllables)
SELECT min(syllable_id) AS first_syllable_id, {sql.DESCRIPTION_EXPR} AS description,
       count(*) AS n_syllables, count(DISTINCT spelling) AS n_spellings,
       first(spelling ORDER BY n DESC, spelling) FILTER (spelling IS NOT NULL) AS main_spelling
FROM spelled GROUP BY {sql.SOUND_COLUMNS} HAVING count(*) > 1"""
