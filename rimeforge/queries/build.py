"""Queries that load raw files and publish them as tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rimeforge.errors import ConstraintError
from rimeforge.plans import editions, loading, publishing, renumbering, views
from rimeforge.queries import shared_sql as sql
from rimeforge.sources.datasets import read_table, read_tables, table_paths
from rimeforge.sources.releases import Release
from rimeforge.sources.scratch import scratch_path

_log = logging.getLogger(__name__)


def _register_and_get_entries(release: Release) -> DataFrame:
    """Register a release's tables and views, and return its full entry view."""
    return views.register_release(release)["headwords_full"]


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of each edition's two source files into fields, with line numbers."""
    return editions.scan_editions(read_table(spark, data_dir, "source_files"))


SCAN_DELIMITED_SQL = f"""
WITH {sql.EDITION_ROWS_CTE}
SELECT edition_id, file_kind, line_no, len(f)::INT AS n_fields, f[1] AS field_1, f[2] AS field_2,
       f[3] AS field_3, f[4] AS field_4, f[5] AS field_5, f[6] AS field_6, f[7] AS field_7,
       f[8] AS field_8
FROM edition_rows"""


def build_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each edition passes strict validation and the location of its first error."""
    return editions.build_verdicts(read_table(spark, data_dir, "source_files"))


_FAULTS = f"""{sql.EDITION_ROWS_CTE},
faults AS (
    SELECT edition_id, file_kind, line_no, CASE
        WHEN f IS NULL THEN 'encoding'
        WHEN len(f) <> if(file_kind = 'syllable', 8, 3) THEN 'field_count'
        WHEN syllable_id IS NULL THEN 'key'
        WHEN file_kind = 'headword' THEN NULL
        WHEN NOT {sql.VALID_FIELDS_PREDICATE} THEN 'field'
        WHEN line_no > min(line_no) OVER (PARTITION BY edition_id, file_kind, syllable_id)
            THEN 'repeated_key' END AS fault
    FROM edition_rows QUALIFY fault IS NOT NULL
    UNION ALL
    SELECT edition_id, file_kind, NULL, 'missing_file' FROM edition_files WHERE content IS NULL)"""

BUILD_VERDICTS_SQL = f"""
WITH {_FAULTS},
line_counts AS (
    SELECT edition_id, count(*) FILTER (file_kind = 'syllable') AS n_syllable,
           count(*) FILTER (file_kind = 'headword') AS n_headword
    FROM edition_rows GROUP BY edition_id)
SELECT edition_id, fault IS NULL AS accepted,
       if(syllable_file IS NULL, NULL, coalesce(n_syllable, 0)) AS n_syllable_lines,
       if(headword_file IS NULL, NULL, coalesce(n_headword, 0)) AS n_headword_lines,
       file_kind AS fault_file, line_no AS fault_line, fault AS fault_rule
FROM source_files LEFT JOIN line_counts USING (edition_id) LEFT JOIN faults USING (edition_id)
QUALIFY row_number() OVER (PARTITION BY edition_id ORDER BY file_kind DESC, line_no) = 1"""


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish every edition that passes validation, and return the full entry view."""
    (source_path,) = table_paths(spark, data_dir, "source_files")
    return _register_and_get_entries(
        editions.build_editions(spark, source_path, scratch_path(spark, "editions"))
    )


BUILD_DICTIONARY_SQL = f"""
WITH {_FAULTS},
good_rows AS (SELECT * FROM edition_rows ANTI JOIN faults USING (edition_id)),
syllables AS (
    SELECT edition_id, syllable_id, {sql.TYPED_FIELDS} FROM good_rows WHERE file_kind = 'syllable'),
headwords AS (
    SELECT edition_id, row_number() OVER (PARTITION BY edition_id ORDER BY line_no) AS headword_id,
           syllable_id, f[2] AS headword, f[3] AS gloss
    FROM good_rows WHERE file_kind = 'headword'),
{sql.FULL_SYLLABLES_CTE}
SELECT edition_id, {sql.ENTRY_COLUMNS}
FROM headwords JOIN full_syllables USING (edition_id, syllable_id)"""


def load_syllables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming syllable lines into a typed table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "syllable_lines")
    return loading.load_syllables(spark, lines, scratch_path(spark, "load")).table(
        "syllables"
    )


LOAD_SYLLABLES_SQL = f"WITH {sql.DELIVERY_CTE} SELECT * FROM delivered_syllables"


def load_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming headword lines into a typed table, assigning IDs in file order."""
    lines = read_table(spark, data_dir, "headword_lines")
    return loading.load_headwords(spark, lines, scratch_path(spark, "load")).table(
        "headwords"
    )


LOAD_HEADWORDS_SQL = f"WITH {sql.DELIVERY_CTE} SELECT * FROM delivered_headwords"


def build_bulk_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one release from all incoming files, and return its full entry view."""
    tables = read_tables(spark, data_dir, "syllable_lines", "headword_lines")
    return _register_and_get_entries(
        loading.build_release(spark, *tables, scratch_path(spark, "release"))
    )


BUILD_BULK_RELEASE_SQL = f"""
WITH {sql.DELIVERY_CTE}, syllables AS (SELECT * FROM delivered_syllables), {sql.FULL_SYLLABLES_CTE}
SELECT {sql.ENTRY_COLUMNS} FROM delivered_headwords JOIN full_syllables USING (syllable_id)"""


def build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the syllable table, resume the build, and count the published rows per key."""
    syllable_lines = read_table(spark, data_dir, "syllable_lines")
    headword_lines = read_table(spark, data_dir, "headword_lines")
    release_path = scratch_path(spark, "release")
    loading.stage_syllables(spark, syllable_lines, release_path)
    release = loading.build_release(spark, syllable_lines, headword_lines, release_path)
    return publishing.reconcile_keys(release)


BUILD_RESUME_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT syllable_id, count(DISTINCT s.syllable_id) AS n_syllable_rows,
       count(headword_id) AS n_entries, min(headword_id) AS first_headword_id,
       max(headword_id) AS last_headword_id
FROM delivered_syllables s FULL JOIN delivered_headwords USING (syllable_id) GROUP BY ALL"""


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the stored tables, and return a summary (empty if validation fails)."""
    tables = read_tables(spark, data_dir, "syllables", "headwords")
    try:
        release = publishing.publish_dataset(*tables, scratch_path(spark, "release"))
    except ConstraintError as error:
        _log.error("nothing was published: %s", error)
        return spark.createDataFrame([], publishing.SUMMARY_SCHEMA)
    return publishing.summarize_relations(views.register_release(release))


PUBLISH_RELEASE_SQL = """
WITH relations(relation_name) AS (
    VALUES ('syllables'), ('headwords'), ('syllables_full'), ('headwords_full')),
published(relation_name, syllable_id, row_key) AS (
    SELECT 'syllables', syllable_id, syllable_id FROM syllables
    UNION ALL SELECT 'syllables_full', syllable_id, syllable_id FROM syllables
    UNION ALL SELECT 'headwords', syllable_id, headword_id FROM headwords
    UNION ALL SELECT 'headwords_full', syllable_id, headword_id
              FROM headwords SEMI JOIN syllables USING (syllable_id))
SELECT relation_name, count(row_key) AS n_rows, count(DISTINCT syllable_id) AS n_syllable_ids,
       min(row_key) AS min_key, max(row_key) AS max_key
FROM relations LEFT JOIN published USING (relation_name) GROUP BY ALL"""


def renumber_in_sound_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary in phonological order, and return each entry's old and new IDs."""
    tables = read_tables(spark, data_dir, "syllables", "headwords")
    release = renumbering.renumber_in_sound_order(
        *tables, scratch_path(spark, "renumbered")
    )
    return release.table("renumbered_headwords").select(
        "headword_id", "syllable_id", "new_headword_id", "new_syllable_id"
    )


RENUMBER_IN_SOUND_ORDER_SQL = f"""
WITH ordered AS (
    SELECT syllable_id, row_number() OVER (ORDER BY
        list_position(split({sql.RHYME_LIST}, ''), rhyme) NULLS LAST,
        list_position(['平', '上', '去', '入'], tone) NULLS LAST,
        division_no, rounding NULLS LAST, chongniu NULLS LAST,
        list_position(split({sql.INITIAL_LIST}, ''), initial) NULLS LAST,
        syllable_id) AS new_syllable_id
    FROM syllables)
SELECT headword_id, syllable_id,
       row_number() OVER (ORDER BY new_syllable_id NULLS LAST, headword_id) AS new_headword_id,
       new_syllable_id
FROM headwords LEFT JOIN ordered USING (syllable_id)"""
