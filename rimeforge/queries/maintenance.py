"""Queries that update, merge, export and read the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rimeforge.plans import (
    bucketing,
    deliveries,
    edits,
    exporting,
    fetching,
    merging,
    moments,
    past_answers,
    publishing,
    stored_view,
    views,
)
from rimeforge.queries import shared_sql as sql
from rimeforge.session import new_isolated_session
from rimeforge.sources.datasets import publish_existing_tables, read_table, read_tables
from rimeforge.sources.releases import Release, open_release
from rimeforge.sources.scratch import scratch_path


def _create_initial_release(spark: SparkSession, data_dir: str) -> Release:
    """Publish the stored tables as a release's first version. Later versions don't modify them."""
    return publish_existing_tables(
        spark, data_dir, ("syllables", "headwords"), scratch_path(spark, "release")
    )


def upsert_syllables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming syllables into the stored table, and return each row with its outcome."""
    lines = read_table(spark, data_dir, "syllable_lines")
    release = deliveries.upsert_syllables(
        _create_initial_release(spark, data_dir), lines
    )
    return release.table("merged_syllables")


UPSERT_SYLLABLES_SQL = f"""
WITH {sql.DELIVERY_CTE},
unchanged AS (SELECT * FROM syllables INTERSECT SELECT * FROM delivered_syllables)
SELECT *, CASE WHEN syllable_id IN (SELECT syllable_id FROM unchanged) THEN 'unchanged'
               WHEN syllable_id IN (SELECT syllable_id FROM syllables) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM delivered_syllables
UNION ALL
SELECT *, 'kept' FROM syllables ANTI JOIN delivered_syllables USING (syllable_id)"""


def append_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming entries to the stored table, assigning IDs after the current maximum."""
    lines = read_table(spark, data_dir, "headword_lines")
    return deliveries.append_headwords(
        _create_initial_release(spark, data_dir), lines
    ).table("headwords")


APPEND_HEADWORDS_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT * FROM headwords
UNION ALL
SELECT headword_id + (SELECT coalesce(max(headword_id), 0) FROM headwords),
       syllable_id, headword, gloss
FROM delivered_headwords"""


def bucketed_headwords_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the tables, append the incoming entries, and read the entry view in a new session."""
    release = bucketing.bucket_release(_create_initial_release(spark, data_dir))
    deliveries.append_headwords(release, read_table(spark, data_dir, "headword_lines"))
    reopened_release = open_release(new_isolated_session(spark), release.root)
    return views.get_release_relations(reopened_release)["headwords_full"]


BUCKETED_HEADWORDS_FULL_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT {sql.ENTRY_COLUMNS} FROM ({APPEND_HEADWORDS_SQL}) JOIN full_syllables USING (syllable_id)"""


def diff_syllables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level differences between the incoming and stored syllables."""
    tables = read_tables(spark, data_dir, "syllables", "syllable_lines", "headwords")
    return deliveries.diff_syllables(*tables)


DIFF_SYLLABLES_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT syllable_id, column_name, old_value, new_value, {sql.ENTRY_COUNT_SUBQUERY} AS n_entries
FROM syllables s JOIN delivered_syllables d USING (syllable_id), LATERAL (VALUES
    ('initial', s.initial, d.initial), ('rounding', s.rounding, d.rounding),
    ('division_no', s.division_no::TEXT, d.division_no::TEXT),
    ('chongniu', s.chongniu, d.chongniu), ('rhyme', s.rhyme, d.rhyme), ('tone', s.tone, d.tone),
    ('upper_speller', s.upper_speller, d.upper_speller),
    ('lower_speller', s.lower_speller, d.lower_speller)) AS cells(column_name, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value"""


def apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest valid edit for each syllable, and return the updated table."""
    syllable_edits = read_table(spark, data_dir, "syllable_edits")
    release = edits.apply_edits(
        _create_initial_release(spark, data_dir), syllable_edits
    )
    return release.table("edited_syllables")


APPLY_EDITS_SQL = f"""
WITH {sql.EDITS_CTE}
SELECT syllable_id, {sql.VALUE_COLUMNS}, edit_id AS last_edit_id
FROM deciding_edits WHERE edit_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM syllables ANTI JOIN deciding_edits USING (syllable_id)"""


def syllable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each syllable with its validity interval (SCD Type 2)."""
    draft = _create_initial_release(spark, data_dir).revise()
    syllable_edits = read_table(spark, data_dir, "syllable_edits")
    draft.write(
        syllable_history=edits.build_syllable_history(
            draft.table("syllables"), syllable_edits
        )
    )
    return draft.publish().table("syllable_history")


SYLLABLE_HISTORY_SQL = f"""
WITH {sql.EDITS_CTE},
versions AS (
    SELECT *, row_number() OVER (PARTITION BY syllable_id ORDER BY edited_at, edit_id) AS version_no
    FROM usable_edits
    UNION ALL BY NAME SELECT *, 0 AS version_no, 'upsert' AS edit_kind FROM syllables)
SELECT syllable_id, version_no, edit_id, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY syllable_id ORDER BY version_no) AS valid_to,
       edit_kind = 'delete' AS deleted, if(deleted, NULL, {sql.DESCRIPTION_EXPR}) AS description,
       if(deleted, NULL, upper_speller) AS upper_speller,
       if(deleted, NULL, lower_speller) AS lower_speller
FROM versions"""


def syllables_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return a snapshot of the syllable table as of ``moment`` (UTC), to cite a reading by date."""
    tables = read_tables(spark, data_dir, "syllables", "syllable_edits")
    return edits.get_syllables_as_of(*tables, moment)


SYLLABLES_AS_OF_SQL = f"""
WITH made AS (SELECT * FROM syllable_edits WHERE edited_at <= TIMESTAMP '2024-03-01')
SELECT * FROM (WITH syllable_edits AS (SELECT * FROM made) SELECT * FROM ({APPLY_EDITS_SQL}))"""


def syllables_at_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each syllable version valid at a lookup time, with the range of times it covers."""
    tables = read_tables(spark, data_dir, "syllables", "syllable_edits")
    lookup_timestamps = read_table(spark, data_dir, "lookups").select("asked_at")
    return moments.get_syllables_at_moments(*tables, lookup_timestamps)


SYLLABLES_AT_MOMENTS_SQL = f"""
WITH {sql.EDITS_CTE},
versions AS (
    SELECT *, lead(edited_at, 1, TIMESTAMP 'infinity') OVER (
        PARTITION BY syllable_id ORDER BY edited_at, edit_id) AS replaced_at
    FROM (SELECT * FROM usable_edits UNION ALL BY NAME
          SELECT *, 'upsert' AS edit_kind, TIMESTAMP '-infinity' AS edited_at FROM syllables))
SELECT syllable_id, {sql.VALUE_COLUMNS}, edit_id AS last_edit_id,
       min(asked_at) AS first_moment, max(asked_at) AS last_moment, count(*) AS n_moments
FROM versions JOIN (SELECT DISTINCT asked_at FROM lookups)
    ON edited_at <= asked_at AND asked_at < replaced_at
WHERE edit_kind = 'upsert' GROUP BY ALL"""


def refresh_headwords_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the full entry view, apply edits, refresh the view and return the changes."""
    release = stored_view.materialize_headwords_full(
        _create_initial_release(spark, data_dir)
    )
    release = edits.apply_edits(release, read_table(spark, data_dir, "syllable_edits"))
    return stored_view.refresh_headwords_full(release).table("entry_changes")


REFRESH_HEADWORDS_FULL_SQL = f"""
WITH earlier AS (
    SELECT syllable_id, ({sql.VALUE_COLUMNS}) AS old_row, {sql.DESCRIPTION_EXPR} AS old_description
    FROM syllables),
later AS (
    SELECT syllable_id, ({sql.VALUE_COLUMNS}) AS new_row, {sql.DESCRIPTION_EXPR} AS new_description
    FROM ({APPLY_EDITS_SQL}))
SELECT headword_id, syllable_id,
       CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       old_description, new_description
FROM headwords LEFT JOIN earlier USING (syllable_id) LEFT JOIN later USING (syllable_id)
WHERE old_row IS DISTINCT FROM new_row"""


def outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each past lookup's matches at lookup time with its matches after later edits."""
    tables = read_tables(spark, data_dir, "lookups", "syllables", "syllable_edits")
    return past_answers.find_outdated_answers(*tables)


OUTDATED_ANSWERS_SQL = f"""
WITH history AS ({SYLLABLE_HISTORY_SQL}),
terms AS (
    SELECT *, 'description' AS lookup_kind, description AS sought FROM history
    UNION ALL SELECT *, 'spelling', upper_speller || lower_speller FROM history),
searches AS (
    SELECT DISTINCT *, if(lookup_kind = 'spelling', term[1] || term[2], term) AS sought FROM lookups
    WHERE lookup_kind IN ('description', 'spelling') AND asked_at IS NOT NULL AND term IS NOT NULL),
matches AS (
    SELECT lookup_id, bool_or(valid_to IS NULL) AS is_match,
           bool_or(coalesce(valid_from <= asked_at, true) AND coalesce(asked_at < valid_to, true))
               AS was_match
    FROM searches JOIN terms USING (lookup_kind, sought) GROUP BY lookup_id, syllable_id)
SELECT lookup_id, count(*) FILTER (was_match) AS n_then, count(*) FILTER (is_match) AS n_now,
       count(*) FILTER (was_match AND NOT is_match) AS n_lost,
       count(*) FILTER (is_match AND NOT was_match) AS n_gained
FROM searches LEFT JOIN matches USING (lookup_id) GROUP BY lookup_id"""


def fetch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, then use a new session to fetch the syllables referenced by edits."""
    release_path = scratch_path(spark, "release")
    publishing.publish_dataset(
        *read_tables(spark, data_dir, "syllables", "headwords"), release_path
    )
    reader_session = new_isolated_session(spark)
    keys = read_table(reader_session, data_dir, "syllable_edits").select("syllable_id")
    return fetching.fetch_syllables(open_release(reader_session, release_path), keys)


FETCH_BY_KEY_SQL = f"""
SELECT k.syllable_id, s.syllable_id IS NOT NULL AS found, {sql.DESCRIPTION_EXPR} AS description,
       upper_speller, lower_speller, headword_id, headword, gloss
FROM (SELECT DISTINCT syllable_id FROM syllable_edits WHERE syllable_id IS NOT NULL) k
LEFT JOIN syllables s ON s.syllable_id = k.syllable_id
LEFT JOIN headwords h ON h.syllable_id = s.syllable_id"""


def fetch_sought_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, then fetch the entries for all searched headwords by ID."""
    tables = read_tables(spark, data_dir, "syllables", "headwords")
    release = publishing.publish_dataset(*tables, scratch_path(spark, "release"))
    headword_lookups = read_table(spark, data_dir, "lookups").filter(
        "lookup_kind = 'headword'"
    )
    return fetching.fetch_characters(release, headword_lookups.select("term"))


FETCH_SOUGHT_ENTRIES_SQL = f"""
WITH {sql.FULL_SYLLABLES_CTE}
SELECT {sql.ENTRY_COLUMNS} FROM headwords JOIN full_syllables USING (syllable_id)
WHERE headword IN (SELECT term FROM lookups WHERE lookup_kind = 'headword')"""


def export_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as two source files, and return each row's line or rejection reason."""
    tables = read_tables(spark, data_dir, "syllables", "headwords")
    return exporting.export_source_files(*tables, scratch_path(spark, "export"))


EXPORT_SOURCE_FILES_SQL = r"""
WITH written AS (
    SELECT 'syllable' AS file_kind, syllable_id AS row_id,
           (upper_speller IS NULL) <> (lower_speller IS NULL) AS is_half_spelled,
           [syllable_id::TEXT, initial, coalesce(rounding, ''), '一二三四'[division_no],
            coalesce(chongniu, ''), rhyme, tone, concat(upper_speller, lower_speller)] AS f
    FROM syllables
    UNION ALL
    SELECT 'headword', headword_id, false, [syllable_id::TEXT, headword, gloss] FROM headwords),
judged AS (
    SELECT *, CASE WHEN regexp_matches(array_to_string(f, ''), '[,\r\n]') THEN 'separator'
                   WHEN is_half_spelled THEN 'half_spelling' END AS problem
    FROM written)
SELECT file_kind, row_id, 1 + row_number() OVER (PARTITION BY file_kind ORDER BY row_id) AS line_no,
       array_to_string(f, ',') AS line_text, problem
FROM judged WHERE problem IS NULL
UNION ALL SELECT file_kind, row_id, NULL, NULL, problem FROM judged WHERE problem IS NOT NULL"""


def build_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as part files, run a strict build from them, and return all its rows."""
    export_path = scratch_path(spark, "export")
    exporting.export_source_files(
        *read_tables(spark, data_dir, "syllables", "headwords"), export_path
    )
    rebuilt_release = exporting.build_from_export(
        spark, export_path, scratch_path(spark, "release")
    )
    return views.outer_join_tables(
        rebuilt_release.table("syllables"), rebuilt_release.table("headwords")
    )


BUILD_FROM_EXPORT_SQL = f"""
WITH exported AS (SELECT * FROM ({EXPORT_SOURCE_FILES_SQL}) WHERE problem IS NULL),
sounds AS (
    SELECT s.* FROM syllables s JOIN exported ON file_kind = 'syllable' AND row_id = syllable_id),
entries AS (
    SELECT line_no - 1 AS headword_id, syllable_id, headword, gloss
    FROM headwords h JOIN exported ON file_kind = 'headword' AND row_id = h.headword_id)
SELECT syllable_id, {sql.VALUE_COLUMNS}, headword_id, headword, gloss
FROM sounds FULL JOIN entries USING (syllable_id)"""


def merge_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all books into one entry per headword and reading, keeping the gloss most books use."""
    tables = read_tables(spark, data_dir, "syllables", "headwords", "book_entries")
    return merging.merge_books(*tables, scratch_path(spark, "release")).table(
        "merged_headwords"
    )


MERGE_BOOKS_SQL = f"""
WITH sounds AS (
    SELECT syllable_id, min(syllable_id) OVER (PARTITION BY {sql.SOUND_COLUMNS}) AS kept_id FROM syllables),
entries AS (
    SELECT * FROM headwords JOIN sounds USING (syllable_id)
    LEFT JOIN book_entries USING (headword_id) WHERE headword <> ''),
glosses AS (
    SELECT kept_id, headword, gloss AS best FROM entries WHERE gloss NOT IN ('', '上同')
    GROUP BY kept_id, headword, gloss
    QUALIFY row_number() OVER (
        PARTITION BY kept_id, headword ORDER BY count(DISTINCT book_id) DESC, min(headword_id)) = 1)
SELECT min(headword_id) AS headword_id, kept_id AS syllable_id, headword,
       coalesce(min(best), '') AS gloss, count(*) AS n_entries, count(DISTINCT book_id) AS n_books
FROM entries LEFT JOIN glosses USING (kept_id, headword) GROUP BY kept_id, headword"""
