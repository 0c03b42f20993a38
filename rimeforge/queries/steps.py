"""Queries that run individual build steps in isolation over a whole table.

Each step returns its input alongside its output, which helps debug how a value is loaded.
Constraint checks run on the raw delivery and on the edits, the two unvalidated inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimeforge import phonology
from rimeforge.operators import constraints, joins, normalize, ordering, taxonomies
from rimeforge.plans import lines, publishing, views
from rimeforge.queries import shared_sql as sql
from rimeforge.schemas import (
    FILE_ORDER,
    HEADWORD_FIELDS,
    SPELLERS,
    SYLLABLE_FIELDS,
    SYLLABLES,
)
from rimeforge.sources import tables
from rimeforge.sources.datasets import read_table, read_tables, table_paths
from rimeforge.sources.delimited import drop_header_lines, split_fields
from rimeforge.sources.scratch import scratch_path

_FINDING = ("edit_id", "column_name", "rule", "bad_value")


def _read_syllable_fields(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    raw_lines = drop_header_lines(read_table(spark, data_dir, "syllable_lines"))
    return split_fields(raw_lines, SYLLABLE_FIELDS).select(*FILE_ORDER, *names)


def _read_syllable_columns(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return read_table(spark, data_dir, "syllables").select("syllable_id", *names)


def _read_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "syllable_edits").filter(
        col("edit_kind") == "upsert"
    )


def _select_lines_sql(columns: str) -> str:
    return f"WITH {sql.DELIVERY_CTE} SELECT file_name, line_no, {columns} FROM syllable_rows"


def _select_syllables_sql(columns: str) -> str:
    return f"WITH {sql.FULL_SYLLABLES_CTE} SELECT syllable_id, {columns} FROM full_syllables"


def _select_violations_sql(rule: str, predicate_template: str, *columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT edit_id, '{column}' AS column_name, '{rule}' AS rule, {column}::TEXT AS bad_value
        FROM syllable_edits WHERE edit_kind = 'upsert' AND {predicate_template.format(column)}"""
        for column in columns
    )


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw syllable key to an integer, keeping the original text."""
    keys = _read_syllable_fields(spark, data_dir, "syllable_id")
    return normalize.cast_keys(
        keys.withColumn("key_text", col("syllable_id")), ["syllable_id"]
    )


CAST_KEYS_SQL = _select_lines_sql("syllable_id, f[1] AS key_text")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the raw rounding and chongniu fields."""
    fields = _read_syllable_fields(spark, data_dir, *views.OPTIONAL_PARTS)
    return normalize.blank_to_null(fields, views.OPTIONAL_PARTS)


BLANK_TO_NULL_SQL = _select_lines_sql("rounding, chongniu")


def decode_numeral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw division numeral into an integer."""
    fields = _read_syllable_fields(spark, data_dir, "division")
    return normalize.decode_numeral(fields, "division", "division_no")


DECODE_NUMERAL_SQL = _select_lines_sql(
    "f[4] AS division, (strpos('〇一二三四', f[4]) - 1)::INT AS division_no"
)


def split_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw fanqie into its upper and lower spellers."""
    return normalize.split_spelling(
        _read_syllable_fields(spark, data_dir, "fanqie"), "fanqie", SPELLERS
    )


SPLIT_SPELLING_SQL = _select_lines_sql(
    "f[8] AS fanqie, upper_speller, if(f[8] = '', NULL, f[8][2]) AS lower_speller"
)


def encode_numeral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each syllable's division number as a Chinese numeral."""
    divisions = _read_syllable_columns(spark, data_dir, "division_no")
    return normalize.encode_numeral(divisions, "division_no", "division")


ENCODE_NUMERAL_SQL = _select_syllables_sql("division_no, division")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null rounding and chongniu values with empty strings."""
    optional_parts = _read_syllable_columns(spark, data_dir, *views.OPTIONAL_PARTS)
    return normalize.fill_nulls(optional_parts, views.OPTIONAL_PARTS)


FILL_NULLS_SQL = _select_syllables_sql(
    "ifnull(rounding, '') AS rounding, ifnull(chongniu, '') AS chongniu"
)


def compose_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each syllable's six features into its description."""
    part_columns = views.DESCRIPTION_PARTS
    return (
        read_table(spark, data_dir, "syllables")
        .transform(normalize.encode_numeral, "division_no", "division")
        .select("syllable_id", *part_columns)
        .transform(
            normalize.compose_description,
            part_columns,
            views.OPTIONAL_PARTS,
            "description",
        )
    )


COMPOSE_DESCRIPTION_SQL = _select_syllables_sql(
    "initial, rounding, division, chongniu, rhyme, tone, description"
)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each syllable's tone as an ordinal from 1 to 4."""
    tones = _read_syllable_columns(spark, data_dir, "tone")
    return taxonomies.encode_ordinal(tones, "tone", phonology.TONES, "tone_no")


ENCODE_ORDINAL_SQL = _select_syllables_sql(
    "tone, list_position(['平', '上', '去', '入'], tone) AS tone_no"
)


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each syllable's tone as level or oblique, the distinction used in poetic meter."""
    tones = _read_syllable_columns(spark, data_dir, "tone")
    return taxonomies.classify(tones, "tone", phonology.TONE_CLASSES, "tone_class")


CLASSIFY_SQL = _select_syllables_sql(
    "tone, CASE WHEN tone = '平' THEN '平' WHEN tone IN ('上', '去', '入') THEN '仄' END AS tone_class"
)


def add_initial_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ordinal of each syllable's initial."""
    return taxonomies.add_initial_no(_read_syllable_columns(spark, data_dir, "initial"))


ADD_INITIAL_NO_SQL = _select_syllables_sql("initial, initial_no")


def add_rhyme_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ordinal of each syllable's rhyme."""
    return taxonomies.add_rhyme_no(_read_syllable_columns(spark, data_dir, "rhyme"))


ADD_RHYME_NO_SQL = _select_syllables_sql("rhyme, rhyme_no")


def add_voicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the voicing of each syllable's initial."""
    return taxonomies.add_voicing(_read_syllable_columns(spark, data_dir, "initial"))


ADD_VOICING_SQL = _select_syllables_sql("initial, voicing")


def add_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the place of articulation of each syllable's initial."""
    return taxonomies.add_place(_read_syllable_columns(spark, data_dir, "initial"))


ADD_PLACE_SQL = _select_syllables_sql("initial, place")


def add_initial_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the group of each syllable's initial."""
    return taxonomies.add_initial_group(
        _read_syllable_columns(spark, data_dir, "initial")
    )


ADD_INITIAL_GROUP_SQL = _select_syllables_sql("initial, initial_group")


def add_rhyme_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the group of each syllable's rhyme."""
    return taxonomies.add_rhyme_group(_read_syllable_columns(spark, data_dir, "rhyme"))


ADD_RHYME_GROUP_SQL = _select_syllables_sql("rhyme, rhyme_group")


def add_rhyme_group_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ordinal of each syllable's rhyme group."""
    return taxonomies.add_rhyme_group_no(
        _read_syllable_columns(spark, data_dir, "rhyme")
    )


ADD_RHYME_GROUP_NO_SQL = _select_syllables_sql("rhyme, rhyme_group_no")


def check_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw syllable lines that do not have exactly eight fields."""
    field_counts = _read_syllable_fields(spark, data_dir, "n_fields")
    return constraints.check_field_count(field_counts, len(SYLLABLE_FIELDS))


CHECK_FIELD_COUNT_SQL = (
    _select_lines_sql("len(f)::INT AS n_fields, 'field_count' AS rule")
    + " WHERE len(f) <> 8"
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits with a duplicate ``edit_id``, caused by redelivery."""
    return constraints.check_primary_key(
        read_table(spark, data_dir, "syllable_edits"), "edit_id"
    )


CHECK_PRIMARY_KEY_SQL = """
SELECT *, 'primary_key' AS rule FROM syllable_edits
QUALIFY count(*) OVER (PARTITION BY edit_id) > 1"""


def check_added_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that the incoming syllables would duplicate. Cost scales with the incoming rows."""
    raw_lines, existing_syllables = read_tables(
        spark, data_dir, "syllable_lines", "syllables"
    )
    new_syllables = lines.get_accepted_lines(lines.screen_syllable_delivery(raw_lines))
    return constraints.find_conflicting_keys(
        new_syllables, existing_syllables, "syllable_id"
    )


CHECK_ADDED_KEYS_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT syllable_id, count(*) AS n_added, count(DISTINCT s.syllable_id) AS n_stored
FROM syllable_rows LEFT JOIN syllables s USING (syllable_id) WHERE is_valid
GROUP BY syllable_id HAVING n_added + n_stored > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of syllable upserts."""
    required_columns = ["syllable_id", "initial", "division_no", "rhyme", "tone"]
    return constraints.check_not_null(
        _read_upserts(spark, data_dir), required_columns
    ).select(*_FINDING)


CHECK_NOT_NULL_SQL = _select_violations_sql(
    "not_null", "{} IS NULL", "syllable_id", "initial", "division_no", "rhyme", "tone"
)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid rounding and chongniu values in syllable upserts."""
    upserts = _read_upserts(spark, data_dir)
    rounding_violations = constraints.check_domain(
        upserts, "rounding", phonology.ROUNDINGS
    )
    chongniu_violations = constraints.check_domain(
        upserts, "chongniu", phonology.CHONGNIU_CLASSES
    )
    return rounding_violations.union(chongniu_violations).select(*_FINDING)


CHECK_DOMAIN_SQL = f"""
{_select_violations_sql("domain", "{} NOT IN ('開', '合')", "rounding")}
UNION ALL {_select_violations_sql("domain", "{} NOT IN ('A', 'B')", "chongniu")}"""


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find divisions outside the range 1 to 4 in syllable upserts."""
    return constraints.check_range(
        _read_upserts(spark, data_dir), "division_no", 1, 4
    ).select(*_FINDING)


CHECK_RANGE_SQL = _select_violations_sql(
    "range", "{} NOT IN (1, 2, 3, 4)", "division_no"
)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find initials, rhymes and spellers in syllable upserts that are not exactly one character."""
    columns = ["initial", "rhyme", *SPELLERS]
    return constraints.check_length(_read_upserts(spark, data_dir), columns, 1).select(
        *_FINDING
    )


CHECK_LENGTH_SQL = _select_violations_sql(
    "length", "length({}) <> 1", "initial", "rhyme", "upper_speller", "lower_speller"
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming entries whose ``syllable_id`` has no match in the existing syllables."""
    raw_lines, syllables = read_tables(spark, data_dir, "headword_lines", "syllables")
    entries = lines.get_accepted_lines(lines.screen_headword_delivery(raw_lines))
    return constraints.check_foreign_key(
        entries.select(*FILE_ORDER, *HEADWORD_FIELDS), syllables, "syllable_id"
    )


CHECK_FOREIGN_KEY_SQL = f"""
WITH {sql.DELIVERY_CTE}
SELECT file_name, line_no, syllable_id, headword, gloss, 'foreign_key' AS rule
FROM headword_rows ANTI JOIN syllables USING (syllable_id) WHERE is_valid"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entry a sequential index number, ordered by headword."""
    entries = read_table(spark, data_dir, "headwords").select("headword", "headword_id")
    return ordering.assign_ids(entries, entries.columns, "index_no")


ASSIGN_IDS_SQL = """
SELECT headword, headword_id, row_number() OVER (ORDER BY headword, headword_id) AS index_no
FROM headwords"""


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to the syllables dimension table on ``syllable_id``."""
    headwords, syllables = read_tables(spark, data_dir, "headwords", "syllables")
    return joins.join_dimension(headwords, syllables, "syllable_id")


JOIN_DIMENSION_SQL = f"""
SELECT syllable_id, headword_id, headword, gloss, {sql.VALUE_COLUMNS}
FROM headwords JOIN syllables USING (syllable_id)"""


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the syllables table with its declared schema and read it back."""
    syllables = read_table(spark, data_dir, "syllables")
    path = tables.write_table(syllables, SYLLABLES, scratch_path(spark, "syllables"))
    return spark.read.schema(SYLLABLES).parquet(path)


WRITE_TABLE_SQL = "SELECT * FROM syllables"


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the syllables table into files sorted by key and read it back."""
    source_paths = table_paths(spark, data_dir, "syllables")
    path = tables.compact_table(
        spark, source_paths, scratch_path(spark, "compacted"), "syllable_id"
    )
    return spark.read.schema(SYLLABLES).parquet(path)


COMPACT_TABLE_SQL = "SELECT * FROM syllables"


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish syllables and headwords together, then read the headwords back."""
    source_tables = read_tables(spark, data_dir, "syllables", "headwords")
    return publishing.publish_dataset(
        *source_tables, scratch_path(spark, "release")
    ).table("headwords")


PUBLISH_DATASET_SQL = "SELECT * FROM headwords"


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views under their Chinese names and query each entry's reading with SQL."""
    views.register_views(
        *read_tables(spark, data_dir, "syllables", "headwords"), native_names=True
    )
    return spark.sql(
        "SELECT `字頭號` AS headword_id, `字頭` AS headword, `音韻描述` AS description FROM `字頭全`"
    )


REGISTER_VIEWS_SQL = (
    f"WITH {sql.ENTRIES_CTE} SELECT headword_id, headword, description FROM entries"
)
