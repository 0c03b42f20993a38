"""Data quality reports for deliveries, edits and stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    instr,
    lit,
    split_part,
    struct,
    substr,
    when,
)

from rimeforge import phonology
from rimeforge.functions.constants import look_up
from rimeforge.functions.sounds import description, sound, spelling
from rimeforge.operators.constraints import check_field_count, find_violations, not_null
from rimeforge.operators.joins import join_dimension, with_known_size
from rimeforge.plans.lines import (
    get_first_line_per_key,
    mark_duplicate_keys,
    screen_headword_delivery,
    screen_syllable_delivery,
)
from rimeforge.plans.readings import with_entry_counts
from rimeforge.plans.rules import SYLLABLE_RULES
from rimeforge.schemas import FEATURES, FILE_ORDER, HEADWORD_FIELDS, SYLLABLE_FIELDS
from rimeforge.sources.delimited import drop_header_lines, split_fields
from rimeforge.sources.scratch import materialize

# Maps typed columns to their source fields where the names differ.
_SOURCE_FIELDS = {
    "division_no": "division",
    "upper_speller": "fanqie",
    "lower_speller": "fanqie",
}

_KNOWN_SYMBOLS = {
    "initial": phonology.INITIALS,
    "rhyme": phonology.RHYMES,
    "tone": phonology.TONES,
}


def _union_with_file_kind(
    syllable_rows: DataFrame, headword_rows: DataFrame
) -> DataFrame:
    return syllable_rows.select(lit("syllable").alias("file_kind"), "*").unionByName(
        headword_rows.select(lit("headword").alias("file_kind"), "*")
    )


def find_wrong_field_counts(
    syllable_lines: DataFrame, headword_lines: DataFrame
) -> DataFrame:
    """Return data lines with too many or too few fields."""

    def validate(lines: DataFrame, expected: int) -> DataFrame:
        parsed = split_fields(drop_header_lines(lines), columns=[])
        return check_field_count(parsed, expected).select(
            *FILE_ORDER, "n_fields", "line_text"
        )

    return _union_with_file_kind(
        validate(syllable_lines, len(SYLLABLE_FIELDS)),
        validate(headword_lines, len(HEADWORD_FIELDS)),
    )


def find_invalid_fields(
    syllable_lines: DataFrame, headword_lines: DataFrame
) -> DataFrame:
    """Return every field that causes a line with the correct field count to be rejected."""

    def validate(parsed: DataFrame, fields: tuple[str, ...], rules: tuple) -> DataFrame:
        column = col("column_name")
        field = coalesce(look_up(column, _SOURCE_FIELDS), column)
        field_no = look_up(field, {name: i for i, name in enumerate(fields, 1)})
        return find_violations(
            parsed.filter(col("n_fields") == len(fields)), rules
        ).select(
            *FILE_ORDER,
            field.alias("field_name"),
            when(column == "syllable_id", "key").otherwise(col("rule")).alias("rule"),
            split_part("line_text", lit(","), field_no).alias("field_text"),
        )

    return _union_with_file_kind(
        validate(
            screen_syllable_delivery(syllable_lines), SYLLABLE_FIELDS, SYLLABLE_RULES
        ),
        validate(
            screen_headword_delivery(headword_lines),
            HEADWORD_FIELDS,
            (not_null("syllable_id"),),
        ),
    )


def find_duplicate_key_lines(syllable_lines: DataFrame) -> DataFrame:
    """Return all eight-field lines with a duplicate key. ``n_versions`` is 1 for exact copies."""
    text = col("line_text")
    keyed_lines = (
        screen_syllable_delivery(syllable_lines)
        .filter(
            (col("n_fields") == len(SYLLABLE_FIELDS)) & col("syllable_id").isNotNull()
        )
        .select(
            *FILE_ORDER,
            "syllable_id",
            substr(text, instr(text, ",") + 1).alias("version"),
        )
    )
    duplicate_keys = (
        keyed_lines.groupBy("syllable_id")
        .agg(count("*").alias("n_lines"), count_distinct("version").alias("n_versions"))
        .filter(col("n_lines") > 1)
        .transform(with_known_size, "shared-keys")
    )
    return join_dimension(
        keyed_lines.drop("version"), duplicate_keys, "syllable_id"
    ).select(*FILE_ORDER, "syllable_id", "n_lines", "n_versions")


def build_delivery_report(
    syllable_lines: DataFrame, headword_lines: DataFrame
) -> DataFrame:
    """Count the loaded lines and the rejected lines by reason for each delivered file."""
    syllables = screen_syllable_delivery(syllable_lines)
    loaded = materialize(get_first_line_per_key(syllables, values=[]), "loaded-keys")
    loaded_keys = loaded.select("syllable_id", lit(False).alias("orphan"))
    syllable_counts = (
        mark_duplicate_keys(
            syllables.select(*FILE_ORDER, "syllable_id", "reason"), loaded
        )
        .groupBy("file_name", "reason", lit(False).alias("orphan"))
        .count()
    )
    headword_counts = (
        screen_headword_delivery(headword_lines)
        .groupBy("file_name", "reason", "syllable_id")
        .count()
        .join(loaded_keys, "syllable_id", "left")
        .select("file_name", "reason", col("orphan").isNull().alias("orphan"), "count")
    )
    # Include headers so that header-only files still appear in the report.
    headers = _union_with_file_kind(syllable_lines, headword_lines).filter(
        col("line_no") == 1
    )
    counts = _union_with_file_kind(syllable_counts, headword_counts).unionByName(
        headers.select("file_kind", "file_name"), allowMissingColumns=True
    )
    reason = col("reason")
    metrics = {
        "n_lines": lit(True),
        "n_bad_field_count": reason == "field_count",
        "n_bad_fields": reason.isin("encoding", "key", "field"),
        "n_repeated_keys": reason == "repeated_key",
        "n_loaded": reason.isNull(),
        "n_orphans": reason.isNull() & col("orphan"),
    }
    return (
        counts.groupBy("file_kind", "file_name")
        .agg(
            *(
                F.sum(when(cond, col("count"))).alias(name)
                for name, cond in metrics.items()
            )
        )
        .fillna(0, list(metrics))
    )


def find_invalid_upserts(edits: DataFrame) -> DataFrame:
    """Return the columns of each upsert edit that violate a syllable table constraint."""
    violations = find_violations(
        edits.filter(col("edit_kind") == "upsert"), SYLLABLE_RULES
    )
    return violations.select("edit_id", "column_name", "rule", "bad_value").distinct()


def find_unused_syllables(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Return syllables with no entries, flagging those whose sound has entries elsewhere."""
    used_ids = headwords.select("syllable_id", lit(True).alias("used")).distinct()
    # Keep one row per unused syllable, plus one row with a null ID per sound in use.
    unused_id = when(col("used").isNull(), col("syllable_id"))
    sounds = (
        syllables.join(used_ids, "syllable_id", "left")
        .select(unused_id.alias("syllable_id"), *FEATURES)
        .distinct()
        .select("syllable_id", sound())
        .transform(materialize, "sounds")
    )
    in_use = col("syllable_id").isNull()
    unused = sounds.filter(~in_use)
    attested = sounds.filter(in_use).select("sound", lit(True).alias("attested"))
    return join_dimension(unused, attested, "sound", "left").select(
        "syllable_id",
        description(col("sound")).alias("description"),
        col("attested").isNotNull().alias("attested_elsewhere"),
    )


def find_unlisted_symbols(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Return loaded initials, rhymes and tones that have no ordinal, with affected row counts."""
    candidates = (
        struct(
            lit(name).alias("feature"),
            when(~col(name).isin(list(symbols)), col(name)).alias("symbol"),
        )
        for name, symbols in _KNOWN_SYMBOLS.items()
    )
    unlisted = syllables.select("syllable_id", inline(array(*candidates))).dropna()
    unnumbered = (col("feature") == "rhyme") & col("symbol").isin(
        *phonology.UNNUMBERED_RHYMES
    )
    return (
        with_entry_counts(unlisted, headwords)
        .withColumn("problem", when(unnumbered, "unnumbered").otherwise("unlisted"))
        .groupBy("feature", "symbol", "problem")
        .agg(
            count("*").alias("n_syllables"),
            F.min("syllable_id").alias("first_syllable_id"),
            F.sum("n_entries").alias("n_entries"),
        )
    )


def find_duplicate_entries(headwords: DataFrame) -> DataFrame:
    """Return headwords that appear more than once under the same syllable."""
    return (
        headwords.groupBy("syllable_id", "headword")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("gloss").alias("n_glosses"),
            F.min("headword_id").alias("first_headword_id"),
            F.max("headword_id").alias("last_headword_id"),
        )
        .filter(col("n_entries") > 1)
    )


def find_duplicate_sounds(syllables: DataFrame) -> DataFrame:
    """Return sounds shared by multiple syllables, with spelling count and most common spelling."""
    spelling_counts = syllables.groupBy(*FEATURES, spelling().alias("spelling")).agg(
        count("*").alias("n"), F.min("syllable_id").alias("first_id")
    )
    sort_key = when(col("spelling").isNotNull(), struct(-col("n"), "spelling"))
    return (
        spelling_counts.groupBy(*FEATURES)
        .agg(
            F.min("first_id").alias("first_syllable_id"),
            description().alias("description"),
            F.sum("n").alias("n_syllables"),
            count("spelling").alias("n_spellings"),
            F.min(sort_key)["spelling"].alias("main_spelling"),
        )
        .filter(col("n_syllables") > 1)
        .drop(*FEATURES)
    )
