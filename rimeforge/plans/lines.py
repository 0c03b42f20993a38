"""Parse raw input lines into typed rows and validate each line.

Parsing never fails a task or drops a line. It adds the typed columns and a rejection ``reason``,
which is null for valid lines and otherwise names the first failed check: ``encoding``,
``field_count``, ``key`` or ``field``. ``mark_duplicate_keys`` adds the reason ``repeated_key``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from rimeforge.operators.constraints import first_violation
from rimeforge.operators.joins import join_dimension, with_known_size
from rimeforge.operators.normalize import (
    blank_to_null,
    cast_keys,
    decode_numeral,
    split_spelling,
)
from rimeforge.plans.rules import SYLLABLE_RULES
from rimeforge.schemas import (
    FILE_ORDER,
    HEADWORD_FIELDS,
    LINES,
    SPELLERS,
    SYLLABLE_FIELDS,
    SYLLABLE_VALUES,
)
from rimeforge.sources.delimited import drop_header_lines, split_fields


def _line_rejection_reason(fields: Sequence[str]) -> Column:
    return (
        when(col("n_fields").isNull(), "encoding")
        .when(col("n_fields") != len(fields), "field_count")
        .when(col("syllable_id").isNull(), "key")
    )


def parse_syllable_lines(lines: DataFrame) -> DataFrame:
    """Add the nine syllable columns and a rejection ``reason`` to each line."""
    parsed_lines = (
        split_fields(lines, SYLLABLE_FIELDS)
        .transform(cast_keys, ["syllable_id"])
        .transform(blank_to_null, ["rounding", "chongniu"])
        .transform(decode_numeral, "division", "division_no")
        .transform(split_spelling, "fanqie", SPELLERS)
    )
    has_invalid_field = first_violation(SYLLABLE_RULES).isNotNull()
    return parsed_lines.withColumn(
        "reason",
        _line_rejection_reason(SYLLABLE_FIELDS).when(has_invalid_field, "field"),
    )


def parse_headword_lines(lines: DataFrame) -> DataFrame:
    """Add ``syllable_id``, ``headword``, ``gloss`` and a rejection ``reason`` to each line."""
    parsed_lines = cast_keys(split_fields(lines, HEADWORD_FIELDS), ["syllable_id"])
    return parsed_lines.withColumn("reason", _line_rejection_reason(HEADWORD_FIELDS))


def screen_syllable_delivery(lines: DataFrame) -> DataFrame:
    """Drop headers and parse syllable lines, applying row-level validation only."""
    return parse_syllable_lines(drop_header_lines(lines))


def screen_headword_delivery(lines: DataFrame) -> DataFrame:
    """Drop headers and parse headword lines. Duplicates and orphans are considered valid."""
    return parse_headword_lines(drop_header_lines(lines))


def get_first_line_per_key(
    parsed_lines: DataFrame,
    values: Sequence[str] = SYLLABLE_VALUES,
    key_columns: Sequence[str] = ("syllable_id",),
    order_by: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Return the ``values`` and position of each key's first valid line, with the count ``n_lines``.

    Uses an aggregation instead of a window so that skewed keys are partially aggregated before
    the shuffle.
    """
    return (
        get_accepted_lines(parsed_lines)
        .groupBy(*key_columns)
        .agg(
            F.min(struct(*order_by, *values)).alias("first"),
            count("*").alias("n_lines"),
        )
        .select(*key_columns, "first.*", "n_lines")
    )


def mark_duplicate_keys(
    parsed_lines: DataFrame,
    first_lines: DataFrame,
    key_columns: Sequence[str] = ("syllable_id",),
    order_by: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Mark valid lines not selected by ``get_first_line_per_key`` as ``repeated_key``.

    Only keys with duplicates are joined.
    """
    position = struct(*order_by)
    duplicate_keys = first_lines.filter(col("n_lines") > 1).select(
        *key_columns, position.alias("_first")
    )
    joined = join_dimension(
        parsed_lines,
        with_known_size(duplicate_keys, "repeated-keys"),
        key_columns,
        "left",
    )
    reason = coalesce("reason", when(position > col("_first"), "repeated_key"))
    return joined.withColumn("reason", reason).drop("_first")


def get_accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines with no rejection reason."""
    return parsed_lines.filter(col("reason").isNull()).drop("reason")


def get_quarantined_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their position and reason, replacing invalid UTF-8 with U+FFFD."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        *FILE_ORDER, "reason", make_valid_utf8("line_text").alias("line_text")
    )


def fingerprint(lines: DataFrame) -> str:
    """Return a fingerprint of the lines' contents and positions, independent of row order."""
    n_lines, digest = lines.agg(
        count("*"), F.hex(bit_xor(xxhash64(*LINES.names)))
    ).first()
    return f"{n_lines}-{digest or 0}"
