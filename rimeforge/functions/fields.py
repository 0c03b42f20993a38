"""Conversions between raw field text and typed values. None of them can fail a task."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, position, when

from rimeforge.functions.constants import collection_literal
from rimeforge.phonology import DIVISIONS, NUMERALS

# A cast alone would also accept control characters as padding.
_KEY_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"


def parse_key(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a 64-bit integer, or return null."""
    return when(text.rlike(_KEY_PATTERN), text.try_cast("bigint"))


def parse_numeral(text: Column) -> Column:
    """Return the text's index in 〇一二三四 (二三 gives 2), 0 if empty, or -1 if not found."""
    return position(text, lit(NUMERALS)) - 1


def format_numeral(number: Column) -> Column:
    """Return the Chinese numeral for a number from 1 to 4, or null for any other value."""
    return get(collection_literal([None, *DIVISIONS], "array<string>"), number)


def null_to_empty(value: Column) -> Column:
    """Cast the value to a string, replacing null with the empty string."""
    return coalesce(value.cast("string"), lit(""))
