"""Conversions between raw text fields, typed columns and display text."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, substring, when

from rimeforge.functions.fields import (
    parse_key,
    format_numeral,
    parse_numeral,
    null_to_empty,
)


def cast_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast strings to 64-bit keys. Invalid values become null so validation can report them."""
    return df.withColumns({name: parse_key(F.col(name)) for name in cols})


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace empty strings with nulls. Whitespace-only strings are left unchanged."""
    return df.withColumns({name: when(F.col(name) != "", F.col(name)) for name in cols})


def fill_nulls(
    df: DataFrame, cols: Sequence[str], value: str | int | bool = ""
) -> DataFrame:
    """Replace nulls in ``cols`` with ``value``."""
    return df.withColumns({name: coalesce(name, lit(value)) for name in cols})


def decode_numeral(df: DataFrame, col: str, out: str) -> DataFrame:
    """Parse a Chinese numeral into ``out``. Text that is not a valid division yields 0 or -1."""
    return df.withColumn(out, parse_numeral(F.col(col)))


def encode_numeral(df: DataFrame, col: str, out: str) -> DataFrame:
    """Format a number from 1 to 4 as a Chinese numeral in ``out``. Other values yield null."""
    return df.withColumn(out, format_numeral(F.col(col)))


def split_spelling(df: DataFrame, col: str, outs: Sequence[str]) -> DataFrame:
    """Split a spelling into one code point per column in ``outs``, ignoring any remainder.

    An empty spelling yields nulls. A spelling that is too short yields empty strings in the
    remaining columns, so a length rule can distinguish it from a missing one.
    """
    text = F.col(col)
    return df.withColumns(
        {
            name: when(text != "", substring(text, pos, 1))
            for pos, name in enumerate(outs, 1)
        }
    )


def compose_description(
    df: DataFrame, parts: Sequence[str], optional: Collection[str], out: str
) -> DataFrame:
    """Concatenate ``parts`` into ``out``, which is null if any part not in ``optional`` is null."""
    part_cols = (
        null_to_empty(F.col(name)) if name in optional else F.col(name)
        for name in parts
    )
    return df.withColumn(out, concat(*part_cols))
