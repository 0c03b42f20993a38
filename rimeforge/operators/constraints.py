"""Table constraint checks. Each returns the invalid rows with the ``rule`` they violate.

As with a SQL ``CHECK``, a predicate that evaluates to null passes: only ``not_null`` rejects nulls.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from rimeforge.errors import ConstraintError
from rimeforge.functions.constants import collection_literal
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.key_sets import KeySet

_MAX_ERROR_EXAMPLES = 5


@dataclass(frozen=True)
class Rule:
    """A named validation rule for a single column."""

    name: str
    column: str
    holds: Callable[[Column], Column]

    def is_broken(self) -> Column:
        return ~self.holds(F.col(self.column))


def not_null(column: str) -> Rule:
    return Rule("not_null", column, lambda value: value.isNotNull())


def in_domain(column: str, values: Iterable[str]) -> Rule:
    allowed = list(values)
    return Rule("domain", column, lambda value: value.isin(allowed))


def in_range(column: str, lo: int, hi: int) -> Rule:
    return Rule("range", column, lambda value: value.between(lo, hi))


def has_length(column: str, length: int) -> Rule:
    return Rule("length", column, lambda value: F.length(value) == length)


def first_violation(rules: Sequence[Rule]) -> Column:
    """The first rule that a row breaks, as in ``rhyme:length``, or null if it keeps them all."""
    return coalesce(
        *(when(rule.is_broken(), f"{rule.column}:{rule.name}") for rule in rules)
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation, with ``column_name``, ``rule`` and ``bad_value`` added.

    All rules are evaluated in a single pass, without a shuffle.
    """
    violation_flags = [rule.is_broken() for rule in rules]
    columns = [rule.column for rule in rules]
    detail_arrays = {
        "column_name": collection_literal(columns, "array<string>"),
        "rule": collection_literal([rule.name for rule in rules], "array<string>"),
        "bad_value": array(*(F.col(name).cast("string") for name in columns)),
    }
    return (
        df.filter(reduce(operator.or_, violation_flags))
        .select("*", posexplode(array(*violation_flags)).alias("_rule_no", "_broken"))
        .filter("_broken")
        .withColumns(
            {name: get(values, "_rule_no") for name, values in detail_arrays.items()}
        )
        .drop("_rule_no", "_broken")
    )


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns. Empty strings do not count as null."""
    return find_violations(df, [not_null(name) for name in cols])


def check_domain(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Return rows where ``col`` is not one of the allowed ``values`` (case-sensitive)."""
    return find_violations(df, [in_domain(col, values)])


def check_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Return rows where ``col`` is below ``lo`` or above ``hi``."""
    return find_violations(df, [in_range(col, lo, hi)])


def check_length(df: DataFrame, cols: Sequence[str], length: int) -> DataFrame:
    """Return rows where a value in ``cols`` is not exactly ``length`` code points long."""
    return find_violations(df, [has_length(name, length) for name in cols])


def check_field_count(raw_df: DataFrame, n_expected: int) -> DataFrame:
    """Return parsed lines whose ``n_fields`` differs from ``n_expected``."""
    return raw_df.filter(F.col("n_fields") != n_expected).withColumn(
        "rule", lit("field_count")
    )


def find_duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``."""
    key = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*key).agg(count("*").alias("n_rows")).filter(F.col("n_rows") > 1)


def find_conflicting_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the integer keys an append would duplicate, with ``n_added`` and ``n_stored`` counts.

    Only the new keys and the few existing keys that pass a prefilter built from them are shuffled.
    If ``existing_df`` is range-partitioned by key, data outside the new key ranges is skipped.
    Null keys are ignored; use ``check_not_null`` for those.
    """
    new_df = new_df.select(key).dropna()
    candidates = KeySet.of(new_df.sparkSession, new_df).narrow(
        existing_df.select(key), key
    )
    return (
        new_df.withColumn("_is_added", lit(True))
        .union(candidates.withColumn("_is_added", lit(False)))
        .groupBy(key)
        .agg(
            expr("count_if(_is_added) n_added"),
            expr("count_if(NOT _is_added) n_stored"),
        )
        .filter("n_added > 0 AND n_added + n_stored > 1")
    )


def check_primary_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Null keys are ignored; see ``check_not_null``."""
    duplicates = join_dimension(df, find_duplicate_keys(df, key), key, "left_semi")
    return duplicates.select(*df.columns, lit("primary_key").alias("rule"))


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``child`` with no matching key in ``parent``."""
    key = [key] if isinstance(key, str) else list(key)
    orphans = join_dimension(child, parent.select(*key), key, "left_anti")
    return orphans.select(*child.columns, lit("foreign_key").alias("rule"))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        formatted_examples = "".join(f"\n  {row.asDict()}" for row in examples)
        raise ConstraintError(f"{message}, for example:{formatted_examples}")
