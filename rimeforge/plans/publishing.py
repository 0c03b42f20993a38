"""Validate, publish and summarize the typed syllable and headword tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rimeforge.errors import WriteRejectedError
from rimeforge.operators.constraints import (
    find_conflicting_keys,
    find_violations,
    find_duplicate_keys,
)
from rimeforge.plans.rules import HEADWORD_RULES, SYLLABLE_RULES
from rimeforge.plans.view_definitions import VIEWS, get_view_definitions
from rimeforge.schemas import HEADWORDS, SYLLABLES, TABLES
from rimeforge.sources.releases import Draft, Release, begin_release
from rimeforge.sources.tables import range_partition_and_sort

SUMMARY_SCHEMA = "relation_name string, n_rows bigint, n_syllable_ids bigint, min_key bigint, max_key bigint"

_PRIMARY_KEYS = {
    "syllables": "syllable_id",
    "headwords": "headword_id",
    "syllables_full": "syllable_id",
    "headwords_full": "headword_id",
}
_RULES_BY_TABLE = {"syllables": SYLLABLE_RULES, "headwords": HEADWORD_RULES}


def build_constraint_report(
    checked: Mapping[str, DataFrame] | None = None, **tables: DataFrame
) -> DataFrame:
    """Return one row per table, column and violated rule, with ``n_rows`` and an ``example_key``.

    A table named in ``checked`` is treated as an append to those already validated rows. The
    existing rows are counted only when their keys conflict with appended rows.
    """
    violations = []
    for name, table in tables.items():
        key = _PRIMARY_KEYS[name]
        rules = _RULES_BY_TABLE[name]
        if checked and name in checked:
            duplicate_keys = find_conflicting_keys(table, checked[name], key)
            duplicate_keys = duplicate_keys.withColumn(
                "n_rows", col("n_added") + col("n_stored")
            )
        else:
            duplicate_keys = find_duplicate_keys(table, key)
        id_columns = (lit(name).alias("table_name"), col(key).alias("key"))
        violations += [
            find_violations(table, rules).select(
                *id_columns, "column_name", "rule", lit(1).alias("n_rows")
            ),
            duplicate_keys.select(*id_columns, lit(key), lit("primary_key"), "n_rows"),
        ]
    return (
        reduce(DataFrame.union, violations)
        .groupBy("table_name", "column_name", "rule")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("key").alias("example_key"))
    )


def require_valid(
    checked: Mapping[str, DataFrame] | None = None, **tables: DataFrame
) -> None:
    """Raise ``WriteRejectedError`` if any table is invalid.

    Schema mismatches take precedence, followed by duplicate keys and then rule violations.
    """
    for name, table in tables.items():
        actual_schema = table.schema.simpleString()
        expected_schema = TABLES[name].simpleString()
        if actual_schema != expected_schema:
            raise WriteRejectedError(
                "schema", f"{name} would be {actual_schema}, not {expected_schema}"
            )
    violations = build_constraint_report(checked, **tables).collect()
    if violations:
        raise WriteRejectedError(
            "key" if any(row.rule == "primary_key" for row in violations) else "rule",
            "; ".join(
                f"{row.table_name}.{row.column_name} breaks {row.rule} in {row.n_rows} rows, "
                f"such as key {row.example_key}"
                for row in violations
            ),
        )


def validate_and_publish(draft: Draft, *changed_tables: str) -> Release:
    """Publish a draft if its ``changed_tables``, as written, pass ``require_valid``.

    The manifest records which directories were already validated, so the cost of validating an
    append scales with the appended data rather than the whole table.
    """
    checked, unchecked = {}, {}
    for name in changed_tables:
        if n_checked := draft.n_checked(name):
            checked[name], unchecked[name] = draft.split(name, n_checked)
        else:
            unchecked[name] = draft.table(name)
    require_valid(checked, **unchecked)
    draft.mark_checked(*changed_tables)
    return draft.publish()


def publish_dataset(syllables: DataFrame, headwords: DataFrame, root: str) -> Release:
    """Publish both tables and their views, or raise ``WriteRejectedError`` and write nothing."""
    draft = begin_release(syllables.sparkSession, root)
    syllables = syllables.to(SYLLABLES)
    headwords = headwords.to(HEADWORDS)
    require_valid(syllables=syllables, headwords=headwords)
    draft.write(
        syllables=range_partition_and_sort(syllables, "syllable_id"),
        headwords=range_partition_and_sort(headwords, "headword_id"),
    )
    draft.mark_checked("syllables", "headwords")
    draft.notes[VIEWS] = get_view_definitions()
    return draft.publish()


def summarize_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and key ranges for the two tables and two views, as exposed to readers."""
    summaries = (
        relations[name].selectExpr(
            f"'{name}' AS relation_name",
            "count(*) AS n_rows",
            "count(DISTINCT syllable_id) AS n_syllable_ids",
            f"min({key}) AS min_key",
            f"max({key}) AS max_key",
        )
        for name, key in _PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.union, summaries)


def reconcile_keys(release: Release) -> DataFrame:
    """Count each table's rows per syllable key in either table, to detect lost or duplicate rows."""
    combined_keys = (
        release.table("syllables")
        .select("syllable_id")
        .unionByName(
            release.table("headwords").select("syllable_id", "headword_id"),
            allowMissingColumns=True,
        )
    )
    return combined_keys.groupBy("syllable_id").agg(
        count_if(col("headword_id").isNull()).alias("n_syllable_rows"),
        count("headword_id").alias("n_entries"),
        F.min("headword_id").alias("first_headword_id"),
        F.max("headword_id").alias("last_headword_id"),
    )
