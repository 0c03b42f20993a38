"""Suggest single-feature corrections for irregular or misspelt syllables.

A transcription error changes one feature but leaves the syllable's entries and spelling intact, so
these serve as evidence: other books list the same headwords under the intended sound and use the
same spellers for it. Candidates are generated from this evidence, and each gets a score that an
editor can reproduce from the other output columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    length,
    lit,
    nth_value,
    row_number,
    signum,
    struct,
    when,
)

from rimeforge.functions.fields import null_to_empty
from rimeforge.functions.sounds import description, sound
from rimeforge.operators.joins import join_dimension
from rimeforge.phonology import INITIALS
from rimeforge.plans.contrasts import explode_feature_frames, join_entries_with_features
from rimeforge.plans.exceptions import flag_regular
from rimeforge.plans.readings import filter_polyphones
from rimeforge.schemas import FEATURES, SPELLERS
from rimeforge.sources.scratch import materialize

# The speller that indicates each feature. Neither reliably indicates the chongniu class.
_SPELLER_BY_FEATURE = {
    "initial": "upper_speller",
    "rounding": "lower_speller",
    "division_no": "lower_speller",
    "rhyme": "lower_speller",
    "tone": "lower_speller",
}

_MIN_FREQUENCY_RATIO = 4

_CHANGE_KEY = ["syllable_id", "feature", "value", "suggested_value"]
_USAGE_KEY = ["speller", "feature", "value"]


def suggest_corrections(
    syllables: DataFrame,
    headwords: DataFrame,
    onsets: DataFrame,
    finals: DataFrame,
    min_score: int = 2,
    min_witnesses: int = 2,
) -> DataFrame:
    """Return each syllable's best single-feature change, if any scores at least ``min_score``.

    The score is the sum of

    - ``n_entries_for``: its headwords that are listed at least as often under the suggested sound;
    - minus ``n_entries_against``: its other headwords that recur under the current sound;
    - ``speller_vote``: 1 if the speller is mostly used for the suggested value, -1 if for another;
    - ``n_faults_mended``: the rule tables and symbol lists that only the suggested sound satisfies,
      minus those that only the current sound satisfies;
    - ``parallel_vote``: 1 if more other syllables have the suggested sound, -1 if fewer.

    A single evidence source is unreliable: a headword may have two readings, and a spelling may be
    irregular. Supporting sources must therefore outnumber opposing ones by ``min_witnesses``. The
    sources are the entries, the speller, the rule tables, and sound frequency. Frequency supports a
    sound that is at least four times as common, or just more common given a net two headwords.

    Values are strings, with the empty string for no rounding or chongniu.
    """
    entries = (
        join_entries_with_features(headwords, syllables).drop("headword_id").distinct()
    )
    entries = materialize(entries, "listings")
    readings = entries.groupBy("headword", *FEATURES).agg(count("*").alias("n"))
    readings = materialize(readings, "readings")
    speller_values = materialize(
        _infer_speller_values(syllables, readings), "speller-opinions"
    )

    mismatches = speller_values.filter(col("backed") != col("value"))
    speller_candidates = join_dimension(
        _explode_speller_usages(syllables, "syllable_id"), mismatches, _USAGE_KEY
    )
    candidates = (
        _find_entry_supported_changes(entries, readings)
        .join(
            speller_candidates.withColumnRenamed("backed", "suggested_value"),
            _CHANGE_KEY,
            "full",
        )
        .join(_count_recurring_entries(entries, readings), "syllable_id", "left")
        .drop("speller")
        .fillna(0)
        .join(
            syllables.select("syllable_id", sound().alias("present"), *SPELLERS),
            "syllable_id",
        )
        .withColumns(
            {"suggested": _apply_suggested_value(), "speller": _speller_for_feature()}
        )
    )
    attested = syllables.groupBy(*FEATURES).count().select(sound(), "count")
    evaluated = (
        join_dimension(
            materialize(candidates, "candidates"), speller_values, _USAGE_KEY, "left"
        )
        .transform(_evaluate_candidates, "present", attested, onsets, finals)
        .transform(_evaluate_candidates, "suggested", attested, onsets, finals)
    )
    return _select_best_changes(evaluated, min_score, min_witnesses)


def _with_supported_value(
    counts: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add ``backed``, the leave-one-out mode of ``value`` per group and feature.

    One of the row's own ``n`` occurrences is excluded, so the result is null if the group has no
    other occurrence. Each window partition has only one row per distinct value.
    """
    window = (
        Window.partitionBy(*partition_cols, "feature")
        .orderBy(desc("n"), "value")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top, second = (
        nth_value(struct("value", "n"), rank).over(window) for rank in (1, 2)
    )
    alternative = when(col("top.value") != col("value"), col("top")).otherwise(
        col("second")
    )
    supported_value = when(alternative["n"] >= col("n"), alternative["value"]).when(
        col("n") > 1, col("value")
    )
    return counts.withColumns({"top": top, "second": second}).select(
        *counts.columns, supported_value.alias("backed")
    )


def _explode_speller_usages(syllables: DataFrame, keep: str | Column) -> DataFrame:
    usage_structs = (
        struct(
            col(speller).alias("speller"),
            lit(feature).alias("feature"),
            null_to_empty(col(feature)).alias("value"),
        )
        for feature, speller in _SPELLER_BY_FEATURE.items()
    )
    return syllables.select(keep, inline(array(*usage_structs))).dropna(
        subset=["speller"]
    )


def _infer_speller_values(syllables: DataFrame, readings: DataFrame) -> DataFrame:
    """Infer each speller's feature values from the syllables it spells and its own readings."""
    speller_readings = readings.filter(length("headword") == 1).withColumns(
        {name: col("headword") for name in SPELLERS}
    )
    counts = (
        _explode_speller_usages(syllables, lit(1).alias("n"))
        .unionByName(_explode_speller_usages(speller_readings, "n"))
        .groupBy(*_USAGE_KEY)
        .agg(F.sum("n").alias("n"))
    )
    return _with_supported_value(counts, ["speller"]).drop("n").dropna()


def _find_entry_supported_changes(entries: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the changes supported by each syllable's headwords, with headword counts."""
    polyphones = filter_polyphones(readings).select("*", sound())
    mismatches = (
        _with_supported_value(
            explode_feature_frames(polyphones, ["headword", "sound", "n"]),
            ["headword", "frame"],
        )
        .filter(col("backed") != col("value"))
        .withColumnRenamed("backed", "suggested_value")
    )
    return (
        join_dimension(
            _select_readings(entries), mismatches.drop("frame"), ["headword", "sound"]
        )
        .groupBy(*_CHANGE_KEY)
        .agg(count("*").alias("n_for"), count_if(col("n") > 1).alias("n_recurring_for"))
    )


def _count_recurring_entries(entries: DataFrame, readings: DataFrame) -> DataFrame:
    """Count each syllable's headwords that another syllable lists under the same sound."""
    recurring = readings.filter(col("n") > 1).select("headword", sound())
    return (
        join_dimension(
            _select_readings(entries), recurring, ["headword", "sound"], "left_semi"
        )
        .groupBy("syllable_id")
        .agg(count("*").alias("n_recurring"))
    )


def _select_readings(entries: DataFrame) -> DataFrame:
    return entries.select("syllable_id", "headword", sound())


def _apply_suggested_value() -> Column:
    raw_value = col("suggested_value")
    nullable_value = when(raw_value != "", raw_value)
    typed_values = {
        "rounding": nullable_value,
        "division_no": raw_value.try_cast("int"),
        "chongniu": nullable_value,
    }
    return struct(
        *(
            when(col("feature") == name, typed_values.get(name, raw_value))
            .otherwise(col(f"present.{name}"))
            .alias(name)
            for name in FEATURES
        )
    )


def _speller_for_feature() -> Column:
    return coalesce(
        *(
            when(col("feature") == name, col(speller))
            for name, speller in _SPELLER_BY_FEATURE.items()
        )
    )


def _evaluate_candidates(
    candidates: DataFrame,
    which: str,
    attested: DataFrame,
    onsets: DataFrame,
    finals: DataFrame,
) -> DataFrame:
    """Add the rule violation count and syllable count for the sound in column ``which``."""
    violations = (~col("onset"), ~col("final"), ~col("initial").isin(*INITIALS))
    return (
        flag_regular(candidates.select("*", f"{which}.*"), onsets, finals)
        .transform(join_dimension, attested.toDF(which, "count"), which, "left")
        .select(
            *candidates.columns,
            sum(violation.cast("int") for violation in violations).alias(
                f"{which}_faults"
            ),
            coalesce("count", lit(0)).alias(f"{which}_count"),
        )
    )


def _select_best_changes(
    candidates: DataFrame, min_score: int, min_witnesses: int
) -> DataFrame:
    speller_agrees = col("backed") == col("suggested_value")
    frequency_diff = col("suggested_count") - (col("present_count") - 1)
    evidence = {
        "n_entries_for": col("n_for"),
        "n_entries_against": col("n_recurring") - col("n_recurring_for"),
        "speller_vote": when(speller_agrees, 1).when(~speller_agrees, -1).otherwise(0),
        "n_faults_mended": col("present_faults") - col("suggested_faults"),
        "parallel_vote": signum(frequency_diff).cast("int"),
    }
    score = expr(
        "n_entries_for - n_entries_against + speller_vote + n_faults_mended + parallel_vote"
    )
    net_entries = col("n_entries_for") - col("n_entries_against")
    ratio = col("suggested_count") / col("present_count")
    has_frequency_support = (ratio >= _MIN_FREQUENCY_RATIO) | (ratio > 1) & (
        net_entries >= 2
    )
    votes = (
        net_entries,
        "speller_vote",
        "n_faults_mended",
        has_frequency_support.cast("int"),
    )
    net_votes = sum(map(signum, votes))
    window = Window.partitionBy("syllable_id").orderBy(desc("score"), *_CHANGE_KEY[1:])
    return (
        candidates.withColumns(evidence)
        .withColumn("score", score)
        .filter((col("score") >= min_score) & (net_votes >= min_witnesses))
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") == 1)
        .select(
            *_CHANGE_KEY,
            description(col("present")).alias("description"),
            description(col("suggested")).alias("suggested_description"),
            "score",
            *evidence,
        )
    )
