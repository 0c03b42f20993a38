"""Minimal pairs: sounds that differ in a single feature.

Such sounds share a frame, the five features in which they agree, which serves as the self-join key.
Rows are deduplicated by sound first, so a frame has at most one row per value of the sixth feature,
regardless of dictionary size. Values are only paired within a frame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from rimeforge.functions.fields import null_to_empty
from rimeforge.phonology import CHONGNIU_CLASSES
from rimeforge.plans.readings import (
    join_syllable_columns,
    filter_polyphones,
    drop_glosses,
)
from rimeforge.schemas import FEATURES
from rimeforge.sources.scratch import materialize


def explode_feature_frames(sounds: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each sound into one row per ``feature``, with its string ``value`` and ``frame``."""
    stringified = sounds.select(
        *keep, *(null_to_empty(col(name)).alias(name) for name in FEATURES)
    )
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            array(*(other for other in FEATURES if other != name)).alias("frame"),
            col(name).alias("value"),
        )
        for name in FEATURES
    )
    return stringified.select(*keep, inline(array(*feature_structs)))


def join_entries_with_features(headwords: DataFrame, syllables: DataFrame) -> DataFrame:
    """Inner-join entries with a non-empty headword to the six features of their syllable."""
    entries = drop_glosses(headwords).filter(col("headword") != "")
    return join_syllable_columns(entries, syllables, *FEATURES)


def _pair_contrasting_values(
    feature_frames: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Self-join each frame on ``value_a < value_b``, suffixing non-key columns ``_a`` or ``_b``."""
    join_keys = [*within, "feature", "frame"]
    left, right = (
        feature_frames.toDF(
            *(
                name if name in join_keys else f"{name}_{suffix}"
                for name in feature_frames.columns
            )
        )
        for suffix in "ab"
    )
    return left.join(right, join_keys).filter(col("value_a") < col("value_b"))


def count_minimal_pairs(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Count the sound pairs and word pairs each contrast distinguishes (its functional load)."""
    weights = (
        join_entries_with_features(headwords, syllables)
        .select(*FEATURES, "headword")
        .unionByName(syllables.select(*FEATURES), allowMissingColumns=True)
        .groupBy(*FEATURES)
        .agg(count_distinct("headword").alias("weight"))
    )
    return (
        _pair_contrasting_values(
            explode_feature_frames(weights, keep=["weight"]), within=[]
        )
        .groupBy("feature", "value_a", "value_b")
        .agg(
            count("*").alias("n_pairs"),
            F.sum(col("weight_a") * col("weight_b")).alias("n_word_pairs"),
        )
    )


def count_reading_alternations(headwords: DataFrame, syllables: DataFrame) -> DataFrame:
    """Count the characters whose readings show each single-feature alternation."""
    entries = join_entries_with_features(headwords, syllables).select(
        "headword", *FEATURES
    )
    readings = filter_polyphones(materialize(entries.distinct(), "readings"))
    return (
        _pair_contrasting_values(
            explode_feature_frames(readings, keep=["headword"]), within=["headword"]
        )
        .groupBy("feature", "value_a", "value_b")
        .agg(
            count_distinct("headword").alias("n_headwords"),
            F.min("headword").alias("example"),
        )
    )


def find_chongniu_pairs(syllables: DataFrame) -> DataFrame:
    """Find sounds that occur in both chongniu classes and count their shared lower spellers."""
    frame_cols = [name for name in FEATURES if name != "chongniu"]
    a_ids, b_ids = (
        when(col("chongniu") == label, col("syllable_id")) for label in CHONGNIU_CLASSES
    )
    by_speller = (
        syllables.filter(col("chongniu").isNotNull())
        .groupBy(*frame_cols, "lower_speller")
        .agg(
            F.min(a_ids).alias("a_syllable_id"),
            F.min(b_ids).alias("b_syllable_id"),
            count(a_ids).alias("n_a"),
            count(b_ids).alias("n_b"),
        )
    )
    in_both_classes = (col("n_a") > 0) & (col("n_b") > 0)
    return (
        by_speller.groupBy(*frame_cols)
        .agg(
            F.min("a_syllable_id").alias("a_syllable_id"),
            F.min("b_syllable_id").alias("b_syllable_id"),
            F.sum("n_a").alias("n_a"),
            F.sum("n_b").alias("n_b"),
            count(when(in_both_classes, col("lower_speller"))).alias("n_shared_lower"),
        )
        .filter(in_both_classes)
        .select(
            "a_syllable_id",
            "b_syllable_id",
            *frame_cols,
            "n_a",
            "n_b",
            "n_shared_lower",
        )
    )
