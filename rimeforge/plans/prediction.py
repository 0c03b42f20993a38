"""Predict a syllable's initial, rhyme and tone from its spelling alone, with cross-validation.

The model predicts the most frequent value for each speller. All folds are trained in one pass:
a fold's training counts are the total counts minus that fold's own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from rimeforge.operators.joins import join_dimension
from rimeforge.schemas import SPELLERS
from rimeforge.sources.releases import Release, begin_release
from rimeforge.sources.scratch import materialize

# Maps each predicted feature to the speller column used to predict it.
_PREDICTOR_BY_FEATURE = {
    "initial": "upper_speller",
    "rhyme": "lower_speller",
    "tone": "lower_speller",
}


def cross_validate(syllables: DataFrame, target: str, n_folds: int = 5) -> Release:
    """Publish the held-out ``predictions``, with per-feature ``accuracy`` in the release metadata."""
    draft = begin_release(syllables.sparkSession, target)
    draft.write(predictions=predict_held_out(syllables, n_folds))
    accuracy = compute_held_out_accuracy(draft.table("predictions")).select(
        "feature", "accuracy"
    )
    draft.notes["accuracy"] = dict(accuracy.collect())
    return draft.publish()


def predict_held_out(syllables: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return out-of-fold predictions for each syllable that has both spellers.

    A speller unseen in the training folds falls back to the most frequent value in those folds.
    """
    samples = syllables.dropna(subset=list(SPELLERS)).select(
        "syllable_id",
        pmod("syllable_id", lit(n_folds)).cast("int").alias("fold"),
        *_PREDICTOR_BY_FEATURE,
        *SPELLERS,
    )
    counts = materialize(_count_out_of_fold(samples, n_folds), "speller-counts")
    speller_modes = _compute_out_of_fold_mode(counts, ["feature", "speller"], n_folds)
    totals = counts.groupBy("feature", "value").agg(
        *(F.sum(f"n_{fold}").alias(f"n_{fold}") for fold in range(n_folds))
    )
    global_modes = dict(
        _compute_out_of_fold_mode(totals, ["feature"], n_folds).collect()
    )

    for feature, speller in _PREDICTOR_BY_FEATURE.items():
        model = speller_modes.filter(col("feature") == feature).select(
            col("speller").alias(speller), "by_fold"
        )
        fallback = lit(global_modes.get(feature, [])).cast("array<string>")
        prediction = coalesce(get("by_fold", "fold"), get(fallback, "fold"))
        samples = join_dimension(samples, model, speller, "left")
        samples = samples.withColumn(f"predicted_{feature}", prediction).drop("by_fold")
    return samples.drop(*SPELLERS)


def _count_out_of_fold(samples: DataFrame, n_folds: int) -> DataFrame:
    """Count speller-value pairs outside each fold. For example, ``n_3`` excludes fold 3."""
    observations = (
        struct(
            lit(feature).alias("feature"),
            col(speller).alias("speller"),
            col(feature).alias("value"),
        )
        for feature, speller in _PREDICTOR_BY_FEATURE.items()
    )
    return (
        samples.select("fold", inline(array(*observations)))
        .groupBy("feature", "speller", "value")
        .agg(
            *(
                count_if(col("fold") != fold).alias(f"n_{fold}")
                for fold in range(n_folds)
            )
        )
    )


def _compute_out_of_fold_mode(
    counts: DataFrame, key_columns: list[str], n_folds: int
) -> DataFrame:
    """Return each key's out-of-fold modes as ``by_fold``, breaking ties by the lowest value."""
    modes = (
        F.min(when(count > 0, struct(-count, "value")))["value"]
        for count in (col(f"n_{fold}") for fold in range(n_folds))
    )
    return counts.groupBy(*key_columns).agg(array(*modes).alias("by_fold"))


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the fraction of correct predictions for each feature."""
    is_correct_columns = [
        col(feature).eqNullSafe(col(f"predicted_{feature}")).alias(feature)
        for feature in _PREDICTOR_BY_FEATURE
    ]
    return (
        predictions.select(*is_correct_columns)
        .unpivot([], list(_PREDICTOR_BY_FEATURE), "feature", "right")
        .groupBy("feature")
        .agg(F.count("*").alias("n_syllables"), count_if("right").alias("n_right"))
        .withColumn("accuracy", col("n_right") / col("n_syllables"))
    )
