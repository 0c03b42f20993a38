"""Measure how edits have changed the results of past user lookups.

Lookups are never joined to their matching syllables. Instead, each syllable version increments the
match counts for its description and spelling when it becomes valid, and decrements them when it
expires. These deltas and the lookups form one timeline per term, whose running sums give the
results. Timelines are split into evenly sized partitions so frequent terms do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from rimeforge.functions.sounds import spelling
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.ordering import running_sum, with_windows
from rimeforge.plans.edits import build_syllable_history
from rimeforge.sources.scratch import materialize

_LOOKUP_KINDS = ("description", "spelling")
_TERM_KEY = ["lookup_kind", "term"]
# Counts of syllables that matched at lookup time, those that still match, and all current matches.
_COUNT_NAMES = ("then", "still", "now")


def find_outdated_answers(
    lookups: DataFrame, syllables: DataFrame, edits: DataFrame
) -> DataFrame:
    """Count the original, current, lost and gained matches of each description or spelling lookup.

    Edits with the same timestamp as a lookup are visible to it. Spelling lookups use the first two
    code points of the term. Lookups with a null timestamp or term are dropped, as are duplicates.
    """
    kind = col("lookup_kind")
    term = when(kind == "spelling", substring("term", 1, 2)).otherwise(col("term"))
    valid_lookups = (
        lookups.filter(kind.isin(*_LOOKUP_KINDS))
        .select("lookup_id", kind, term.alias("term"), col("asked_at").alias("moment"))
        .dropna()
        .distinct()
    )
    timeline = _compute_count_deltas(syllables, edits).unionByName(
        valid_lookups, allowMissingColumns=True
    )
    running_sums = {f"n_{name}": running_sum(zeroifnull(name)) for name in _COUNT_NAMES}
    match_counts = with_windows(
        materialize(timeline, "timeline"),
        _TERM_KEY,
        ["moment", "lookup_id"],
        **running_sums,
    )
    return match_counts.dropna(subset="lookup_id").selectExpr(
        "lookup_id",
        "n_then",
        "n_now",
        "n_then - n_still AS n_lost",
        "n_now - n_still AS n_gained",
    )


def _compute_count_deltas(syllables: DataFrame, edits: DataFrame) -> DataFrame:
    """Return match count deltas per term and ``moment``. A null moment precedes all timestamps."""
    history = build_syllable_history(syllables, edits).withColumn(
        "spelling", spelling()
    )
    history = history.select("syllable_id", "valid_from", "valid_to", *_LOOKUP_KINDS)
    history = materialize(history, "history")
    is_current = isnull("valid_to")
    current_versions = history.filter(is_current).select(
        "syllable_id", struct(*_LOOKUP_KINDS).alias("today")
    )
    matches = (
        struct(
            lit(kind).alias("lookup_kind"),
            col(kind).alias("term"),
            col(kind).eqNullSafe(col("today")[kind]).cast("int").alias("stays"),
        )
        for kind in _LOOKUP_KINDS
    )

    def build_delta(
        timestamp_column: str, then_delta: Column | int, now_delta: Column | int
    ) -> Column:
        deltas = (lit(then_delta), then_delta * col("stays"), lit(now_delta))
        delta_columns = (delta.alias(name) for delta, name in zip(deltas, _COUNT_NAMES))
        return struct(col(timestamp_column).alias("moment"), *delta_columns)

    # A current version never expires. Its null valid_to event instead counts it as a current match
    # from the start of the timeline.
    current_flag = is_current.cast("int")
    delta_events = array(
        build_delta("valid_from", 1, 0),
        build_delta("valid_to", current_flag - 1, current_flag),
    )
    return (
        join_dimension(history, current_versions, "syllable_id")
        .select("valid_from", "valid_to", inline(array(*matches)))
        .dropna(subset="term")
        .select(*_TERM_KEY, inline(delta_events))
        .groupBy(*_TERM_KEY, "moment")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_NAMES))
    )
