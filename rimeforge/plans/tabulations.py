"""Cross-tabulations of phonological features. Each aggregates map-side before any shuffle."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    inline,
    log2,
    struct,
    when,
)

from rimeforge.functions.constants import collection_literal
from rimeforge.operators.taxonomies import add_initial_no, add_rhyme_group, add_rhyme_no
from rimeforge.phonology import DIVISIONS, ROUNDINGS, TONES
from rimeforge.plans.readings import join_syllable_columns, drop_glosses
from rimeforge.schemas import FEATURES

# Maps the pivot columns d1 to d4 to their division numbers.
DIVISION_COLUMNS = {f"d{number}": number for number in range(1, len(DIVISIONS) + 1)}

_TONE_COLUMNS = dict(zip(("n_level", "n_rising", "n_departing", "n_entering"), TONES))


def pivot_counts(column: str, values: dict[str, str | int | None]) -> list[Column]:
    """Build one aliased count per column value, like a pivot but with 0 instead of null."""
    return [
        count_if(col(column).eqNullSafe(value)).alias(name)
        for name, value in values.items()
    ]


def initial_by_division(syllables: DataFrame) -> DataFrame:
    """Count syllables by initial and division."""
    counts = syllables.groupBy("initial").agg(
        *pivot_counts("division_no", DIVISION_COLUMNS)
    )
    return add_initial_no(counts).select("initial_no", *counts.columns)


def tabulate_rhyme_by_rounding(syllables: DataFrame) -> DataFrame:
    """Count open, closed and neutral syllables by rhyme and division."""
    roundings = dict(zip(("n_open", "n_closed", "n_neutral"), (*ROUNDINGS, None)))
    counts = syllables.groupBy("rhyme", "division_no").agg(
        *pivot_counts("rounding", roundings)
    )
    return add_rhyme_no(counts).select("rhyme_no", *counts.columns)


def build_tone_series(syllables: DataFrame) -> DataFrame:
    """Group syllables that differ only in tone, count them by tone and list the missing tones."""
    missing_tones = (when(col(name) == 0, tone) for name, tone in _TONE_COLUMNS.items())
    return (
        syllables.groupBy(*(name for name in FEATURES if name != "tone"))
        .agg(
            *pivot_counts("tone", _TONE_COLUMNS),
            count_if(~col("tone").isin(*TONES)).alias("n_other"),
        )
        .withColumn("missing_tones", concat_ws("", *missing_tones))
    )


def build_rhyme_chart(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Build a chart of the first headword for each rhyme, rounding, tone, initial and division."""
    first_entries = (
        headwords.filter(col("headword") != "")
        .groupBy("syllable_id")
        .agg(F.min(struct("headword_id", "headword")).alias("first"))
    )
    division_aggs = (
        F.min(when(col("division_no") == number, col("first")))["headword"].alias(name)
        for name, number in DIVISION_COLUMNS.items()
    )
    return (
        syllables.join(first_entries, "syllable_id", "left")
        .groupBy("rhyme", "rounding", "tone", "initial")
        .agg(*division_aggs, count("*").alias("n_syllables"))
    )


def compute_category_totals(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Roll up syllable, entry and distinct headword counts by rhyme group, rhyme and tone.

    ``depth`` is the number of those three columns that a row is grouped by.
    """
    rollup_cols = ("rhyme_group", "rhyme", "tone")
    entries = join_syllable_columns(drop_glosses(headwords), syllables, "rhyme", "tone")
    # Syllables are unioned in as rows with a null headword. Pre-aggregate because the rollup
    # replicates its input once per grouping level.
    counts = (
        entries.select("rhyme", "tone", "headword")
        .unionByName(syllables.select("rhyme", "tone"), allowMissingColumns=True)
        .groupBy("rhyme", "tone", "headword")
        .count()
    )
    is_entry = col("headword").isNotNull()
    return (
        add_rhyme_group(counts)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum(when(is_entry, 0).otherwise(col("count"))).alias("n_syllables"),
            F.sum(when(is_entry, col("count")).otherwise(0)).alias("n_entries"),
            count_distinct("headword").alias("n_headwords"),
        )
        .select("depth", *rollup_cols, "n_syllables", "n_entries", "n_headwords")
    )


def compute_feature_dependence(syllables: DataFrame) -> DataFrame:
    """Compute the entropies and mutual information of each feature pair, in bits."""
    sound_counts = (
        syllables.groupBy(*FEATURES)
        .count()
        .select(
            array(*(col(name).cast("string") for name in FEATURES)).alias("of"), "count"
        )
    )
    # Each pair has two marginal distributions and one joint distribution.
    distributions = [
        {"feature_a": a, "feature_b": b, "margin": margin, "x": x, "y": y}
        for (idx_a, a), (idx_b, b) in combinations(enumerate(FEATURES), 2)
        for margin, x, y in (
            ("a", idx_a, idx_a),
            ("b", idx_b, idx_b),
            ("both", idx_a, idx_b),
        )
    ]
    schema = (
        "array<struct<feature_a:string, feature_b:string, margin:string, x:int, y:int>>"
    )
    frequencies = (
        sound_counts.select("*", inline(collection_literal(distributions, schema)))
        .groupBy("feature_a", "feature_b", "margin", get("of", "x"), get("of", "y"))
        .agg(F.sum("count").alias("n"))
    )

    def entropy(margin: str) -> Column:
        n = when(col("margin") == margin, col("n"))
        total = F.sum(n)
        return (total * log2(total) - F.sum(n * log2(n))) / total

    entropy_a, entropy_b = entropy("a"), entropy("b")
    return frequencies.groupBy("feature_a", "feature_b").agg(
        count_if(col("margin") == "both").alias("n_combinations"),
        entropy_a.alias("entropy_a"),
        entropy_b.alias("entropy_b"),
        (entropy_a + entropy_b - entropy("both")).alias("mutual_information"),
    )
