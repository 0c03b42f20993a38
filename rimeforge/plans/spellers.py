"""Fanqie spelling analysis.

The upper speller gives a syllable's initial, and the lower speller gives its rhyme and tone. Each
speller is a single code point, so the size of any table keyed by speller is bounded by Unicode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    length,
    lit,
    row_number,
    struct,
    substr,
    when,
)

from rimeforge.operators.graphs import connected_components, resolve_chains
from rimeforge.operators.joins import join_characters, join_dimension
from rimeforge.plans.readings import (
    join_syllable_columns,
    get_home_syllables,
    filter_single_characters,
    with_home,
)
from rimeforge.plans.tabulations import DIVISION_COLUMNS, pivot_counts
from rimeforge.schemas import SPELLERS
from rimeforge.sources.scratch import materialize

# The features that each side's speller is expected to share with the syllable it spells.
SPELLED_FEATURES = {"upper": ("initial",), "lower": ("rhyme", "tone")}


def _explode_by_side(syllables: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Explode each syllable into one ``(side, category, speller)`` row per non-null speller."""
    side_structs = (
        struct(
            lit(side).alias("side"),
            col(SPELLED_FEATURES[side][0]).alias("category"),
            col(f"{side}_speller").alias("speller"),
        )
        for side in sides
    )
    return syllables.select(inline(array(*side_structs))).filter(
        col("speller").isNotNull()
    )


def get_top_spellers(syllables: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most frequent upper spellers per initial and lower spellers per rhyme."""
    rank_window = Window.partitionBy("side", "category").orderBy(
        desc("n_uses"), "speller"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _explode_by_side(syllables, list(SPELLED_FEATURES))
        .groupBy("side", "category", "speller")
        .agg(count("*").alias("n_uses"))
        .select(
            "side",
            "category",
            "speller",
            row_number().over(rank_window).alias("speller_rank"),
            "n_uses",
            (col("n_uses") / F.sum("n_uses").over(total_window)).alias("share"),
        )
        .filter(col("speller_rank") <= n)
    )


def check_spelling_agreement(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Check whether each speller has a reading that agrees with the syllable it spells."""
    statuses = _with_agreement_statuses(syllables, headwords)
    return statuses.select("syllable_id", "upper_status", "lower_status")


def suggest_spellers(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Suggest a replacement for each speller that is missing, has no reading or disagrees.

    The suggestion is the most frequent agreeing speller for the same features, or null if there
    is none.
    """
    side_structs = (
        struct(
            lit(side).alias("side"),
            array(*features).alias("spelled"),
            col(f"{side}_status").alias("status"),
            col(f"{side}_speller").alias("speller"),
        )
        for side, features in SPELLED_FEATURES.items()
    )
    usages = _with_agreement_statuses(syllables, headwords).select(
        "syllable_id", inline(array(*side_structs))
    )
    usages = materialize(usages, "speller-uses")
    agrees = col("status") == "agrees"
    suggestions = (
        usages.filter(agrees)
        .groupBy("side", "spelled", "speller")
        .count()
        .groupBy("side", "spelled")
        .agg(
            F.min(struct(-col("count"), "speller"))["speller"].alias(
                "suggested_speller"
            ),
            F.max("count").alias("n_uses"),
        )
    )
    return join_dimension(
        usages.filter(~agrees), suggestions, ["side", "spelled"], "left"
    ).select("syllable_id", "side", "status", "speller", "suggested_speller", "n_uses")


def _with_agreement_statuses(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Add a status column per side: ``none``, ``unknown``, ``agrees`` or ``differs``."""
    feature_cols = [name for names in SPELLED_FEATURES.values() for name in names]
    entries = join_syllable_columns(
        filter_single_characters(headwords), syllables, *feature_cols
    )
    readings = materialize(
        entries.select("headword", *feature_cols).distinct(), "readings"
    )
    match_flag = lit(True)

    result = syllables.select("syllable_id", *SPELLERS, *feature_cols)
    for side, features in SPELLED_FEATURES.items():
        speller_col = f"{side}_speller"
        lookup = readings.withColumnRenamed("headword", speller_col)
        agreeing = lookup.select(
            speller_col, *features, match_flag.alias("agrees")
        ).distinct()
        known_spellers = lookup.select(
            speller_col, match_flag.alias("known")
        ).distinct()
        status = (
            when(col(speller_col).isNull(), "none")
            .when(col("agrees"), "agrees")
            .when(col("known"), "differs")
            .otherwise("unknown")
        )
        result = (
            join_dimension(result, agreeing, [speller_col, *features], "left")
            .transform(join_characters, known_spellers, speller_col)
            .withColumn(f"{side}_status", status)
            .drop("agrees", "known")
        )
    return result


def compute_speller_classes(
    syllables: DataFrame,
    headwords: DataFrame,
    sides: Sequence[str] = ("upper", "lower"),
) -> DataFrame:
    """Group spellers into classes using the connected components of the spelling graph.

    This is the traditional linking method: each speller is treated as equivalent to the same-side
    speller of its home syllable.
    """
    usage_counts = (
        _explode_by_side(syllables, sides)
        .groupBy("side", "speller")
        .agg(count("*").alias("n_uses"))
    )
    next_speller = when(col("side") == "upper", col("home.upper_speller")).otherwise(
        col("home.lower_speller")
    )
    # Prefix node ids with the side so that both sides can share one graph without colliding.
    node = concat("side", "speller")
    edges = with_home(
        usage_counts, get_home_syllables(headwords, syllables), "speller", "home"
    ).select(node, concat("side", coalesce(next_speller, "speller")))
    return (
        usage_counts.withColumn("node", node)
        .join(connected_components(edges), "node")
        .select(
            "side",
            "speller",
            substr("least", length("side") + 1).alias("class_speller"),
            col("size").alias("class_size"),
            "n_uses",
        )
    )


def tabulate_speller_class_by_division(
    syllables: DataFrame, headwords: DataFrame
) -> DataFrame:
    """Return each upper speller class's syllable counts by division and most frequent initial."""
    classes = compute_speller_classes(syllables, headwords, sides=["upper"]).select(
        col("speller").alias("upper_speller"),
        "class_speller",
        col("class_size").alias("n_spellers"),
    )
    counts_by_initial = (
        join_characters(syllables, classes, "upper_speller", "inner")
        .groupBy("class_speller", "n_spellers", "initial")
        .agg(count("*").alias("n"), *pivot_counts("division_no", DIVISION_COLUMNS))
    )
    return counts_by_initial.groupBy("class_speller", "n_spellers").agg(
        F.min(struct(-col("n"), "initial"))["initial"].alias("main_initial"),
        *(F.sum(name).alias(name) for name in DIVISION_COLUMNS),
    )


def resolve_speller_chains(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """Follow each syllable's chain of upper-speller home syllables to a cycle or a dead end."""
    successors = with_home(
        syllables, get_home_syllables(headwords, syllables), "upper_speller", "home"
    ).select(
        col("syllable_id").alias("node"), col("home.syllable_id").alias("successor")
    )
    return resolve_chains(materialize(successors, "successors")).select(
        col("node").alias("syllable_id"),
        when(col("cycle_length").isNull(), "dead_end")
        .otherwise("cycle")
        .alias("ending"),
        col("end_node").alias("end_syllable_id"),
        "n_steps",
        "cycle_length",
    )
