"""Entry statistics: homophone positions, polyphone readings and distinct counts per rhyme."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from rimeforge.functions.sounds import description
from rimeforge.operators.ordering import (
    first_value,
    group_size,
    row_number,
    with_windows,
)
from rimeforge.plans.readings import join_syllable_columns, drop_glosses
from rimeforge.sources.scratch import materialize

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_homophone_positions(headwords: DataFrame) -> DataFrame:
    """Return each entry's position within its syllable, with the group size and first headword."""
    return with_windows(
        drop_glosses(headwords),
        partition_by=["syllable_id"],
        order_by=["headword_id"],
        entry_no=row_number(),
        n_entries=group_size(),
        lead_headword=first_value(col("headword")),
    ).drop("headword")


def find_polyphonic_headwords(headwords: DataFrame, syllables: DataFrame) -> DataFrame:
    """Find characters with multiple readings and rank those readings by entry count."""
    entries = drop_glosses(headwords).filter(col("headword") != "")
    readings = (
        join_syllable_columns(entries, syllables, description().alias("description"))
        .groupBy("headword", "description")
        .agg((-count("*")).alias("rarity"), F.min("headword_id").alias("first_id"))
    )
    # The placeholder for an illegible character can have any sound, so headword may be heavily skewed.
    ranked = with_windows(
        materialize(readings, "readings"),
        partition_by=["headword"],
        order_by=["rarity", "first_id"],
        n_readings=group_size(),
        reading_rank=row_number(),
    )
    return ranked.filter("n_readings > 1").selectExpr(
        "headword", "description", "n_readings", "-rarity AS n_entries", "reading_rank"
    )


def approx_distinct_by_rhyme(headwords: DataFrame, syllables: DataFrame) -> DataFrame:
    """Count entries per rhyme and estimate the number of distinct headwords and glosses.

    Strings are hashed before the join to avoid shuffling glosses, and each task emits only one
    small HLL sketch per rhyme. Hashing also includes empty strings, which a sketch would skip.
    """
    hashed = headwords.withColumns(
        {name: xxhash64(name) for name in ("headword", "gloss")}
    )
    n_headwords, n_glosses = (
        hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS))
        for name in ("headword", "gloss")
    )
    return (
        join_syllable_columns(hashed, syllables, "rhyme")
        .groupBy("rhyme")
        .agg(
            count("*").alias("n_entries"),
            n_headwords.alias("approx_headwords"),
            n_glosses.alias("approx_glosses"),
        )
    )
