"""Detect phonologically irregular syllables, and sounds that are allowed but unattested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    log2,
    min_by,
    posexplode,
    struct,
    when,
)

from rimeforge.functions.constants import collection_literal
from rimeforge.functions.fields import null_to_empty
from rimeforge.functions.sounds import description
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.taxonomies import add_initial_group
from rimeforge.phonology import INITIALS
from rimeforge.sources.scratch import materialize

ONSET_COLUMNS = ("initial_group", "division_no")
FINAL_COLUMNS = ("rhyme", "division_no", "rounding", "tone")

# (context, feature) pairs where the feature usually has low cardinality within the context.
_DEPENDENCIES = (
    ("initial", "division_no"),
    ("rhyme", "division_no"),
    ("rhyme", "rounding"),
    ("rhyme", "chongniu"),
    ("rhyme", "tone"),
)

# Factors of the syllable probability model, as (context or None, predicted feature) pairs.
_FACTORS = (
    (None, "rhyme"),
    ("rhyme", "division_no"),
    ("rhyme", "rounding"),
    ("rhyme", "chongniu"),
    ("rhyme", "tone"),
    ("rhyme", "lower_speller"),
    ("division_no", "initial"),
    ("initial", "upper_speller"),
)

_CELL_KEY = ["pair_no", "given", "value"]


def flag_allowed(
    df: DataFrame, allowed: DataFrame, cols: Sequence[str], out: str
) -> DataFrame:
    """Add a boolean column ``out`` for whether ``cols`` have a null-safe match in ``allowed``."""
    join_key = struct(*cols).alias("_combination")
    lookup = allowed.select(join_key, lit(True).alias(out)).distinct()
    flagged = join_dimension(df.select("*", join_key), lookup, "_combination", "left")
    return flagged.select(*df.columns, col(out).isNotNull().alias(out))


def flag_regular(sounds: DataFrame, onsets: DataFrame, finals: DataFrame) -> DataFrame:
    """Flag whether each sound has an allowed ``onset`` and an allowed ``final``."""
    return (
        add_initial_group(sounds)
        .transform(flag_allowed, onsets, ONSET_COLUMNS, "onset")
        .transform(flag_allowed, finals, FINAL_COLUMNS, "final")
        .drop("initial_group")
    )


def find_exceptions(
    syllables: DataFrame, headwords: DataFrame, onsets: DataFrame, finals: DataFrame
) -> DataFrame:
    """Return one row per syllable and violated rule, with its entry count and first headword."""
    violated_rules = array(*(when(~col(rule), rule) for rule in ("onset", "final")))
    exceptions = (
        flag_regular(syllables, onsets, finals)
        .select(
            "syllable_id",
            explode(violated_rules).alias("rule"),
            description().alias("description"),
        )
        .filter(col("rule").isNotNull())
    )
    exceptions = materialize(exceptions, "exceptions")
    affected_entries = join_dimension(
        headwords,
        exceptions.select("syllable_id"),
        "syllable_id",
        "left_semi",
        ["headword_id"],
    )
    entry_stats = affected_entries.groupBy("syllable_id").agg(
        count("*").alias("n_entries"),
        min_by("headword", "headword_id").alias("lead_headword"),
    )
    return exceptions.join(entry_stats, "syllable_id", "left").fillna(0, ["n_entries"])


def find_unattested_sounds(
    syllables: DataFrame, onsets: DataFrame, finals: DataFrame
) -> DataFrame:
    """Return the allowed combinations of initial and final that occur in no syllable."""
    division = struct("division_no").alias("division")
    initials = (
        onsets.select(
            col("initial_group").alias("allowed_group"),
            division,
            explode(collection_literal(list(INITIALS), "array<string>")).alias(
                "initial"
            ),
        )
        .transform(add_initial_group)
        .filter(col("initial_group").eqNullSafe(col("allowed_group")))
        .select("initial", "division")
        .distinct()
    )
    columns = ["initial", *FINAL_COLUMNS]
    candidates = initials.join(
        finals.select(*FINAL_COLUMNS, division).distinct(), "division"
    )
    flagged = flag_allowed(candidates.select(*columns), syllables, columns, "attested")
    return flagged.filter(~col("attested")).drop("attested")


def _explode_contingency_cells(
    syllables: DataFrame, column_pairs: Sequence[tuple[str | None, str]]
) -> DataFrame:
    """Explode each syllable into one row per column pair, with both values as strings.

    Nullable columns are never empty, so null can safely be encoded as the empty string.
    """
    cells = (
        struct(
            (null_to_empty(col(context)) if context else lit("")).alias("given"),
            null_to_empty(col(feature)).alias("value"),
        )
        for context, feature in column_pairs
    )
    return syllables.select(
        "syllable_id", posexplode(array(*cells)).alias("pair_no", "cell")
    ).select("syllable_id", "pair_no", "cell.*")


def _count_contingency_cells(cells: DataFrame) -> DataFrame:
    """Count rows per cell and per context. Each window partition has one row per distinct value."""
    return (
        cells.groupBy(*_CELL_KEY)
        .agg(count("*").alias("n_same"))
        .withColumn(
            "n_context", F.sum("n_same").over(Window.partitionBy("pair_no", "given"))
        )
    )


def find_rare_combinations(
    syllables: DataFrame, rarity_threshold: int = 50
) -> DataFrame:
    """Find feature values with a frequency below ``1 / rarity_threshold`` in an initial or rhyme."""
    cells = _explode_contingency_cells(syllables, _DEPENDENCIES)
    rare_cells = _count_contingency_cells(cells).filter(
        col("n_same") * rarity_threshold < col("n_context")
    )
    col_names = get(
        collection_literal(_DEPENDENCIES, "array<array<string>>"), "pair_no"
    )
    return join_dimension(
        cells, materialize(rare_cells, "rare-cells"), _CELL_KEY
    ).select(
        "syllable_id",
        col_names[0].alias("context"),
        col_names[1].alias("feature"),
        "n_same",
        "n_context",
    )


def compute_syllable_surprisal(syllables: DataFrame) -> DataFrame:
    """Compute each syllable's surprisal in bits, under a model estimated from all syllables.

    The model is a product of conditional probabilities with add-one smoothing.
    """
    cells = _explode_contingency_cells(syllables, _FACTORS)
    counts = _count_contingency_cells(cells)
    cardinalities = counts.groupBy("pair_no").agg(
        count_distinct("value").alias("n_values")
    )
    inverse_prob = (col("n_context") + col("n_values")) / (col("n_same") + 1)
    model = counts.join(broadcast(cardinalities), "pair_no").select(
        *_CELL_KEY, log2(inverse_prob).alias("bits")
    )
    return (
        join_dimension(cells, materialize(model, "model"), _CELL_KEY)
        .groupBy("syllable_id")
        .agg(F.sum("bits").alias("surprisal"))
    )
