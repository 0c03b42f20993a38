"""Filtering and classification by user-defined categories."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, least, lit, struct

from rimeforge import phonology
from rimeforge.functions.sounds import description, spelling
from rimeforge.operators.joins import join_dimension
from rimeforge.plans.readings import join_syllable_columns
from rimeforge.schemas import SYLLABLE_VALUES

# Maps each derived column to its stored source column and the symbol lists that define it.
_DERIVED_COLUMNS = {
    "voicing": ("initial", phonology.VOICINGS),
    "place": ("initial", phonology.PLACES),
    "initial_group": ("initial", phonology.INITIAL_GROUPS),
    "rhyme_group": ("rhyme", phonology.RHYME_GROUPS),
}

_TAXONOMY_FEATURES = ("initial", "rhyme", "tone")


@dataclass(frozen=True)
class Category:
    """A syllable filter with allowed (``having``) and excluded (``lacking``) values per column.
    All conditions must hold. Columns may be stored or derived. Null never matches a listed value.
    """

    having: Mapping[str, Collection[str | int]] = field(default_factory=dict)
    lacking: Mapping[str, Collection[str | int]] = field(default_factory=dict)

    def condition(self) -> Column:
        """Build the predicate from stored columns only, so it pushes down to the Parquet scan."""
        condition = lit(True)
        for name, values in self.having.items():
            column, symbols = _resolve_to_stored_values(name, values)
            condition &= column.isin(symbols)
        for name, values in self.lacking.items():
            column, symbols = _resolve_to_stored_values(name, values)
            condition &= column.isNull() | ~column.isin(symbols)
        return condition


def _resolve_to_stored_values(
    name: str, values: Collection[str | int]
) -> tuple[Column, list]:
    if name in SYLLABLE_VALUES:
        return col(name), list(values)
    if name not in _DERIVED_COLUMNS:
        raise ValueError(f"{name} is neither a stored feature nor a derived class")
    source_col, classes = _DERIVED_COLUMNS[name]
    if unknown := [label for label in values if label not in classes]:
        raise ValueError(
            f"{name} has no class {unknown[0]}; it has {' '.join(classes)}"
        )
    return col(source_col), [symbol for label in values for symbol in classes[label]]


def select_by_category(
    syllables: DataFrame, headwords: DataFrame, category: Category
) -> DataFrame:
    """Return the entries for all syllables in a category, with their description and spelling."""
    matching_df = syllables.filter(category.condition())
    return join_syllable_columns(
        headwords,
        matching_df,
        description().alias("description"),
        spelling().alias("fanqie"),
    ).select("headword_id", "headword", "description", "fanqie", "gloss")


def classify_by_taxonomy(syllables: DataFrame, taxonomies: DataFrame) -> DataFrame:
    """Return each syllable's ``member_no`` and ``class_label`` for every taxonomy.

    Uses the lowest-numbered member that matches the syllable's initial, rhyme or tone. Both
    columns are null if no member matches.
    """
    names = taxonomies.agg(collect_set("taxonomy")).scalar()
    df = syllables.withColumn("taxonomy", names).withColumn(
        "taxonomy", explode("taxonomy")
    )
    for feature in _TAXONOMY_FEATURES:
        first_members = (
            taxonomies.filter(col("feature") == feature)
            .groupBy("taxonomy", col("symbol").alias(feature))
            .agg(F.min(struct("member_no", "class_label")).alias(f"by_{feature}"))
        )
        df = join_dimension(df, first_members, ["taxonomy", feature], "left")
    first_match = least(*(f"by_{feature}" for feature in _TAXONOMY_FEATURES))
    return df.withColumn("first", first_match).select(
        "syllable_id", "taxonomy", "first.*"
    )
