"""Renumber a dictionary in phonological order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, find_in_set, lit, pmod

from rimeforge import phonology
from rimeforge.functions.fields import null_to_empty
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.ordering import assign_ids
from rimeforge.schemas import HEADWORDS, SYLLABLES
from rimeforge.sources.releases import Release, begin_release
from rimeforge.sources.scratch import materialize

# Sort columns from most to least significant, each with its values in ascending order.
_SOUND_ORDER = {
    "rhyme": phonology.RHYMES,
    "tone": phonology.TONES,
    "division_no": "1234",
    "rounding": sorted(phonology.ROUNDINGS),
    "chongniu": phonology.CHONGNIU_CLASSES,
    "initial": phonology.INITIALS,
}


def _with_sound_rank(syllables: DataFrame) -> DataFrame:
    """Add a numeric sort key encoding the six features. Null and unlisted values tie for last."""
    rank = lit(0)
    for name, values in _SOUND_ORDER.items():
        radix = len(values) + 1
        position = find_in_set(null_to_empty(col(name)), lit(",".join(values)))
        rank = rank * radix + pmod(position - 1, radix)
    return syllables.withColumn("sound_rank", rank)


def renumber_in_sound_order(
    syllables: DataFrame, headwords: DataFrame, target: str
) -> Release:
    """Publish ``renumbered_syllables`` and ``renumbered_headwords`` as a new release.

    Both tables keep their original ids alongside the new consecutive ids. Entries are sorted by
    new syllable id, preserving their order within each syllable. Orphaned entries sort last and
    have a null ``new_syllable_id``.
    """
    draft = begin_release(syllables.sparkSession, target)
    ranked = _with_sound_rank(syllables)
    ordered = assign_ids(ranked, ["sound_rank", "syllable_id"], "new_syllable_id")
    draft.write(
        renumbered_syllables=ordered.select("new_syllable_id", *SYLLABLES.names)
    )

    id_mapping = draft.table("renumbered_syllables").select(
        "syllable_id", "new_syllable_id"
    )
    entries = materialize(
        join_dimension(headwords, id_mapping, "syllable_id", "left"), "entries"
    )
    entries = entries.withColumn("orphan", col("new_syllable_id").isNull())
    ordered = assign_ids(
        entries, ["orphan", "new_syllable_id", "headword_id"], "new_headword_id"
    )
    draft.write(
        renumbered_headwords=ordered.select(
            "new_headword_id", "new_syllable_id", *HEADWORDS.names
        )
    )
    return draft.publish()
