"""Expressions over syllable columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, struct

from rimeforge.functions.fields import format_numeral, null_to_empty
from rimeforge.schemas import FEATURES, SPELLERS


def sound() -> Column:
    """Return the six phonological features as a struct named ``sound``.

    Structs with nulls in the same fields compare equal, so the struct works as a null-safe join
    key when rounding or chongniu is missing.
    """
    return struct(*FEATURES).alias("sound")


def description(sound_struct: Column | None = None) -> Column:
    """Format a sound as text, e.g. 羣開三B支平, from ``sound_struct`` or else the row's columns."""
    initial, rounding, division_no, chongniu, rhyme, tone = (
        col(name) if sound_struct is None else sound_struct[name] for name in FEATURES
    )
    return concat(
        initial,
        null_to_empty(rounding),
        format_numeral(division_no),
        null_to_empty(chongniu),
        rhyme,
        tone,
    )


def spelling() -> Column:
    """Concatenate the two fanqie spellers, or return null if either is null."""
    return concat(*SPELLERS)
