"""Ordinal encoding and classification based on ordered symbol lists.

The lists are embedded in the query plan as literals, so no joins or shuffles are needed. Values
that do not exactly match a listed symbol map to null, and their rows are kept.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeforge import phonology
from rimeforge.functions.constants import look_up

Classes = Mapping[str, Iterable[str]] | Mapping[int, Iterable[str]]


def classify(df: DataFrame, col: str, classes: Classes, out: str) -> DataFrame:
    """Add the label of the first class that contains the value of ``col``."""
    labels: dict = {}
    for label, members in classes.items():
        for member in members:
            labels.setdefault(member, label)
    return df.withColumn(out, look_up(F.col(col), labels))


def encode_ordinal(
    df: DataFrame, col: str, alphabet: Iterable[str], out: str
) -> DataFrame:
    """Add the 1-based index at which the value of ``col`` first occurs in ``alphabet``."""
    return classify(df, col, {i: [symbol] for i, symbol in enumerate(alphabet, 1)}, out)


def add_initial_no(df: DataFrame) -> DataFrame:
    """Add the initial's ordinal (1-38)."""
    return encode_ordinal(df, "initial", phonology.INITIALS, "initial_no")


def add_rhyme_no(df: DataFrame) -> DataFrame:
    """Add the rhyme's ordinal among the 58 numbered rhymes."""
    return encode_ordinal(df, "rhyme", phonology.RHYMES, "rhyme_no")


def add_voicing(df: DataFrame) -> DataFrame:
    """Add the initial's voicing class (one of four)."""
    return classify(df, "initial", phonology.VOICINGS, "voicing")


def add_place(df: DataFrame) -> DataFrame:
    """Add the initial's place of articulation (one of five)."""
    return classify(df, "initial", phonology.PLACES, "place")


def add_initial_group(df: DataFrame) -> DataFrame:
    """Add the initial's group (one of eight), or null if it has none."""
    return classify(df, "initial", phonology.INITIAL_GROUPS, "initial_group")


def add_rhyme_group(df: DataFrame) -> DataFrame:
    """Add the rhyme's group (one of 16)."""
    return classify(df, "rhyme", phonology.RHYME_GROUPS, "rhyme_group")


def add_rhyme_group_no(df: DataFrame) -> DataFrame:
    """Add the rhyme group's ordinal (1-16)."""
    groups_by_ordinal = dict(enumerate(phonology.RHYME_GROUPS.values(), 1))
    return classify(df, "rhyme", groups_by_ordinal, "rhyme_group_no")
