"""Fetch rows from a published release by key, using its stored views.

Keys are a collection of integers or a single-column DataFrame of any size. Null and duplicate keys
are dropped, and the rest are pushed down as scan filters on both sides of the view. Each table is
range-partitioned and sorted by its primary key, and the entries have Bloom filters on
``syllable_id``, so lookups by either key skip row groups that cannot contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rimeforge.operators.joins import join_dimension, with_known_size
from rimeforge.operators.key_sets import Keys, KeySet
from rimeforge.plans.views import get_release_relations
from rimeforge.schemas import SPELLERS
from rimeforge.sources.releases import Release


def fetch_syllables(release: Release, keys: Keys) -> DataFrame:
    """Return one row per key and matching entry, with ``found`` set if the syllable exists.

    A key with no syllable or no entries produces one row, with nulls for the missing values.
    """
    key_set = KeySet.of(release.spark, keys)
    table_names = ("syllables", "headwords")
    views = get_release_relations(
        release,
        **{
            name: _fetch_rows_by_key(release, name, "syllable_id", key_set)
            for name in table_names
        }
    )
    syllable_columns = (
        "syllable_id",
        lit(True).alias("found"),
        "description",
        *SPELLERS,
    )
    entries = views["headwords_full"].select(
        *syllable_columns, "headword_id", "headword", "gloss"
    )
    keys_without_entries = (
        key_set.table.toDF("syllable_id")
        .join(entries.select("syllable_id").distinct(), "syllable_id", "left_anti")
        .join(views["syllables_full"].select(*syllable_columns), "syllable_id", "left")
        .fillna({"found": False})
    )
    return entries.unionByName(keys_without_entries, allowMissingColumns=True)


def fetch_entries(release: Release, keys: Keys) -> DataFrame:
    """Return the ``headwords_full`` rows for the given IDs, omitting unknown IDs and orphans."""
    return get_release_relations(
        release, **fetch_entries_with_syllables(release, keys)
    )["headwords_full"]


def fetch_characters(release: Release, characters: DataFrame) -> DataFrame:
    """Run ``fetch_entries`` for the headwords in the first column of ``characters``.

    The ``headword`` column is not indexed, so it is scanned in full. Glosses and syllables are
    read only for matching entries.
    """
    requested_headwords = characters.select(characters[0].alias("headword")).distinct()
    headwords = release.table("headwords").select("headword_id", "headword")
    matched_entries = join_dimension(
        headwords, requested_headwords, "headword", "left_semi"
    )
    return fetch_entries(release, matched_entries.select("headword_id"))


def fetch_entries_with_syllables(release: Release, keys: Keys) -> dict[str, DataFrame]:
    """Return the ``headwords`` with the given IDs and the ``syllables`` they reference."""
    headwords = _fetch_rows_by_key(
        release, "headwords", "headword_id", KeySet.of(release.spark, keys)
    )
    syllable_keys = KeySet.of(release.spark, headwords.select("syllable_id"))
    syllables = _fetch_rows_by_key(release, "syllables", "syllable_id", syllable_keys)
    return {"syllables": syllables, "headwords": headwords}


def _fetch_rows_by_key(
    release: Release, table_name: str, key_column: str, keys: KeySet
) -> DataFrame:
    return with_known_size(keys.pick(release.table(table_name), key_column), "fetched")
