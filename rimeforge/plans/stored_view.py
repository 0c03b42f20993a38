"""Materialize the ``headwords_full`` view so that readers avoid the cost of the join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rimeforge.errors import StaleViewError
from rimeforge.functions.sounds import description
from rimeforge.operators.joins import join_dimension
from rimeforge.plans.deliveries import join_old_and_new
from rimeforge.plans.views import headwords_full, with_derived_columns
from rimeforge.schemas import HEADWORDS_FULL_COLUMNS
from rimeforge.sources.releases import Release, open_release
from rimeforge.sources.scratch import materialize

_MATERIALIZED_TABLE = "stored_headwords_full"
_MATERIALIZED_VERSION_KEY = "headwords_full_version"
_ENTRY_KEY = ["headword_id"]


def materialize_headwords_full(release: Release) -> Release:
    """Publish a new release version with the view materialized as ``stored_headwords_full``."""
    draft = release.revise()
    view = headwords_full(draft.table("headwords"), draft.table("syllables"))
    draft.write(stored_headwords_full=view)
    draft.notes[_MATERIALIZED_VERSION_KEY] = draft.version
    return draft.publish()


def refresh_headwords_full(release: Release) -> Release:
    """Incrementally refresh the materialized view for syllables changed since it was written.

    Only the entries of those syllables are recomputed, in a single join. They replace their old
    rows and are recorded in ``entry_changes`` as ``added``, ``changed`` or ``removed``.
    """
    if _MATERIALIZED_TABLE not in release:
        raise StaleViewError(f"{release.root} has no stored view to refresh")
    baseline = open_release(
        release.spark, release.root, release.notes[_MATERIALIZED_VERSION_KEY]
    )
    if baseline.content_version("headwords") != release.content_version("headwords"):
        raise StaleViewError(
            "the entries themselves have changed; store the view again"
        )

    compared = join_old_and_new(
        baseline.table("syllables"), release.table("syllables"), "full"
    )
    changed_syllables = materialize(
        compared.filter("old IS DISTINCT FROM new"), "changed-syllables"
    )
    changed_entries = materialize(
        _recompute_changed_entries(release.table("headwords"), changed_syllables),
        "changed-entries",
    )
    unchanged = join_dimension(
        release.table(_MATERIALIZED_TABLE),
        changed_syllables.select("syllable_id"),
        "syllable_id",
        "left_anti",
        _ENTRY_KEY,
    )
    upserts = changed_entries.filter(col("outcome") != "removed").select(
        *HEADWORDS_FULL_COLUMNS
    )
    change_log = changed_entries.withColumnRenamed(
        "description", "new_description"
    ).select(
        "headword_id", "syllable_id", "outcome", "old_description", "new_description"
    )
    draft = release.revise()
    draft.write(
        stored_headwords_full=upserts.unionByName(unchanged), entry_changes=change_log
    )
    draft.notes[_MATERIALIZED_VERSION_KEY] = draft.version
    return draft.publish()


def _recompute_changed_entries(
    headwords: DataFrame, changed_syllables: DataFrame
) -> DataFrame:
    """Recompute view rows for changed syllables, adding ``outcome`` and ``old_description``."""
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    syllables = changed_syllables.select(
        "syllable_id",
        "new.*",
        outcome.alias("outcome"),
        description(old).alias("old_description"),
    )
    enriched = with_derived_columns(syllables)
    return join_dimension(headwords, enriched, "syllable_id", spread_by=_ENTRY_KEY)
