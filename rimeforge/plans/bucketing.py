"""Co-bucketed copies of a release's two tables, so the entry view can be read without a shuffle.

The base tables stay range-partitioned by their own keys, which lookups and key checks rely on.
The copies are transparent to readers: ``views.get_release_relations`` uses them to the extent that
they are up to date, and returns the same rows either way.

- Entries appended after bucketing are joined separately from the bucketed data.
- If the syllables change, only they are shuffled, to match the bucketing of the entries.
- If the entries are rewritten, the copies are ignored until they are rebuilt.
"""

from pyspark.sql import DataFrame

from rimeforge.operators.buckets import (
    BucketedFact,
    hot_keys,
    split_by_hot_keys,
    estimate_bucket_count,
)
from rimeforge.sources.datasets import require_standard_columns
from rimeforge.sources.releases import Release
from rimeforge.sources.tables import Buckets, range_partition_and_sort

_BUCKET_KEY = "syllable_id"


def bucket_release(release: Release, n_buckets: int | None = None) -> Release:
    """Publish the next version with up-to-date bucketed copies, rewriting only the stale ones.

    By default, the bucket count is estimated from the table sizes when the entries are copied.
    The copies are ``bucketed_syllables``, ``bucketed_headwords`` and ``hot_headwords``. The last
    holds the entries for ``hot_syllable_ids``, skewed keys that would each fill over half a bucket.
    """
    for name in ("syllables", "headwords"):
        require_standard_columns(release, name)
    syllables = release.table("syllables")
    headwords = release.table("headwords")
    if n_buckets is None and _is_current(release, "headwords"):
        bucket_spec = release.buckets("bucketed_headwords")
    else:
        bucket_spec = Buckets(
            _BUCKET_KEY, n_buckets or estimate_bucket_count(syllables, headwords)
        )
    stale_tables = [
        name
        for name in ("syllables", "headwords")
        if not _is_current(release, name)
        or release.buckets(f"bucketed_{name}") != bucket_spec
    ]
    if not stale_tables:
        return release

    draft = release.revise()
    if "syllables" in stale_tables:
        draft.write_buckets("bucketed_syllables", syllables, bucket_spec)
    if "headwords" in stale_tables:
        draft.write(
            hot_syllable_ids=hot_keys(headwords, _BUCKET_KEY, bucket_spec.n_buckets)
        )
        cold_df, hot_df = split_by_hot_keys(
            headwords, _BUCKET_KEY, draft.table("hot_syllable_ids")
        )
        draft.write_buckets("bucketed_headwords", cold_df, bucket_spec)
        draft.write(hot_headwords=range_partition_and_sort(hot_df, "headword_id"))
    for name in stale_tables:
        lineage = {
            "content": release.content_version(name),
            "folders": release.folders(name),
        }
        draft.notes[f"bucketed_{name}"] = lineage
    return draft.publish()


def read_bucketed_entries(release: Release) -> BucketedFact | None:
    """Read the bucketed entries plus later appends, or return None if there is no usable copy."""
    if "bucketed_headwords" not in release:
        return None
    appended_df = None
    if not _is_current(release, "headwords"):
        copied_folders = release.notes["bucketed_headwords"]["folders"]
        if release.folders("headwords")[: len(copied_folders)] != copied_folders:
            return None
        appended_df = release.split("headwords", len(copied_folders))[1]
    tables = map(
        release.table, ("bucketed_headwords", "hot_headwords", "hot_syllable_ids")
    )
    return BucketedFact(_BUCKET_KEY, *tables, appended_df)


def read_bucketed_syllables(release: Release) -> DataFrame:
    """Read the bucketed syllables if they are up to date, otherwise the base table."""
    return release.table(
        "bucketed_syllables" if _is_current(release, "syllables") else "syllables"
    )


def _is_current(release: Release, name: str) -> bool:
    lineage = release.notes.get(f"bucketed_{name}", {})
    return lineage.get("content") == release.content_version(name)
