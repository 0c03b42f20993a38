"""Tests for bucketed joins and the bucketed table copies in a release."""

import pytest

from rimeforge.operators.buckets import BucketedFact, hot_keys, split_by_hot_keys
from rimeforge.plans import deliveries, edits, views
from rimeforge.plans.bucketing import bucket_release, read_bucketed_entries
from rimeforge.session import new_isolated_session
from rimeforge.sources.datasets import publish_existing_tables
from rimeforge.sources.releases import open_release
from rimeforge.sources.scratch import materialize
from rimeforge.sources.tables import Buckets
from tests.support import (
    delete,
    delivery,
    max_partition_fraction,
    get_physical_plan,
    rows,
    table,
    collect_job_metrics,
)


def load_verified_view(release):
    """Load ``headwords_full`` in a new session and assert that it matches an unbucketed join."""
    reopened = open_release(new_isolated_session(release.spark), release.root)
    view_df = views.get_release_relations(reopened)["headwords_full"]
    expected_df = views.headwords_full(
        release.table("headwords"), release.table("syllables")
    )
    assert view_df.dtypes == expected_df.dtypes and rows(view_df, "*") == rows(
        expected_df
    )
    return view_df


@pytest.fixture
def bucketed(spark, as_if_large, awkward_dir, tmp_path):
    root = str(tmp_path / "an editor's release")
    return bucket_release(
        publish_existing_tables(spark, awkward_dir, ("syllables", "headwords"), root), 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bucketed_join_matches_unbucketed_join(spark, as_if_large, target, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 17 WHEN 1 THEN IF(id % 8 = 1, NULL, 999) ELSE id % 300 END key"
    fact_df, appended_df = (
        spark.range(*bounds).selectExpr("id", key_expr)
        for bounds in ((4000,), (4000, 4100))
    )
    dim_df = spark.range(250).selectExpr("id AS key", "-id AS value")
    hot_keys_df = materialize(hot_keys(fact_df, "key", 8), "hot")
    assert rows(hot_keys_df, "key") == [(None,), (17,), (999,)]
    regular_rows_df, hot_rows_df = split_by_hot_keys(fact_df, "key", hot_keys_df)
    buckets = Buckets("key", 8)
    buckets.write(regular_rows_df, target)
    bucketed_fact = BucketedFact(
        "key",
        buckets.read(spark, fact_df.schema, target),
        hot_rows_df,
        hot_keys_df,
        appended_df,
    )
    assert rows(bucketed_fact.join(dim_df, how)) == rows(
        fact_df.union(appended_df).join(dim_df, "key", how)
    )


def test_view_avoids_shuffle_and_sort_and_distributes_hot_key(spark, bucketed):
    view_df = load_verified_view(bucketed)
    plan = get_physical_plan(view_df)
    assert (
        "SortMergeJoin" in plan and "Exchange hash" not in plan and "Sort [" not in plan
    )
    assert collect_job_metrics(spark, view_df.collect).rows_shuffled == 0
    assert rows(bucketed.table("hot_syllable_ids"), "syllable_id") == [(17,)]
    assert max_partition_fraction(view_df.filter("syllable_id = 17")) < 1 / 3
    assert not [
        table_info
        for table_info in spark.catalog.listTables()
        if not table_info.isTemporary
    ]


def test_view_shuffles_only_data_written_since_bucketing(spark, bucketed):
    appended = deliveries.append_headwords(
        bucketed, delivery(spark, {"f": ["17,新,", "3,又,"]})
    )
    n_syllables = appended.table("syllables").count()
    assert (
        collect_job_metrics(spark, load_verified_view(appended).collect).rows_shuffled
        == 2
    )

    rebucketed = bucket_release(appended)
    assert bucket_release(rebucketed) is rebucketed
    edited = edits.apply_edits(
        rebucketed, table(spark, "syllable_edits", [delete(1, day=1, key=17)])
    )
    assert (
        collect_job_metrics(spark, load_verified_view(edited).collect).rows_shuffled
        == n_syllables - 1
    )

    compacted = deliveries.compact_release(bucket_release(edited))
    assert compacted.folders("bucketed_headwords") == rebucketed.folders(
        "bucketed_headwords"
    )
    assert (
        collect_job_metrics(spark, load_verified_view(compacted).collect).rows_shuffled
        == 0
    )


def test_ignores_stale_bucketed_copies_after_rewrite(bucketed):
    filtered_df = bucketed.table("headwords").filter("headword != '東'")
    rewritten = deliveries.rewrite_table(bucketed, "headwords", filtered_df)
    assert read_bucketed_entries(rewritten) is None
    assert load_verified_view(rewritten).filter("headword = '東'").isEmpty()
