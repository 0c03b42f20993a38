"""Test that key filters, key checks and fetches scale with key count rather than table size."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rimeforge.errors import WriteRejectedError
from rimeforge.operators.constraints import find_conflicting_keys
from rimeforge.operators.key_sets import KeySet
from rimeforge.plans import deliveries, extraction, fetching, publishing
from rimeforge.settings import configured
from rimeforge.sources.datasets import publish_existing_tables
from rimeforge.sources.tables import write_table
from tests.awkward_data import write_tables
from tests.support import delivery, make_df, rows, collect_job_metrics

N_SYLLABLES, N_ENTRIES = 100_000, 200_000
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2**16),
    "parquet.enable.dictionary": "false",
}
INT64_BOUNDS = [-(2**63), 2**63 - 1]


def publish_large_dataset(spark, root):
    """Publish syllables with even keys and entries that reference them in pseudo-random order."""
    syllables = spark.range(N_SYLLABLES).selectExpr(
        "2 * id AS syllable_id",
        "'端' AS initial",
        "1 AS division_no",
        "'東' rhyme",
        "'平' tone",
    )
    headwords = spark.range(N_ENTRIES).selectExpr(
        "id headword_id",
        f"id * 7919 % {N_SYLLABLES} * 2 syllable_id",
        "'東' headword",
        "'' gloss",
    )
    with configured(spark, SMALL_ROW_GROUPS):
        return publishing.publish_dataset(syllables, headwords, root)


@pytest.fixture(scope="module")
def large_release(spark, tmp_path_factory):
    return publish_large_dataset(spark, str(tmp_path_factory.mktemp("large")))


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None, 5, 5, 6, 9, *INT64_BOUNDS],
        range(100, 5000),
        range(0, 700, 7),
        [*random.Random(1).sample(range(30_000), 3000), None, *INT64_BOUNDS],
    ],
)
def test_pick_returns_exactly_the_matching_rows(spark, as_if_large, keys):
    data = [(str(key), key) for key in [*range(20_000), 5, None, *INT64_BOUNDS]]
    df = make_df(spark, data, "word string, key bigint")
    expected_keys = set(keys) - {None}
    for key_source in (keys, make_df(spark, [(key,) for key in keys], "any bigint")):
        filtered = KeySet.of(spark, key_source).pick(df, "key")
        assert rows(filtered) == sorted(row for row in data if row[1] in expected_keys)


def test_bloom_filter_has_low_false_positive_rate(spark):
    keys = KeySet.of(spark, spark.range(0, 300_000, 30))
    assert (
        10_000
        <= keys.narrow(spark.range(300_000), "id").count()
        < 10_000 + 0.01 * 300_000
    )


def test_finds_key_conflicts_with_existing_rows_and_within_batch(spark):
    incoming = make_df(spark, [(1,), (2,), (2,), (3,), (None,), (None,)], "key int")
    existing = make_df(spark, [(1,), (4,), (4,), (None,)], "key int")
    assert rows(find_conflicting_keys(incoming, existing, "key")) == [
        (1, 1, 1),
        (2, 2, 0),
    ]


def test_shuffle_during_write_scales_with_delivery_size(spark, as_if_large, target):
    release = publish_large_dataset(spark, target)
    syllable_lines = [f"{key},透,,一,,東,上," for key in range(1, 2 * N_SYLLABLES, 100)]
    entries = delivery(spark, {"f": ["2,新,"] * len(syllable_lines)})

    def write():
        nonlocal release
        release = deliveries.insert_syllables(
            release, delivery(spark, {"f": syllable_lines})
        )
        release = deliveries.append_headwords(release, entries)

    assert (
        collect_job_metrics(spark, write).rows_shuffled
        < 15 * len(syllable_lines)
        < N_SYLLABLES / 3
    )
    for key in (4, 101):
        new_lines = [f"-{line}" for line in syllable_lines] + [f"{key},透,,一,,東,上,"]
        with pytest.raises(WriteRejectedError, match=f"in 2 rows, such as key {key}$"):
            deliveries.insert_syllables(release, delivery(spark, {"f": new_lines}))


def test_unvalidated_table_is_fully_validated_on_append(spark, tmp_path, target):
    data_dir = write_tables(tmp_path, {"headwords": [(1, 1, "東", "")] * 2})
    release = publish_existing_tables(spark, data_dir, ["headwords"], target)
    with pytest.raises(WriteRejectedError, match="primary_key"):
        deliveries.append_headwords(release, delivery(spark, {"f": ["1,新,"]}))


def test_bloom_filters_prune_non_matching_row_groups(spark, large_release, target):
    entries = large_release.table("headwords")
    with configured(spark, SMALL_ROW_GROUPS):
        no_bloom_df = spark.read.parquet(write_table(entries, entries.schema, target))
    files = map(
        pq.ParquetFile, Path(large_release.root).glob("tables/headwords-*/*.parquet")
    )
    row_groups = [
        file.read_row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    key = N_SYLLABLES
    matching_groups = [
        group for group in row_groups if key in group["syllable_id"].to_pylist()
    ]

    def count_groups_read(df):
        n_rows = collect_job_metrics(
            spark, df.filter(f"syllable_id = {key}").collect
        ).rows_read
        return round(n_rows * len(row_groups) / N_ENTRIES)

    assert (
        len(matching_groups) == 2
        and count_groups_read(no_bloom_df) == len(row_groups) > 50
    )
    assert count_groups_read(entries) <= len(matching_groups) + 1


def test_fetch_and_extract_avoid_full_table_scans(spark, large_release, target):
    def fetch():
        entries = fetching.fetch_entries(large_release, [1, 150_000])
        assert rows(entries, "headword_id", "syllable_id") == [
            (1, 15838),
            (150_000, 100_000),
        ]
        homophones = fetching.fetch_syllables(large_release, [15838])
        assert rows(homophones, "headword_id") == [(1,), (100_001,)]

    def extract():
        extracted = extraction.extract_entries(large_release, [1, 150_000], target)
        assert rows(extracted.table("syllables"), "syllable_id") == [
            (15838,),
            (100_000,),
        ]

    assert collect_job_metrics(spark, fetch).rows_read < N_SYLLABLES / 2
    assert collect_job_metrics(spark, extract).rows_read < N_SYLLABLES / 2
