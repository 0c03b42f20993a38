import tempfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rimeforge.errors import ConfigurationError, NotPublishedError, TargetExistsError
from rimeforge.schemas import HEADWORDS
from rimeforge.sources.releases import begin_release, is_published, open_release
from rimeforge.sources.scratch import materialize, get_checkpoint_dir
from rimeforge.sources.tables import compact_table, write_table
from tests.support import fail_on_read, snapshot_files, make_df, rows


def test_tables_become_visible_atomically_on_publish(spark, target):
    draft = begin_release(spark, target)
    draft.write(one=spark.range(1), none=spark.range(0))
    with pytest.raises(NotPublishedError):
        open_release(spark, target)
    draft.publish()
    release = open_release(spark, target)
    assert (rows(release.table("one")), rows(release.table("none"))) == ([(0,)], [])
    with pytest.raises(NotPublishedError, match="no table other"):
        release.table("other")


def test_failed_write_publishes_nothing_and_can_be_retried(spark, target):
    with pytest.raises(Exception, match="on purpose"):
        begin_release(spark, target).write(
            good=spark.range(1), bad=fail_on_read(spark.range(1))
        )
    assert not is_published(spark, target)
    retry_draft = begin_release(spark, target)
    retry_draft.write(good=spark.range(2))
    assert rows(retry_draft.publish().table("good")) == [(0,), (1,)]


def test_reader_keeps_snapshot_when_new_version_is_published(spark, release):
    snapshot_df = release.table("headwords")
    draft = release.revise()
    draft.write(headwords=snapshot_df.limit(0))
    assert open_release(spark, release.root).table("headwords").count() == 10
    draft.publish()
    assert open_release(spark, release.root).table("headwords").count() == 0
    assert (
        snapshot_df.count()
        == open_release(spark, release.root, 1).table("headwords").count()
        == 10
    )


def test_second_publish_from_same_base_version_fails(release):
    first_draft = release.revise()
    second_draft = release.revise()
    first_draft.publish()
    with pytest.raises(TargetExistsError, match="version 2"):
        second_draft.publish()


def test_rejects_target_containing_unrelated_data(spark, target):
    spark.range(1).write.parquet(target)
    with pytest.raises(TargetExistsError, match="other data"):
        begin_release(spark, target)


def test_release_is_readable_after_move(spark, tmp_path):
    draft = begin_release(spark, str(tmp_path / "here"))
    draft.write(numbers=spark.range(2))
    draft.publish()
    new_path = (tmp_path / "here").rename(tmp_path / "over there")
    assert open_release(spark, str(new_path)).table("numbers").count() == 2


def test_write_table_applies_schema_and_never_overwrites(spark, target):
    input_schema = (
        "gloss string, headword string, syllable_id int, headword_id int, extra int"
    )
    df = make_df(spark, [("east", "東", 2, 1, 0)], input_schema)
    written_df = spark.read.parquet(write_table(df, HEADWORDS, target))
    assert (written_df.schema, rows(written_df)) == (HEADWORDS, [(1, 2, "東", "east")])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(df, HEADWORDS, target)


def test_compaction_writes_sorted_files_with_disjoint_key_ranges(
    spark, tmp_path, target
):
    source = str(tmp_path / "source")
    source_df = spark.range(3000).selectExpr(
        "xxhash64(id) AS key", "space(int(id % 3)) AS text"
    )
    source_df.repartition(24).write.parquet(source)
    source_snapshot = snapshot_files(source)

    compact_table(spark, source, target, "key", n_files=3)

    paths = Path(target).glob("*.parquet")
    keys_per_file = sorted(pq.read_table(path)["key"].to_pylist() for path in paths)
    assert len(keys_per_file) == 3
    assert sum(keys_per_file, []) == [key for key, _ in rows(source_df)]
    assert snapshot_files(source) == source_snapshot
    recompacted_path = compact_table(spark, target, str(tmp_path / "again"), "key")
    assert rows(spark.read.parquet(recompacted_path)) == rows(source_df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert file.startswith("file://" + spark.conf.get("spark.checkpoint.dir"))


def session_without_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_local_mode_falls_back_to_temp_dir():
    checkpoint_dir = get_checkpoint_dir(session_without_checkpoint_folder("local[8]"))
    assert checkpoint_dir == "file://" + tempfile.gettempdir()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_folder(master))
