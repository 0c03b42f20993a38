from pathlib import Path

from rimeforge.operators.graphs import label_components
from rimeforge.settings import configured
from rimeforge.sources.scratch import discard, materialize, scratch_path
from tests.support import LARGE_DATA_CONFIG, rows


def test_discard_deletes_scratch_table_but_ignores_external_and_derived_dfs(
    spark, target
):
    spark.range(3).write.parquet(target)
    external_df = spark.read.parquet(target)
    scratch_df = materialize(spark.range(3), "own")
    scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
    discard(external_df)
    discard(scratch_df.select("id"))
    assert rows(external_df) == rows(scratch_df) == [(0,), (1,), (2,)]
    discard(scratch_df)
    assert not scratch_file.parent.exists()


def test_connected_components_cleans_up_intermediate_tables(spark):
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("stars-*"))
    edges_df = spark.range(300).selectExpr("id", "id + 1").repartition(8, "id")
    with configured(spark, LARGE_DATA_CONFIG):
        assert rows(label_components(edges_df).select("least").distinct()) == [(0,)]
    assert len(set(scratch_dir.glob("stars-*")) - existing_paths) == 1
