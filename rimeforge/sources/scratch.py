"""Intermediate tables materialized to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rimeforge.errors import ConfigurationError
from rimeforge.settings import configured, is_single_node
from rimeforge.sources.folders import TemporaryFolder

# Once a table is written, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: WeakKeyDictionary = WeakKeyDictionary()
_materialized_locations: WeakKeyDictionary = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_node(spark):
        return "file://" + tempfile.gettempdir()
    raise ConfigurationError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Allocate a unique path in this application's subfolder of the checkpoint directory.

    The subfolder is created on first use and deleted when the application exits.
    """
    return _get_application_folder(spark).new_path(label)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    app_folders = _application_folders.setdefault(spark.sparkContext, {})
    if checkpoint_dir not in app_folders:
        app_folders[checkpoint_dir] = TemporaryFolder(
            spark, checkpoint_dir, "rimeforge"
        )
    return app_folders[checkpoint_dir]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but also allows column pruning downstream and
    gives the planner the actual size, so only small results are broadcast.
    """
    folder = _get_application_folder(df.sparkSession)
    path = folder.new_path(label)
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_locations[table] = (folder, path)
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize``. It must not be read afterwards.

    This is a no-op for any other DataFrame, including one derived from a materialized table.
    """
    if location := _materialized_locations.pop(table, None):
        folder, path = location
        folder.remove(path)


def materialize_measured(
    df: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the aggregate ``measure`` observed during the write."""
    observation = Observation()
    table = materialize(df.observe(observation, measure.alias("measure")), label)
    return table, observation.get["measure"]
