"""Locate and read the input tables in a data directory.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files. It
may also be the root of a release, in which case the release's tables take precedence.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rimeforge.errors import ConstraintError
from rimeforge.schemas import TABLES
from rimeforge.sources.releases import (
    Release,
    begin_release,
    is_published,
    open_release,
)


def require_standard_columns(release: Release, name: str) -> None:
    """Raise if a table's columns differ from ``schemas.TABLES``, as in a multi-edition table."""
    columns = release.schema(name).names
    if columns != TABLES[name].names:
        raise ConstraintError(
            f"{name} in {release.root} has unexpected columns: {columns}"
        )


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the Parquet file or directory paths for a table in ``schemas.TABLES``."""
    if is_published(spark, data_dir) and name in (
        release := open_release(spark, data_dir)
    ):
        require_standard_columns(release, name)
        return release.paths(name)
    return [f"{data_dir}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(*table_paths(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def publish_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str], root: str
) -> Release:
    """Publish tables from a data directory as an initial version, without copying or validation."""
    draft = begin_release(spark, root)
    for name in names:
        draft.adopt(name, table_paths(spark, data_dir, name), TABLES[name])
    return draft.publish()
