"""Writing, bucketing and compacting Parquet tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rimeforge.errors import TargetExistsError
from rimeforge.sources.folders import Folder

# Parquet builds candidate Bloom filters of 2 MB, 1 MB and so on, and keeps the smallest with a
# false positive rate of at most 1%. The largest supports 1.7 million distinct values.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**21),
}


def write_table(
    df: DataFrame, schema: StructType, path: str, lookup_keys: Sequence[str] = ()
) -> str:
    """Write ``df`` with the columns, order and types of ``schema``. Fails if the path exists.

    A table is sorted by at most one key, so min/max statistics on other columns prune little data.
    Each row group therefore gets a Bloom filter per column in ``lookup_keys``, which lets point
    lookups skip row groups. Fully dictionary-encoded columns use their dictionary instead.
    """
    bloom_options = {
        f"parquet.bloom.filter.enabled#{key}": "true" for key in lookup_keys
    }
    writer = df.to(schema).write.options(**bloom_options, **_BLOOM_FILTER_OPTIONS)
    writer.mode("errorifexists").parquet(path)
    return path


@dataclass(frozen=True)
class Buckets:
    """A Spark bucket spec with one sorted file per hash bucket of the key."""

    key: str
    n_buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as a bucketed table in a new folder."""
        folder = Folder(df.sparkSession, path)
        if folder.exists("."):
            raise TargetExistsError(f"{path} exists already")
        writer = df.repartition(self.n_buckets, self.key).write.bucketBy(
            self.n_buckets, self.key
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.sortBy(self.key).saveAsTable(name, "parquet", path=folder.path())

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a bucketed table so that joins and aggregations on the key avoid a shuffle."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.n_buckets} BUCKETS
                LOCATION '{escaped_path}'""")
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog, so bucketed folders are registered there
    temporarily. They are external tables, so dropping them does not delete their files.
    """
    name = f"rimeforge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def range_partition_and_sort(
    df: DataFrame, key: str | Sequence[str], n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so each output file holds one sorted key range.

    If ``n_files`` is omitted, adaptive query execution determines the file sizes.
    """
    key = [key] if isinstance(key, str) else list(key)
    partitioned_df = (
        df.repartitionByRange(n_files, *key) if n_files else df.repartitionByRange(*key)
    )
    return partitioned_df.sortWithinPartitions(*key)


def compact_table(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    key: str | Sequence[str],
    n_files: int | None = None,
    lookup_keys: Sequence[str] = (),
) -> str:
    """Compact the table at ``src`` into the new folder ``dst``, sorted by ``key``."""
    df = spark.read.parquet(*([src] if isinstance(src, str) else src))
    return write_table(
        range_partition_and_sort(df, key, n_files), df.schema, dst, lookup_keys
    )
