"""Many-to-one joins on co-bucketed tables, which pay the shuffle cost once at write time.

Spark joins co-bucketed tables bucket by bucket, without a shuffle. However, each bucket is one
task, which neither salting nor adaptive query execution can split. Rows with hot keys are therefore
stored in unbucketed files, read in parallel, and broadcast-joined to their few dimension rows.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from rimeforge.operators.joins import (
    broadcast_if_small,
    estimated_bytes,
    join_dimension,
)
from rimeforge.settings import get_shuffle_partitions

_BUCKET_BYTES = 2**27
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Keys with fewer rows cause no meaningful skew, regardless of bucket size.
_MIN_HOT_ROWS = 20


def estimate_bucket_count(*tables: DataFrame) -> int:
    """Return enough buckets to use all cores and limit each table to about 128 MB per bucket."""
    spark = tables[0].sparkSession
    n_cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    n_buckets_by_size = math.ceil(max(map(estimated_bytes, tables)) / _BUCKET_BYTES)
    return min(max(n_buckets_by_size, n_cores), _MAX_BUCKETS)


def hot_keys(fact: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Return the keys that would fill over half a bucket (always fewer than ``2 * n_buckets``)."""
    threshold = max(fact.count() / (2 * n_buckets), _MIN_HOT_ROWS)
    return (
        fact.groupBy(key)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > threshold)
    )


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (non-hot, hot) rows using the materialized result of ``hot_keys``."""
    keys = broadcast(hot_keys_df.select(col(key).alias("_hot_key")))
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    return df.join(keys, is_hot, "left_anti"), df.join(keys, is_hot, "left_semi")


@dataclass(frozen=True)
class BucketedFact:
    """A fact table split into bucketed ``ordinary`` rows, ``hot`` rows and rows ``added`` later."""

    key: str
    ordinary: DataFrame
    hot: DataFrame
    hot_keys: DataFrame
    added: DataFrame | None = None

    def join(self, dim: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``dim``, returning the same rows as ``join_dimension`` on the whole table.

        Only the added rows and ``dim`` may be shuffled; ``dim`` is not if it is co-bucketed.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a join of the type {how!r} cannot be done part by part")
        hot_dim = broadcast_if_small(split_by_hot_keys(dim, self.key, self.hot_keys)[1])
        parts = [
            self.ordinary.join(dim, self.key, how),
            self.hot.join(hot_dim, self.key, how),
        ]
        if self.added is not None:
            parts.append(join_dimension(self.added, dim, self.key, how))
        return reduce(DataFrame.unionByName, parts)
