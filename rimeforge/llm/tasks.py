"""Helpers for running NumPy and Arrow code on bounded-size chunks in Spark tasks."""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rimeforge.llm.arrays import batch_slices
from rimeforge.sources.shipping import ship_library

# Each batch is buffered off-heap several times, so Spark's 64 MB default strains executor memory.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 2**18
# Number of partial sums merged by each task.
_TREE_REDUCE_FAN_IN = 8


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    return (
        spark.range(0)
        .select(from_json(lit("{}"), schema).alias("none"))
        .select("none.*")
    )


def pieces(values: pa.Array, min_bytes: int = 0) -> Iterator[pa.Array]:
    """Chunk a string, binary or list array. A chunk is oversized only if its last value is long."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy() + 1
    return (values[span] for span in batch_slices(sizes, max(min_bytes, _CHUNK_BYTES)))


def add_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Mapping],
    min_piece_bytes: int = 0,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name per chunk of ``source``.

    Only ``source`` is sent to Python, so the other columns may have any name and type. Sets a small
    Arrow batch size on the session if none is configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for computed in map(compute, pieces(batch, min_piece_bytes)):
                columns = [
                    pa.array(computed[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result_col = compute_in_chunks(source)
    return df.withColumns({name: result_col[name] for name in struct.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    add: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate every batch of ``df`` into a zero-initialized array using ``add``.

    Each task computes a partial sum. These are tree-reduced, so only one array is collected.
    """

    def sum_partition(
        batches: Iterator[pa.RecordBatch], add: Callable
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add(total, batch)
        if total.any():
            yield pa.record_batch({"total": [total.astype(np.float32).tobytes()]})

    def merge_totals(total: np.ndarray, batch: pa.RecordBatch | pa.Table) -> None:
        for serialized in batch["total"]:
            total += np.frombuffer(serialized.as_buffer(), np.float32).reshape(shape)

    totals = map_batches(df, partial(sum_partition, add=add), "total binary")
    n_tasks = df.rdd.getNumPartitions()
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _TREE_REDUCE_FAN_IN)
        shuffled = totals.repartition(n_tasks)
        totals = map_batches(
            shuffled, partial(sum_partition, add=merge_totals), "total binary"
        )
    total = np.zeros(shape, np.float32)
    merge_totals(total, totals.toArrow())
    return total
