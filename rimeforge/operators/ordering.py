"""Row numbers and window functions for ordered tables and groups of any size.

A Spark window sends a whole group to one task, and an unpartitioned window sends the whole table.
This module first splits the sort order into key ranges (slices) of roughly equal size, using
sampled boundary keys. Each slice is processed independently, and cross-slice state, such as the
number of preceding rows, comes from one partial aggregate row per slice.

The boundaries are literals in the query plan, so a row's slice depends only on its key. A task
retried after executor loss therefore produces the same result, and no checkpointing is needed.
The input is read more than once: materialize it first if it is expensive to compute.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from rimeforge.functions.constants import collection_literal
from rimeforge.operators.joins import broadcast_if_small
from rimeforge.settings import get_shuffle_partitions

# The slice count grows with the square root of the row count up to this limit, which also bounds
# the size of everything collected or broadcast in this module.
_MAX_SLICES = 2**16
_SAMPLED_PER_SLICE = 16

# Target rows per task. Use one task per core, and add more only when the row count requires it,
# because each task produces one file if the result is written.
_USUAL_TASK_ROWS = 2**21

# Sequence numbers per slice when slicing without sampling.
_SERIALS_PER_SLICE = 2**14

# JSON defaults to millisecond precision, which would collapse boundaries with close timestamps.
_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_SLICE = "_slice"
_TASK = "_task"
_GROUP = "_group"


@dataclass(frozen=True)
class _Slicing:
    """Range boundaries (``cuts``) of a sort order, as one row with a literal array of structs."""

    columns: Sequence[str]
    cuts: DataFrame
    n_cuts: int
    n_tasks: int

    @classmethod
    def sampled(
        cls, df: DataFrame, columns: Sequence[str], n_sorts: int = 1
    ) -> "_Slicing":
        keys = df.select(struct(*columns).alias("key"))
        n_rows = df.count()
        n_slices = min(math.isqrt(n_rows // _SAMPLED_PER_SLICE), _MAX_SLICES)
        bounds = []
        if n_slices > 1:
            sample = keys.sample(_SAMPLED_PER_SLICE * n_slices / n_rows, seed=0)
            sorted_keys = sort_array(collect_list("key"))
            boundary_keys = F.filter(
                sorted_keys, lambda _, i: (i + 1) % _SAMPLED_PER_SLICE == 0
            )
            bounds = json.loads(
                sample.agg(to_json(boundary_keys, _MICROSECONDS)).first()[0]
            )
        literal = collection_literal(
            bounds, ArrayType(keys.schema["key"].dataType)
        ).alias("cuts")
        one_row = df.sparkSession.range(1, numPartitions=1)
        # Each sort buffers another copy of the task's rows.
        n_tasks = _estimate_task_count(df.sparkSession, n_rows * n_sorts)
        return cls(columns, one_row.select(literal), len(bounds), n_tasks)

    def add_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries less than or equal to the row's key.

        This is a binary search unrolled into one projection per bit. Spark generates code for
        projections, whereas a loop in a higher-order function is interpreted at 20x the cost. The
        scalar subquery sends the boundaries once per task instead of once per projection.
        """
        key = struct(*self.columns)
        df = df.withColumns({"_key": key, "_cuts": self.cuts.scalar(), _SLICE: lit(0)})
        for bit in reversed(range(self.n_cuts.bit_length() or 1)):
            condition = f"_key >= get(_cuts, {_SLICE} | {2**bit - 1})"
            df = df.withColumn(_SLICE, expr(f"{_SLICE} | IF({condition}, {2**bit}, 0)"))
        return df.drop("_key", "_cuts")

    def shuffle(self, sliced: DataFrame) -> DataFrame:
        """Repartition into equal ranges of adjacent slices, which hash partitioning cannot do."""
        task_id = expr(f"int(bigint({_SLICE}) * {self.n_tasks} DIV {self.n_cuts + 1})")
        return sliced.withColumn(_TASK, task_id).repartitionById(self.n_tasks, _TASK)


def _estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    n_cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return min(max(n_cores, n_rows // _USUAL_TASK_ROWS), _MAX_SLICES)


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    out: str,
    start: int = 1,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive IDs from ``start``, in ascending order of ``order_by`` with nulls first.

    ``order_by`` must uniquely identify each row. ``sample_from`` is a DataFrame with roughly the
    same keys that is cheaper to read than ``df``, such as the raw lines ``df`` is parsed from.
    """
    slicing = _Slicing.sampled(df if sample_from is None else sample_from, order_by)
    sliced = slicing.add_slice(df)
    sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(slicing.n_cuts)), initial=start - 1
    )
    offset = get(collection_literal(list(offsets), "array<bigint>"), _SLICE)
    row_no = F.row_number().over(Window.partitionBy(_SLICE, _TASK).orderBy(*order_by))
    return slicing.shuffle(sliced).withColumn(out, offset + row_no).drop(_SLICE, _TASK)


def range_partition_and_sort(
    df: DataFrame, key: str, *then_by: str, out: str
) -> tuple[DataFrame, list]:
    """Range-partition and sort by a non-null key, returning the rows and the range boundaries.

    ``out`` holds the number of boundaries less than or equal to the row's key. Rows with the same
    ``out`` value are in the same partition.
    """
    slicing = _Slicing.sampled(df, [key])
    sorted_df = slicing.shuffle(slicing.add_slice(df)).sortWithinPartitions(
        key, *then_by
    )
    bounds = slicing.cuts.select(col("cuts")[key]).first()[0]
    return sorted_df.withColumnRenamed(_SLICE, out).drop(_TASK), bounds


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into a within-slice part and a cross-slice part."""

    # Computes the local result from the ordered window over the group's rows in one slice.
    within: Callable[[WindowSpec], Column]
    # Computes the partial aggregate of those rows, given their sort key.
    summary: Callable[[Column], Column]
    # Merges the partial aggregates using the ordered window over the group's slices.
    across: Callable[[Column, WindowSpec], Column]
    # Combines the local and cross-slice results. The latter is null for a single-slice group.
    combine: Callable[[Column, Column], Column]
    # Additional partition columns that apply only to this measure.
    subgroup: tuple[str, ...] = ()

    def among(self, *columns: str) -> "Measure":
        """Return a copy of this measure that is also partitioned by ``columns``."""
        return replace(self, subgroup=columns)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> Measure:
    """Compute the cumulative sum of a non-null value in the group, including the current row."""
    return Measure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(_preceding_frame(window)),
        combine=lambda local, preceding: local + coalesce(preceding, lit(0)),
    )


def row_number() -> Measure:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> Measure:
    """Count the rows in the group."""
    return Measure(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        summary=lambda _: count("*"),
        across=lambda size, window: F.sum(size).over(_unbounded_frame(window)),
        combine=lambda local, overall: coalesce(overall, local),
    )


def group_sum(value: Column) -> Measure:
    """Sum the group's non-null values."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column) -> Measure:
    """Compute the minimum of the group's non-null values."""
    return _group_aggregate(F.min, value)


def _group_aggregate(aggregate: Callable[[Column], Column], value: Column) -> Measure:
    """Aggregate the whole group. The window is unordered so it can reuse a subgroup's sort."""
    return Measure(
        within=lambda window: aggregate(value).over(_unbounded_frame(window.orderBy())),
        summary=lambda _: aggregate(value),
        across=lambda partial, window: aggregate(partial).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, overall: coalesce(overall, local),
    )


def first_value(value: Column) -> Measure:
    """Get the value from the group's first row."""
    wrapped = struct(value.alias("value"))
    return Measure(
        within=lambda window: F.first(wrapped).over(_unbounded_frame(window)),
        summary=lambda key: min_by(wrapped, key),
        across=lambda first, window: F.first(first).over(_unbounded_frame(window)),
        combine=lambda local, overall: coalesce(overall, local)["value"],
    )


def next_value(value: Column) -> Measure:
    """Get the value from the group's next row, or null for the last row."""
    wrapped = struct(value.alias("value"))
    return Measure(
        within=lambda window: lead(wrapped).over(window),
        summary=lambda key: min_by(wrapped, key),
        across=lambda first, window: lead(first).over(window),
        combine=lambda local, following: coalesce(local, following)["value"],
    )


def previous_non_null(value: Column) -> Measure:
    """Get the last non-null value from the group's preceding rows."""
    return Measure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda key: max_by(value, when(value.isNotNull(), key)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def with_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over ordered groups with a single shuffle of ``df``.

    ``order_by`` must be unique within each group. Groups can be any size, since a large group is
    spread across many slices and tasks. Subgroup measures (see ``among``) share the same shuffle.
    """
    by_subgroup: dict[tuple[str, ...], dict[str, Measure]] = {}
    for name, measure in measures.items():
        by_subgroup.setdefault(measure.subgroup, {})[name] = measure
    slicing = _Slicing.sampled(df, [*partition_by, *order_by], len(by_subgroup))
    group_key = struct(*partition_by).alias(_GROUP)
    # Only a group that contains a boundary can span slices, so the cross-slice state is at most
    # two rows per boundary for that group, or for each of its subgroups.
    boundary_groups = slicing.cuts.select(inline("cuts")).select(group_key)
    spanning_df = df.select("*", group_key).join(
        broadcast(boundary_groups), _GROUP, "left_semi"
    )
    spanning_df = slicing.add_slice(spanning_df)
    result = slicing.shuffle(slicing.add_slice(df))
    for columns, subset in by_subgroup.items():
        key = struct(*partition_by, *columns)
        state_df = _aggregate_across_slices(
            spanning_df.withColumn(_GROUP, key), order_by, subset
        )
        window = Window.partitionBy(*partition_by, _SLICE, _TASK, *columns).orderBy(
            *order_by
        )
        result = (
            result.withColumn(_GROUP, key)
            .join(broadcast_if_small(state_df), [_GROUP, _SLICE], "left")
            .select(*result.columns, *_combine_measures(subset, window))
        )
    return result.drop(_SLICE, _TASK)


def with_serial_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Like ``with_windows``, for an order that starts with a sequence number, e.g. a line number.

    The sequence number must be non-null and shared by only a few rows per group. Each fixed range
    of numbers is then a slice of bounded size, so no count, sample or other Spark job is triggered.
    """
    if any(measure.subgroup for measure in measures.values()):
        raise ValueError("measures among subgroups need with_windows")
    slice_id = expr(f"`{order_by[0]}` DIV {_SERIALS_PER_SLICE}")
    sliced = df.withColumns({_GROUP: struct(*partition_by), _SLICE: slice_id})
    window = Window.partitionBy(_GROUP, _SLICE).orderBy(*order_by)
    state_df = _aggregate_across_slices(sliced, order_by, measures)
    joined = sliced.join(state_df, [_GROUP, _SLICE], "left")
    return joined.select(*df.columns, *_combine_measures(measures, window))


def _combine_measures(measures: dict[str, Measure], window: WindowSpec) -> list[Column]:
    return [
        measure.combine(measure.within(window), col(f"_{name}")).alias(name)
        for name, measure in measures.items()
    ]


def _aggregate_across_slices(
    sliced: DataFrame, order_by: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Compute each measure's cross-slice state per group and slice, for multi-slice groups only."""
    key = struct(*order_by)
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    return (
        sliced.groupBy(_GROUP, _SLICE)
        .agg(*(measure.summary(key).alias(name) for name, measure in measures.items()))
        .select(
            _GROUP,
            _SLICE,
            count("*").over(_unbounded_frame(slice_window)).alias("_n_pieces"),
            *(
                measure.across(col(name), slice_window).alias(f"_{name}")
                for name, measure in measures.items()
            ),
        )
        .filter("_n_pieces > 1")
        .drop("_n_pieces")
    )
