"""Compute point-in-time snapshots of the syllable table for many timestamps (moments).

A full copy of the table per moment would be a Cartesian product. Instead, each syllable version is
returned once, with the range of moments at which it is valid. To avoid a range join, edits and
moments are sorted into one timeline and each edit is tagged with the number of preceding moments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rimeforge.operators.ordering import (
    previous_non_null,
    next_value,
    row_number,
    with_windows,
)
from rimeforge.plans.edits import get_valid_edits
from rimeforge.schemas import SYLLABLE_VALUES
from rimeforge.sources.scratch import materialize


def get_syllables_at_moments(
    syllables: DataFrame, edits: DataFrame, moments: DataFrame
) -> DataFrame:
    """Return each version valid at some moment, with ``first_moment``, ``last_moment`` and a count.

    The first column of ``moments`` holds timezone-naive UTC timestamps. Nulls and duplicates are
    dropped. A snapshot includes edits made at or before its moment. The rows whose range includes
    a given moment exactly match the result of ``edits.get_syllables_as_of`` for that moment.
    """
    moments = (
        moments.select(moments[0].cast("timestamp_ntz").alias("at")).dropna().distinct()
    )
    moments = materialize(moments, "moments")
    null_timestamp = lit(None).cast("timestamp_ntz")
    start_position = moments.select(
        _timeline_position(lit(0), null_timestamp, F.min("at"))
    ).scalar()
    end_position = moments.select(
        _timeline_position(count("*"), F.max("at"), null_timestamp)
    ).scalar()

    base_versions = syllables.select(
        "syllable_id", struct(*SYLLABLE_VALUES).alias("row")
    )
    versions = _with_timeline_position(edits, moments).unionByName(
        base_versions, allowMissingColumns=True
    )
    versions = with_windows(
        versions,
        ["syllable_id"],
        ["at", "edit_id"],
        next=next_value(struct("progress")),
    )
    valid_from = coalesce("progress", start_position)
    valid_to = when(isnull("next"), end_position).otherwise(col("next.progress"))
    return (
        versions.withColumns({"since": valid_from, "until": valid_to})
        .filter("row IS NOT NULL AND until.n_passed > since.n_passed")
        .selectExpr(
            "syllable_id",
            "row.*",
            "edit_id AS last_edit_id",
            "since.coming AS first_moment",
            "until.latest AS last_moment",
            "until.n_passed - since.n_passed AS n_moments",
        )
    )


def _timeline_position(
    n_passed: Column, previous_moment: Column, next_moment: Column
) -> Column:
    """Build a struct of the number of elapsed moments, the previous moment and the next moment."""
    n_passed = n_passed.cast("bigint")
    return struct(
        n_passed.alias("n_passed"),
        previous_moment.alias("latest"),
        next_moment.alias("coming"),
    )


def _with_timeline_position(edits: DataFrame, moments: DataFrame) -> DataFrame:
    """Return each valid edit with the timeline position just before it, as ``progress``.

    ``progress`` is null if no moment precedes the edit.
    """
    numbered_moments = with_windows(
        moments, [], ["at"], number=row_number(), next=next_value(col("at"))
    )
    position = _timeline_position(col("number"), col("at"), col("next")).alias("passed")
    valid_edits = get_valid_edits(edits).distinct().withColumnRenamed("edited_at", "at")
    timeline = valid_edits.unionByName(
        numbered_moments.select("at", position), allowMissingColumns=True
    )
    timeline = materialize(
        timeline.withColumn("is_moment", isnotnull("passed")), "timeline"
    )
    order_by = ["at", "is_moment", "edit_id"]
    forward_filled = with_windows(
        timeline, [], order_by, progress=previous_non_null(col("passed"))
    )
    return materialize(
        forward_filled.filter("NOT is_moment").drop("passed", "is_moment"),
        "placed-edits",
    )
