"""Cluster upper spellers into two groups by their usage across divisions.

Uses k-means with k=2. Two clusters are separated by a hyperplane, so the model has five parameters,
and a single aggregation yields both its score and the next hyperplane. It is initialized from the
best split on a single division rather than from random centroids, and it sums in decimal
arithmetic, so the result is deterministic regardless of how the input is partitioned.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    min_by,
    posexplode,
    when,
)

from rimeforge.functions.constants import collection_literal
from rimeforge.phonology import DIVISIONS
from rimeforge.sources.scratch import materialize

_SHARES = [f"s{number}" for number in range(1, len(DIVISIONS) + 1)]
_EXACT = "decimal(18, 15)"
_PLANE = "struct<normal: array<double>, offset: double>"


@dataclass(frozen=True)
class _Hyperplane:
    """A decision boundary. A point ``x`` is above it if ``normal · x > offset``."""

    normal: tuple[float, ...]
    offset: float


@dataclass(frozen=True)
class _Split:
    """A hyperplane with the point count and centroid of each non-empty side."""

    plane: _Hyperplane
    sides: list[tuple[int, np.ndarray]]

    def gain(self) -> float:
        """Return the negative within-cluster sum of squares, up to an additive constant."""
        return sum(size * centroid @ centroid for size, centroid in self.sides)

    def bisector(self) -> _Hyperplane:
        """Return the hyperplane that assigns each point to its nearest centroid."""
        if len(self.sides) < 2:
            return self.plane
        (_, below), (_, above) = self.sides
        return _Hyperplane(tuple(above - below), (above @ above - below @ below) / 2)


def cluster_upper_spellers(syllables: DataFrame) -> DataFrame:
    """Return each upper speller with its usage share per division and ``cluster_no`` (1 or 2)."""
    n_uses = count("*")
    profiles = (
        syllables.filter(col("upper_speller").isNotNull())
        .groupBy("upper_speller")
        .agg(
            n_uses.alias("n_uses"),
            *(
                (count_if(col("division_no") == division_no) / n_uses).alias(share)
                for division_no, share in enumerate(_SHARES, 1)
            ),
        )
    )
    profiles = materialize(profiles, "speller-profiles")
    is_above = _is_above(collection_literal(asdict(_fit_two_means(profiles)), _PLANE))
    first_is_above = profiles.agg(min_by(is_above, "upper_speller")).scalar()
    return profiles.withColumn(
        "cluster_no", when(is_above == first_is_above, 1).otherwise(2)
    )


def _fit_two_means(points: DataFrame) -> _Hyperplane:
    axes = np.eye(len(_SHARES))
    candidates = [
        _Hyperplane(tuple(axis), tenths / 10) for axis in axes for tenths in range(10)
    ]
    best_split = max(_measure(points, candidates), key=_Split.gain)
    # The loop terminates because the gain strictly increases and the number of splits is finite.
    while True:
        (next_split,) = _measure(points, [best_split.bisector()])
        if next_split.gain() <= best_split.gain():
            return best_split.plane
        best_split = next_split


def _is_above(plane: Column) -> Column:
    dot_product = sum(
        col(share) * plane["normal"][i] for i, share in enumerate(_SHARES)
    )
    return dot_product > plane["offset"]


def _measure(points: DataFrame, planes: list[_Hyperplane]) -> list[_Split]:
    """Evaluate each hyperplane's split in a single job that collects up to two rows per plane."""
    planes_literal = collection_literal(
        [asdict(plane) for plane in planes], f"array<{_PLANE}>"
    )
    mean = array(*(avg(col(share).cast(_EXACT)) for share in _SHARES))
    cluster_stats = (
        points.select(*_SHARES, posexplode(planes_literal).alias("plane_no", "plane"))
        .groupBy("plane_no", _is_above(col("plane")))
        .agg(count("*"), mean.cast("array<double>"))
        .collect()
    )
    splits = [_Split(plane, []) for plane in planes]
    for plane_no, _, size, centroid in sorted(cluster_stats):
        splits[plane_no].sides.append((size, np.array(centroid)))
    return splits
