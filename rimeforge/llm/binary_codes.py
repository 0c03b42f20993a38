"""Binary vector codes from iterative quantisation (ITQ), indexed by multi-index hashing.

ITQ (Gong and Lazebnik, 2011) projects centred vectors onto their principal components and learns
the rotation that minimises their distance to the vertices of a hypercube, so that each sign is a
balanced bit. Longer codes concatenate rotations learned from different random initialisations.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) keeps one hash table per code substring.
Codes whose Hamming distance is less than the number of tables must collide in at least one table,
and most codes at a slightly greater distance do too.
"""

import math
from dataclasses import dataclass

import numpy as np

from rimeforge.llm.arrays import normalize_rows

_PROJECTION_DIMS = 64
# A rotation has converged when an iteration improves the objective by at most this fraction.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_TABLES = 64
_N_TRIAL_PAIRS = 8192
# Each table has about 2**_EXTRA_BITS buckets per vector, which keeps random collisions rare.
_EXTRA_BITS = 4


@dataclass(frozen=True)
class HammingIndex:
    """A learned binary encoding, with its hash table layout and Hamming search radius."""

    centre: np.ndarray
    projection: np.ndarray
    n_tables: int
    table_bits: int
    radius: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector as a row of booleans."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return the bucket key of each code in each hash table."""
        substrings = bits.reshape(len(bits), self.n_tables, self.table_bits)
        return substrings @ (1 << np.arange(self.table_bits))

    def are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of codes within the Hamming radius."""
        dot_products = (2 * left.astype(np.float32) - 1) @ (
            2 * right.astype(np.float32) - 1
        ).T
        return left.shape[1] - dot_products <= 2 * self.radius


def fit_index(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float
) -> HammingIndex:
    """Learn codes from a sample of unit vectors and size the hash tables for ``n_vectors``.

    Tables are added until they reach the target ``recall`` on trial pairs, which are generated
    from the sample with cosine similarity exactly ``threshold``. If 64 tables are not enough, the
    substrings are shortened. In the worst case all vectors share one bucket, which is slow but
    misses no pairs.
    """
    rng = np.random.default_rng(0)
    trial_pairs = _generate_trial_pairs(sample, threshold, rng)
    centre = sample.mean(axis=0)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_PROJECTION_DIMS:]
    reduced = (centred @ components).astype(np.float32)

    projection = np.empty((len(centre), 0))
    bit_diffs = np.empty((_N_TRIAL_PAIRS, 0), bool)
    for table_bits in range(n_vectors.bit_length() + _EXTRA_BITS, -1, -1):
        is_retrieved = np.zeros(_N_TRIAL_PAIRS, bool)
        for n_tables in range(1, _MAX_TABLES + 1):
            n_bits = n_tables * table_bits
            while projection.shape[1] < n_bits:
                new_axes = components @ learn_rotation(reduced, rng)
                left_bits, right_bits = (
                    (vectors - centre) @ new_axes > 0 for vectors in trial_pairs
                )
                projection = np.hstack([projection, new_axes])
                bit_diffs = np.hstack([bit_diffs, left_bits ^ right_bits])
            is_retrieved |= ~bit_diffs[:, n_bits - table_bits : n_bits].any(axis=1)
            if is_retrieved.mean() >= recall:
                radius = math.ceil(1.5 * bit_diffs[:, :n_bits].sum(axis=1).max())
                return HammingIndex(
                    centre, projection[:, :n_bits], n_tables, table_bits, radius
                )
    raise ValueError(f"recall must be at most 1, not {recall}")


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating quantisation and Procrustes steps."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2, points.dtype))[
        0
    ]
    objective = 0
    while True:
        u, singular_values, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
        prev_objective = objective
        objective = singular_values.sum()
        if objective - prev_objective <= _CONVERGENCE_TOLERANCE * objective:
            return rotation


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the given cosine similarity.

    Each pair is a sampled vector and a copy rotated roughly towards another sampled vector.
    """
    anchors, targets = (
        sample[rng.integers(len(sample), size=_N_TRIAL_PAIRS)] for _ in range(2)
    )
    targets = targets + 0.01 * normalize_rows(rng.standard_normal(targets.shape))
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
