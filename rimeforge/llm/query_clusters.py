"""A clustered index of query vectors that avoids comparing each passage with every query.

Queries are clustered with spherical k-means. Each passage probes only the clusters whose centroids
are nearest by cosine similarity, and every dot product that meets the threshold is a match.
"""

import math
from dataclasses import dataclass

import numpy as np

from rimeforge.llm.arrays import normalize_rows

_QUERIES_PER_CLUSTER = 64
# Clustering stops when the mean query-to-centroid cosine similarity improves by less than this.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class QueryClusters:
    """Centroids (``centres``) with each cluster's query indices (``numbers``) and ``vectors``."""

    centres: np.ndarray
    numbers: list[np.ndarray]
    vectors: list[np.ndarray]
    n_probes: int

    @classmethod
    def of(
        cls, queries: np.ndarray, indices: np.ndarray, n_probes: int
    ) -> "QueryClusters":
        """Cluster the queries at ``indices``, using a single cluster if all would be probed."""
        normalized = normalize_rows(queries[indices])
        n_clusters = math.ceil(len(indices) / _QUERIES_PER_CLUSTER)
        if n_clusters <= n_probes:
            return cls(np.zeros_like(queries[:1]), [indices], [queries[indices]], 1)
        centroids = np.random.default_rng(0).choice(
            normalized, n_clusters, replace=False
        )
        score = -np.inf
        while True:
            cosines = normalized @ centroids.T
            labels, prev_score, score = (
                cosines.argmax(axis=1),
                score,
                cosines.max(axis=1).mean(),
            )
            if score - prev_score < _CONVERGENCE_TOLERANCE:
                clusters = [indices[labels == label] for label in range(n_clusters)]
                return cls(
                    centroids, clusters, [queries[ids] for ids in clusters], n_probes
                )
            centroids = normalize_rows(
                (labels == np.arange(n_clusters)[:, None]) @ normalized
            )

    def search(self, passages: np.ndarray, min_product: float) -> np.ndarray:
        """Return passage and query indices of probed pairs with dot product >= ``min_product``."""
        similarity = passages @ self.centres.T
        row_indices = np.arange(len(passages))
        probe_mask = np.zeros(similarity.shape[::-1], bool)
        for _ in range(self.n_probes):
            nearest = similarity.argmax(axis=1)
            probe_mask[nearest, row_indices], similarity[row_indices, nearest] = (
                True,
                -np.inf,
            )
        matches = []
        candidates_by_cluster = map(np.flatnonzero, probe_mask)
        for candidates, indices, vectors in zip(
            candidates_by_cluster, self.numbers, self.vectors
        ):
            hits = np.flatnonzero(passages[candidates] @ vectors.T >= min_product)
            passage_pos, query_pos = np.divmod(hits, len(indices))
            matches.append((candidates[passage_pos], indices[query_pos]))
        return np.concatenate(matches, axis=1)
