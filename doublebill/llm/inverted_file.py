"""Inverted file (IVF) coarse quantizer for vector search: k-means centroids and selection of the lists to probe."""

import math
from dataclasses import dataclass

import numpy as np

from doublebill.llm.arrays import lengths_to_offsets, group_indices_by_key

# Use LISTS_PER_ROOT * sqrt(n_vectors) lists, capped so that there are at least SAMPLES_PER_LIST samples per list.
LISTS_PER_ROOT, SAMPLES_PER_LIST = 4, 32
KMEANS_ITERATIONS = 6
# A list's best score is estimated as this many standard deviations above its centroid's score.
EXPECTED_DEVIATIONS = 2.0
# Approximate number of pairwise distances computed per batch.
WORK_LIMIT = 1 << 20


def fit_centroids(sample: np.ndarray, n_vectors: int) -> np.ndarray:
    """Fit centroids for ``n_vectors`` vectors from a possibly empty sample. Similar centroids tend to be adjacent."""
    n_lists = min(
        round(LISTS_PER_ROOT * math.sqrt(n_vectors)), len(sample) // SAMPLES_PER_LIST
    )
    if n_lists < 2:
        return sample.sum(axis=0, keepdims=True) / max(len(sample), 1)
    centroids = _kmeans(sample, n_lists)
    return centroids[
        np.argsort(
            find_nearest_centroids(centroids, _kmeans(centroids, math.isqrt(n_lists))),
            kind="stable",
        )
    ]


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batch_size = max(WORK_LIMIT // len(centroids), 1)
    score_batches = (
        vectors[i : i + batch_size] @ centroids.T - half_sq_norms
        for i in range(0, len(vectors), batch_size)
    )
    return np.concatenate([scores.argmax(axis=1) for scores in score_batches])


@dataclass(frozen=True)
class InvertedLists:
    """Inverted list statistics for vectors of the same dimension.

    For each list, stores the centroid, the vector count, the RMS and maximum distance from the centroid, and the
    maximum vector norm.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def rank(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per query, list indices by descending expected best score and an upper bound on each list's scores.

        Both account for norm as well as direction, so a dispersed list of high-norm vectors can outrank a closer one.
        """
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        centroid_scores = queries @ self.centroids.T
        upper_bounds = np.where(
            self.sizes > 0,
            np.minimum(centroid_scores + norms * self.radii, norms * self.longest),
            -np.inf,
        )
        expected_scores = (
            centroid_scores
            + norms * self.spreads * EXPECTED_DEVIATIONS / math.sqrt(queries.shape[1])
        )
        return (
            np.argsort(
                -np.minimum(expected_scores, upper_bounds), axis=1, kind="stable"
            ),
            upper_bounds,
        )

    def probe(
        self, queries: np.ndarray, thresholds: np.ndarray, n_probes: int, min_rows: int
    ) -> np.ndarray:
        """Return a boolean mask of the lists to probe for each query.

        Selects the top ``n_probes`` lists, or more if needed to cover ``min_rows`` vectors, then prunes lists whose
        upper bound is below the query's score threshold.
        """
        order, upper_bounds = self.rank(queries)
        sizes = self.sizes[order]
        probe_mask = np.zeros(order.shape, bool)
        is_candidate = (np.arange(len(self.sizes)) < n_probes) | (
            sizes.cumsum(axis=1) - sizes < min_rows
        )
        np.put_along_axis(probe_mask, order, is_candidate & (sizes > 0), axis=1)
        return probe_mask & (upper_bounds >= thresholds[:, None])

    def shards(self, rows_per_shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's first shard index and shard count. Small lists share a shard; large lists span several."""
        return lengths_to_offsets(self.sizes)[:-1] // rows_per_shard, np.maximum(
            self.sizes // rows_per_shard, 1
        )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from distinct points. Empty clusters are dropped."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.default_rng(0).permutation(len(unique_points))[:n_clusters]
    ]
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.array(
            [
                points[indices].mean(axis=0)
                for _, indices in group_indices_by_key(
                    find_nearest_centroids(points, centroids)
                )
            ]
        )
    return centroids
