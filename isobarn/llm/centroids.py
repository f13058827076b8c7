"""The in-memory part of the vector index, loaded by every task: a neighbour graph over balanced cluster centroids.

All points are L2-normalized, and distances are squared Euclidean distances.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
_LLOYD_ROUNDS = 5
# Number of points compared against all centroids at a time.
_BLOCK_SIZE = 512


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids in a locality-preserving order, with an adjacency list for each."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Bisect the sample's distinct points into `num_clusters` balanced clusters, then refine them with k-means."""
        points = np.unique(sample, axis=0)
        centroids = _l2_normalize(
            np.array(
                _bisect_clusters(
                    points, min(num_clusters, len(points)), np.random.default_rng(0)
                )
            )
        )
        for _ in range(_LLOYD_ROUNDS):
            sums = centroids * 1e-3
            np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
            centroids = _l2_normalize(sums)
        # Add skip links at offsets 1, 2, 4, ... to the nearest neighbours, so any centroid is reachable in a few hops.
        num_clusters = len(centroids)
        skip_links = (
            np.arange(num_clusters)[:, None] + 2 ** np.arange(num_clusters.bit_length())
        ) % num_clusters
        return cls(
            centroids,
            np.hstack(
                [
                    _find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1),
                    skip_links,
                ]
            ),
        )

    def assign(
        self, points: np.ndarray, replicas: int, max_distance_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest clusters, sorted by distance, and a mask of those it is assigned to.

        A point is always assigned to its nearest cluster. It is replicated to clusters at most `max_distance_ratio`
        times as far, except those closer to an assigned cluster than to the point, as a query would probe both anyway.
        """
        nearest = _find_nearest_centroids(points, self.centroids, replicas)
        candidates = self.centroids[nearest]
        distances = 2 - 2 * np.einsum("nd,nrd->nr", points, candidates)
        centroid_distances = 2 - 2 * candidates @ candidates.transpose(0, 2, 1)
        assigned = distances <= max_distance_ratio * distances[:, :1]
        assigned[:, 0] = True
        for rank in range(1, nearest.shape[1]):
            assigned[:, rank] &= ~(
                assigned[:, :rank]
                & (centroid_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
        return nearest, assigned

    def search(
        self,
        query: np.ndarray,
        max_distance_ratio: float,
        cluster_sizes: np.ndarray,
        min_total_size: int,
    ) -> np.ndarray:
        """Find clusters at most `max_distance_ratio` times as far as the nearest, adding more to reach `min_total_size`.

        The beam search expands every centroid within that bound or within the beam, until none is left unexpanded.
        """
        visited = np.zeros(len(self.centroids), bool)
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, np.float32)
        expanded, to_visit = visited.copy(), np.array([0])
        while len(to_visit):
            visited[to_visit] = True
            candidates = np.append(candidates, to_visit)
            distances = np.append(
                distances, np.maximum(2 - 2 * self.centroids[to_visit] @ query, 1e-6)
            )
            order = np.argsort(distances, kind="stable")
            candidates = candidates[order]
            distances = distances[order]
            min_clusters = (
                np.cumsum(cluster_sizes[candidates]).searchsorted(min_total_size) + 1
            )
            num_selected = max(
                distances.searchsorted(max_distance_ratio * distances[0], "right"),
                min_clusters,
            )
            frontier = candidates[: max(num_selected, _BEAM_WIDTH)]
            neighbours = self.links[frontier[~expanded[frontier]]].ravel()
            expanded[frontier] = True
            to_visit = np.unique(neighbours[~visited[neighbours]])
        return candidates[:num_selected]


def _bisect_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Compute `num_clusters` centroids by bisecting k-means, placing each split so that cluster sizes stay balanced."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(_LLOYD_ROUNDS):
        order = np.argpartition(points @ direction, split_index)
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, num_clusters // 2, rng) + _bisect_clusters(
        right, num_clusters - num_clusters // 2, rng
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k, results = min(k, len(centroids)), []
    for start in range(0, len(points), _BLOCK_SIZE):
        neg_similarity = -points[start : start + _BLOCK_SIZE] @ centroids.T
        top_k = (
            neg_similarity.argmin(axis=1)[:, None]
            if k == 1
            else np.argpartition(neg_similarity, k - 1)[:, :k]
        )
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(neg_similarity, top_k, 1).argsort(), 1
            )
        )
    return np.concatenate(results)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-30)
