"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector has its own codebook, and a cell is a pair of centroids. A query's distance to a
centroid is their negated inner product, so its distance to a cell is the sum of two table lookups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 15


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(distinct)[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(distinct, centroids)
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in distinct.T],
            axis=1,
        )
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / counts.clip(1), centroids)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Cell ``i * len(back) + j`` pairs ``front[i]`` with ``back[j]``."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        return cls(*(_fit_kmeans(half, n_centroids) for half in np.hsplit(sample, 2)))

    @property
    def width(self) -> int:
        return 2 * self.front.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = np.hsplit(vectors, 2)
        return _find_nearest_centroids(front, self.front) * len(
            self.back
        ) + _find_nearest_centroids(back, self.back)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.split(query, 2)
        return -(self.front @ front), -(self.back @ back)

    def distances(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the distance matrix, with one row per cell and one column per query."""
        (front, back), (rows, columns) = np.hsplit(queries, 2), np.divmod(
            cells, len(self.back)
        )
        return -(self.front @ front.T)[rows] - (self.back @ back.T)[columns]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by increasing distance. The heap holds only the frontier: one cell per visited front centroid."""
        distances = self.half_distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
