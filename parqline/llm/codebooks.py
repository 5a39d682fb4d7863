"""Codebooks for an inverted multi-index. Each cell is a pair of centroids, one for each half of a vector."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12
_VECTORS_PER_BATCH = 2048


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per vector half. Centroid pair (i, j) maps to cell `i * len(first) + j`."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return Codebooks(
            *(
                _k_means(half, min(num_centroids, len(sample)))
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) ** 2

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.first
        ) + _find_nearest_centroids(second, self.second)

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield cell IDs in ascending order of total squared distance to their two centroids.

        Sorting each half's centroids by distance gives a grid whose distances increase along rows and
        columns. A min-heap tracks the search frontier, so yielding the first t cells takes O(t log t).
        """
        distances = self.half_distances(vector)
        rows, columns = (half.argsort(kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        size = len(rows)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * size + columns[column]
            if column + 1 < size:
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def half_distances(self, vector: np.ndarray) -> list[np.ndarray]:
        halves = zip(np.array_split(vector, 2), (self.first, self.second))
        return [np.square(centroids - half).sum(axis=1) for half, centroids in halves]

    def entries_before(
        self, vector: np.ndarray, cells: np.ndarray, cell_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum number of entries a search for `vector` scans before reaching each of `cells`."""
        distances = np.add.outer(*self.half_distances(vector)).ravel()
        return (distances <= distances[cells, None]) @ cell_sizes - cell_sizes[cells]


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _VECTORS_PER_BATCH + 1)
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm with the first vectors as initial centroids. Assumes `vectors` is in random order."""
    centroids = vectors[:num_centroids].copy()
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, vectors)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
