"""Inverted file index with product quantisation (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

_CODEWORDS = 256
_ROWS_PER_BATCH = 2048


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (rows) to each centroid (columns)."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    nearest = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        distances = squared_distances(
            points[start : start + _ROWS_PER_BATCH], centroids
        )
        nearest.append(
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argsort(axis=1)[:, :k]
        )
    return np.concatenate(nearest)


def k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator, n_iterations: int = 8
) -> np.ndarray:
    """Fit up to `n_clusters` centroids using Lloyd's algorithm."""
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(n_iterations):
        labels = find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ model: inverted list centroids (`centres`), plus a column slice and residual codebook per subspace."""

    centres: np.ndarray
    subspaces: list[slice]
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, subspace_dim: int, seed: int
    ) -> "ProductQuantiser":
        """Train the coarse centroids on a sample, then train the codebooks on the residuals."""
        rng = np.random.default_rng(seed)
        centroids = k_means(sample, n_lists, rng)
        subsample = sample[: 32 * _CODEWORDS]
        residuals = (
            subsample - centroids[find_nearest_centroids(subsample, centroids)[:, 0]]
        )
        subspaces = [
            slice(start, start + subspace_dim)
            for start in range(0, sample.shape[1], subspace_dim)
        ]
        return cls(
            centroids,
            subspaces,
            [
                k_means(residuals[:, subspace].copy(), _CODEWORDS, rng)
                for subspace in subspaces
            ],
        )

    def sufficient_probes(
        self, sample: np.ndarray, min_cosine: float, recall: float, seed: int
    ) -> int:
        """Estimate the minimum number of probes that achieves `recall` for pairs at exactly `min_cosine`.

        Each trial rotates a sampled vector by the corresponding angle in a random direction. A pair is
        found if either vector probes the other's inverted list. More similar pairs have higher recall.
        """
        rng = np.random.default_rng(seed)
        vectors = sample[rng.integers(len(sample), size=_ROWS_PER_BATCH)]
        directions = rng.standard_normal(vectors.shape, np.float32)
        directions -= vectors * (directions * vectors).sum(axis=1, keepdims=True)
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-9
        )
        rotated = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * directions
        left_lists, right_lists = (
            find_nearest_centroids(side, self.centres, len(self.centres))
            for side in (vectors, rotated)
        )
        n_probes = (
            np.minimum(
                (left_lists == right_lists[:, :1]).argmax(axis=1),
                (right_lists == left_lists[:, :1]).argmax(axis=1),
            )
            + 1
        )
        return int(np.quantile(n_probes, recall, method="higher"))

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual PQ codes (one byte per subspace) and its L2 reconstruction error."""
        residuals = vectors - self.centres[list_ids]
        codes = np.empty((len(vectors), len(self.subspaces)), np.uint8)
        for index, (subspace, codebook) in enumerate(
            zip(self.subspaces, self.codebooks)
        ):
            codes[:, index] = find_nearest_centroids(residuals[:, subspace], codebook)[
                :, 0
            ]
            residuals[:, subspace] -= codebook[codes[:, index]]
        return codes, np.linalg.norm(residuals, axis=1)

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from one list's encoded vectors (rows) to raw queries (columns) by table lookup."""
        residuals = queries - self.centres[list_id]
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, codebook, subspace_codes in zip(
            self.subspaces, self.codebooks, codes.T
        ):
            distances += squared_distances(codebook, residuals[:, subspace]).take(
                subspace_codes, axis=0
            )
        return distances
