"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors with separate codebooks, and the code pairs form a grid of
cells. A vector is assigned to its nearest cell. Neighbor search probes every cell whose boundary
distance from the vector, summed over both subvectors, is at most ``margin``.
"""

from dataclasses import dataclass, replace

import numpy as np

from gaugebook.llm.vectors import normalize_rows

# k-means need not converge: the codebooks only guide the search, and the margin is fitted afterward.
_KMEANS_ITERATIONS = 8
_TRIAL_PAIRS = 20_000
_BRUTE_FORCE_QUERIES = 500
_BATCH_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the margin within which neighboring cells are probed."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codes: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "MultiIndex":
        """Fit an index whose margin achieves ``recall`` at cosine similarity ``threshold``.

        The target must be met both on similar pairs found in the sample by brute force and on
        synthetic pairs exactly at the threshold, which are the hardest to find and may be absent
        from the sample.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(
                _kmeans(subvectors, n_codes, rng)
                for subvectors in _split_subvectors(sample)
            )
        )
        margins = [index._margins_of_links(sample, threshold)]
        if sample.shape[1] > 1:
            margins.append(index._margins_at_threshold(sample, threshold, rng))
        return replace(
            index, margin=max(np.quantile(m, recall, method="higher") for m in margins)
        )

    def visits(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the cells to probe for them.

        The first ``len(unit_vectors)`` entries are the vectors' assigned cells.

        This is the multi-sequence algorithm, vectorized across rows. With both codebooks sorted by
        distance, each row tracks the next second code for every first code, and takes the nearest
        such pair until its distance exceeds the margin.
        """
        distances = self._gaps(unit_vectors)
        first_codes, second_codes = (
            np.argsort(dist, axis=1, kind="stable") for dist in distances
        )
        first_dists, second_dists = (np.sort(dist, axis=1) for dist in distances)
        second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = first_dists[
            :, : (first_dists <= self.margin).sum(axis=1).max()
        ].copy()
        next_second = np.zeros(frontier.shape, np.int64)
        rows, probes = np.arange(len(unit_vectors)), []
        while len(rows):
            nearest = frontier[rows].argmin(axis=1)
            within_margin = frontier[rows, nearest] <= self.margin
            rows = rows[within_margin]
            i = nearest[within_margin]
            j = next_second[rows, i]
            cells = (
                first_codes[rows, i] * len(self.codebooks[1]) + second_codes[rows, j]
            )
            probes.append((rows, cells))
            next_second[rows, i] += 1
            frontier[rows, i] = first_dists[rows, i] + second_dists[rows, j + 1]
        return tuple(map(np.concatenate, zip(*probes)))

    def is_central(
        self, unit_vectors: np.ndarray, cells: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return whether each vector is within half the threshold angle of its cell center.

        By the triangle inequality, any two such vectors in a cell have a cosine similarity above
        the threshold.
        """
        codes = divmod(cells, len(self.codebooks[1]))
        centers = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        min_cosine = np.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
        return (unit_vectors * centers).sum(axis=1) > min_cosine * np.linalg.norm(
            centers, axis=1
        )

    def _gaps(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return each subvector's distance to the boundary between its nearest code and each other.

        This is a lower bound on the distance to any neighbor assigned to the other code, regardless
        of how far away that code's center is.
        """
        boundary_distances = []
        for subvectors, codebook in zip(
            _split_subvectors(unit_vectors), self.codebooks
        ):
            distances = _distances(subvectors, codebook)
            nearest = codebook[distances.argmin(axis=1)]
            center_sq_dists = _distances(nearest, codebook) + (nearest**2).sum(
                axis=1, keepdims=True
            )
            deltas = distances - distances.min(axis=1, keepdims=True)
            boundary_distances.append(
                deltas / (2 * np.sqrt(np.maximum(center_sq_dists, np.finfo(float).eps)))
            )
        return boundary_distances

    def _codes(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_nearest_centers, _split_subvectors(unit_vectors), self.codebooks)
        )

    def _margins_of_links(self, sample: np.ndarray, threshold: float) -> np.ndarray:
        codes = self._codes(sample)
        margins = [np.zeros(1)]
        for row, query in enumerate(sample[:_BRUTE_FORCE_QUERIES]):
            neighbors = np.setdiff1d(np.flatnonzero(sample @ query >= threshold), row)
            distances = self._gaps(query[None])
            margins.append(
                sum(dist[0, code[neighbors]] for dist, code in zip(distances, codes))
            )
        return np.concatenate(margins)

    def _margins_at_threshold(
        self, sample: np.ndarray, threshold: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the margins needed to find synthetic neighbors exactly at the threshold.

        Neighbors are generated from Gaussian noise with the covariance of the sample.
        """
        variances, axes = np.linalg.eigh(np.cov(sample.T, ddof=0))
        cov_factor = np.sqrt(np.abs(variances) + np.finfo(float).eps)[:, None] * axes.T
        margins = []
        for _ in range(0, _TRIAL_PAIRS, _BATCH_ROWS):
            queries = sample[rng.integers(len(sample), size=_BATCH_ROWS)]
            noise = rng.normal(size=queries.shape) @ cov_factor
            orthogonal = normalize_rows(
                noise - queries * (noise * queries).sum(axis=1, keepdims=True)
            )
            codes = self._codes(
                threshold * queries + np.sqrt(1 - threshold**2) * orthogonal
            )
            rows = np.arange(_BATCH_ROWS)
            margins.append(
                sum(dist[rows, code] for dist, code in zip(self._gaps(queries), codes))
            )
        return np.concatenate(margins)


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=1)


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centers, minus each point's squared norm."""
    return (centers**2).sum(axis=1) - 2 * points @ centers.T


def _nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [_distances(batch, centers).argmin(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, n_codes: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``n_codes`` cluster centers, dropping empty clusters."""
    centers = points[rng.permutation(len(points))[:n_codes]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centers(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, labels, points)
        non_empty, sizes = np.unique(labels, return_counts=True)
        centers = sums[non_empty] / sizes[:, None]
    return centers
