"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

_AXES = 10
_BITS = 6
_MAX_SHIFT = 0.25


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2**bits``.

    The coordinates of a row must fit in 63 bits in total.
    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.astype(np.int64)
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    for bit in bit_masks:
        for axis in axes:
            is_set = axis & bit > 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(points), np.int64)
    for bit in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit, bit - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis ^ flip_mask) >> level & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own projection and shifted grid.

    Neighbors separated by a cell boundary on one curve are likely to stay close on another.
    """

    center: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> "Curves":
        """Generate random orthogonal projections, scaled to spread the sample over the grid."""
        rng = np.random.default_rng(seed)
        shape = (n_curves, sample.shape[1], min(_AXES, sample.shape[1]))
        projections = np.linalg.qr(rng.normal(size=shape))[0]
        std = (sample @ projections).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, 1, shape[2]))
        return cls(sample.mean(axis=0), projections / np.where(std > 0, std, 1), shifts)

    def keys(self, points: np.ndarray) -> list[np.ndarray]:
        """Return the Hilbert indices of the points, as one array per curve."""
        # tanh maps a normal distribution to a roughly uniform one and bounds outliers.
        normalized = 0.5 + 0.5 * np.tanh(
            0.85 * (points - self.center) @ self.projections
        )
        grids = (normalized + self.shifts) / (1 + _MAX_SHIFT) * (1 << _BITS)
        return [hilbert_keys(grid, _BITS) for grid in grids]
