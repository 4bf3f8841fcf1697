"""Shifted Hilbert curves over random projections of vectors."""

from typing import NamedTuple

import numpy as np

_AXES = 12
_BITS = 5
# Maximum offset of a curve's grid from the mean of the data, in standard deviations.
_MAX_SHIFT = 0.25


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given coordinates along the first axis of ``cells``.

    This is a vectorised version of the algorithm in Skilling, *Programming the Hilbert curve* (2004).
    """
    axes = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    parity = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            keys = keys << 1 | parity
    return keys


class Curves(NamedTuple):
    """A set of locality-preserving Hilbert curves, each with its own random projection and grid."""

    directions: np.ndarray
    origins: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate ``num_curves`` random curves, scaled so that ``sample`` fills their grids evenly."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        bases = np.linalg.qr(rng.normal(size=(num_curves, max(dim, _AXES), _AXES))).Q[
            :, :dim
        ]
        directions = bases.transpose(1, 2, 0).reshape(dim, _AXES * num_curves)
        projected = sample @ directions
        stds = np.maximum(projected.std(axis=0), 1e-9)
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, _AXES * num_curves)
        return cls(directions / stds, projected.mean(axis=0) / stds + shifts)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys as an array of shape ``(num_points, num_curves)``."""
        # Approximate the normal CDF so that points are spread roughly evenly across cells.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * np.nan_to_num(points @ self.directions - self.origins)
        )
        cells = np.minimum(quantiles * (1 << _BITS), (1 << _BITS) - 1).astype(np.uint8)
        return compute_hilbert_keys(
            cells.reshape(len(points), _AXES, -1).transpose(1, 0, 2), _BITS
        )
