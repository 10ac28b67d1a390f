"""Shifted Hilbert curves over random projections of vectors.

Points that are close on a Hilbert curve are close in space. The converse fails where the curve crosses the boundary of
a large cell, so each curve has its own projection and shift (Liao, Lopez and Leutenegger, 2001).
"""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
# Half-width of the grid in standard deviations. The grid centre is shifted by up to ``_MAX_SHIFT``.
_COORDINATE_RANGE = 3.0
_MAX_SHIFT = 0.5


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords``, which holds one coordinate below ``2 ** bits`` per axis.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """Per-curve affine transforms, ``vector @ projection + shift``, that map vectors into the unit cube."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> "Curves":
        """Generate random orthogonal projections, centred on ``sample`` and scaled by its standard deviation."""
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        projections = np.linalg.qr(
            rng.normal(
                size=(num_curves, len(mean), min(num_axes, len(mean), _KEY_BITS))
            )
        ).Q
        projections /= 2 * _COORDINATE_RANGE * ((sample - mean).std() or 1.0)
        offsets = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, projections[:, 0].shape) / (
            2 * _COORDINATE_RANGE
        )
        return cls(projections, 0.5 + offsets - mean @ projections)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per vector and one column per curve. Outliers are clipped to the grid."""
        bits = min(_KEY_BITS // self.shifts.shape[1], 31)
        grids = (
            (vectors @ projection + shift) * 2**bits
            for projection, shift in zip(self.projections, self.shifts)
        )
        return np.stack(
            [hilbert_keys(np.clip(grid, 0, 2**bits - 1), bits) for grid in grids],
            axis=1,
        )
