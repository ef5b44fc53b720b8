"""Positions of grid points on a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """The curve position of each point of an (n, d) array of integers below ``2 ** bits``; ``d * bits`` is at most 63.

    Neighbours on the curve are neighbours in space, so a run of the curve
    covers a compact box in every dimension.
    """
    n, d = points.shape
    if d * bits > 63:
        raise ValueError("d * bits must be at most 63")
    axes = [points[:, i].astype(np.int64) for i in range(d)]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(d):
            upper = (axes[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, d):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(n, np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(n, np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> level) & 1)
    return index
