"""Hilbert curve indexing, in which points with consecutive keys are neighbours in space."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``. Coordinates must be integers below ``2 ** bits``.

    Uses the transposition method from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.astype(np.int64, order="C")
    if bits * len(axes) > 63:
        raise ValueError("a key holds at most 63 bits")
    bit_masks = [1 << shift for shift in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    gray_code = np.bitwise_xor.accumulate(axes)
    reflection = np.zeros(len(points), np.int64)
    for mask in bit_masks:
        reflection ^= np.where(gray_code[-1] & mask, mask - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in gray_code ^ reflection:
            keys = keys << 1 | axis >> bit & 1
    return keys
