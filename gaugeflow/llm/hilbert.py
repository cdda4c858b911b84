"""Compute Hilbert curve indices using the method of Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates in [0, 2**bits). Consecutive cells share a face."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_bit_set, lower_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each key bit is the parity of the bits read so far.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
