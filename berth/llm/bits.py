"""Bit positions in arrays of unsigned 64-bit numbers."""

from __future__ import annotations

import numpy as np


def bit_length(x: np.ndarray) -> np.ndarray:
    """How many bits each number needs; 0 for zero."""
    most, shift = int(x.max(initial=0)).bit_length(), 1
    while shift < most:
        x = x | (x >> np.uint64(shift))
        shift *= 2
    return np.bitwise_count(x)
