"""Hashes of any substring of a byte array in constant time, vectorised.

The sum of (random 64-bit value of byte i) x B^i modulo 2^64 over a prefix makes the hash of a substring the
difference of two prefixes, moved back to position 0 by the inverse power of B.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the hash's entropy over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SubstringHash:
    """``hash_of(starts, ends)`` for one byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * _powers_of(_BASE, n)[:n], out=self._prefix[1:])
        self._back = _powers_of(pow(_BASE, -1, 2**64), n + 1)

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._back[starts])

    def sliding(self, count: int, width: int) -> np.ndarray:
        """Hashes of the substrings of ``width`` bytes that start at 0 to ``count`` - 1."""
        return mix((self._prefix[width:width + count] - self._prefix[:count]) * self._back[:count])
