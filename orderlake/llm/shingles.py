"""Hashed word n-grams of whole texts."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
# Random but fixed odd multipliers, and one random number per byte.
_RANDOM = np.random.default_rng(20).integers(0, 2**63, 300, np.uint64) * np.uint64(2) + np.uint64(1)
BYTES, ORDER = _RANDOM[:256], _RANDOM[256:]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sets of hashed n-grams of ``words`` words.

    Words are what lies between ASCII white space; A-Z count as a-z. A text
    with fewer words is one n-gram; one without words has none.
    """

    def __init__(self, words: int):
        self.words, self.powers, self.inverse = words, np.ones(0, np.uint64), np.ones(0, np.uint64)

    def _reach(self, length: int) -> None:
        base, size = int(BYTES[0]), 1 << max(16, length.bit_length())
        factors = np.repeat(np.array([[base], [pow(base, -1, 2**64)]], np.uint64), size, axis=1)
        factors[:, 0] = 1
        self.powers, self.inverse = np.cumprod(factors, axis=1, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes. All words are hashed at once, from running sums over the bytes."""
        raw = np.frombuffer((text or "").encode(), np.uint8)
        if len(raw) > len(self.powers):
            self._reach(len(raw))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[raw], [True]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTES[LOWER[raw]] * self.powers[: len(raw)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        n = min(self.words, len(hashes))
        count = len(hashes) - n + 1
        return np.unique(mixed(sum((hashes[i : i + count] * ORDER[i] for i in range(n)), ORDER[40 + (n == self.words)])))
