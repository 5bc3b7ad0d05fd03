"""Hashes of many byte spans at once, the same on every machine."""

from __future__ import annotations

import numpy as np

_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's bits over all of its places."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `data[start:end]`, from one running sum over all bytes.

    Byte i adds a random value times the i-th power of a constant. A span's part of the sum
    times the inverse power of its start does not depend on where the span stands.
    """
    if len(_powers[0]) <= len(data):
        for i, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(len(data) * 5 // 4 + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers[0][: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])
