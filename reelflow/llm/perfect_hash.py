"""A minimal perfect hash over a set of 64-bit keys, built and probed with NumPy."""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them.

    Each level hashes the keys left over into twice as many slots; keys alone
    in their slot are settled there, the others go to the next level.  A
    key's index is the number of settled slots before its own.  Keys outside
    the set get -1 or the index of some member, so callers compare a
    fingerprint kept at that index.
    """

    def __init__(self, keys: np.ndarray, slots_per_key: float = 2.0):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            slots = max(1, int(slots_per_key * len(keys)))
            at = (mix(keys, len(self.levels)) % np.uint64(slots)).astype(np.int64)
            alone = np.bincount(at, minlength=slots) == 1
            self.levels.append((alone, (settled - 1 + np.cumsum(alone)).astype(np.int32)))
            settled += int(alone.sum())
            keys = keys[~alone[at]]

    def index(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            at = (mix(keys[left], level) % np.uint64(len(alone))).astype(np.int64)
            hit = alone[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        return out
