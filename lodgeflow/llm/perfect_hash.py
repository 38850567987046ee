"""Minimal perfect hash of whole-number keys, built and queried with numpy."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different pseudorandom permutation of the 64-bit numbers for each seed."""
    h = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Maps n different keys to the slots 0 to n - 1.

    Keys that are alone at their bit of the first level are settled there; the others
    go on to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, packed: np.ndarray):
        self.sizes, self.packed = sizes, packed
        self.bits = np.unpackbits(packed, count=int(sizes.sum())).astype(bool)
        self.rank = np.append(0, np.cumsum(self.bits))

    @staticmethod
    def of(keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return PerfectHash(np.array(sizes, np.int64), np.packbits(np.concatenate(levels or [np.zeros(0, bool)])))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or a slot of another key, for keys that were not built in."""
        out, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            settled = self.bits[at]
            out[open_[settled]] = self.rank[at[settled]]
            open_, base = open_[~settled], base + int(size)
        return out
