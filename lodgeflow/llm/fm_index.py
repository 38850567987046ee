"""FM-index over a sequence of whole numbers, built and searched with numpy.

The index finds where phrases occur by backward search: the suffixes that begin with a
phrase form one range of the suffix order, and each further number to the left narrows
it by two rank queries on a wavelet matrix. Positions come from a sample of the suffix
order, reached by stepping left.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(text)
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = rank[step:] + 1
        both = rank * (n + 1) + after
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.append(0, both[order][1:] != both[order][:-1]))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of ``text``, whose numbers lie between 1 and ``largest``."""

    def __init__(self, text: np.ndarray, largest: int):
        text = np.append(text, 0)  # the one smallest number ends the text
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        self.bits = range(int(largest).bit_length() - 1, -1, -1)
        self.ones, self.zeros, level = [], [], self.last
        for bit in self.bits:
            one = (level >> bit & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(one)))
            self.zeros.append(self.size - int(one.sum()))
            level = np.concatenate([level[~one], level[one]])
        numbers = np.arange(largest + 2)
        self.before = np.searchsorted(np.sort(text), numbers)
        self.base = self._down(numbers[:-1], np.zeros(largest + 1, np.int64))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.samples = np.append(0, np.cumsum(sampled)), order[sampled]

    def _down(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            at = np.where(number >> bit & 1, zeros + ones[at], at - ones[at])
        return at

    def step(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where in the suffix order ``number`` followed by what precedes row ``at`` would begin."""
        return self.before[number] + self._down(number, at) - self.base[number]

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 row of each phrase in the suffix order; phrases are rows, padded on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            number = phrases[on, lengths[on] - back]
            low[on], high[on] = self.step(number, low[on]), self.step(number, high[on])
        return low, high

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase row, position in the text) of every occurrence of every phrase."""
        low, high = self.ranges(phrases, lengths)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        place, walked = np.zeros(len(row), np.int64), np.arange(len(row))
        for steps in range(SAMPLE_EVERY + 1):
            here = self.sampled[row + 1] > self.sampled[row]
            place[walked[here]] = self.samples[self.sampled[row[here]]] + steps
            row, walked = row[~here], walked[~here]
            if not len(row):
                break
            row = self.step(self.last[row], row)
        return phrase, place
