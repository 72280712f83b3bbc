"""Wavelet matrix: a sequence of small numbers that tells how often each occurs before any position."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A row of bits with the number of ones before every 64th, so that a rank reads one word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(counts.sum())

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        at, rest = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[at] + np.bitwise_count(self.words[at] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletMatrix:
    """One row of bits for each binary digit, highest first; each row is in the order that the digits before it sort."""

    def __init__(self, values: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            ones = (values >> digit) & 1 == 1
            self.rows.append((digit, _Bits(ones)))
            if digit:
                values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each position."""
        start = np.zeros(1, np.int64)
        for digit, bits in self.rows:
            start_ones, end_ones = bits.ones(start), bits.ones(ends)
            if value >> digit & 1:
                start, ends = bits.zeros + start_ones, bits.zeros + end_ones
            else:
                start, ends = start - start_ones, ends - end_ones
        return ends - start
