"""Runs and common prefixes against plain comparisons of all places; the texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retailflow.llm.common_prefixes import CommonPrefixes
from retailflow.llm.repeats import collapse_repeats, find_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, without those that have a smaller one."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def kept(words: list[str], runs) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_copies_at_the_distance_of_a_period():
    """A grid place in one text can equal a word of the next; only words of one text are compared."""
    for before in range(300, 460):
        words = np.concatenate([np.arange(1, before + 1), np.tile(np.arange(1000, 1040), 2)]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bounds = np.array([0, before, before + 40, before + 80])
        assert not len(find_runs(words, bounds)[0])


def test_no_rows(spark):
    assert collapse_repeats(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 50])
def test_common_prefixes(letters):
    sequence = np.random.default_rng(letters).integers(0, letters, 700)
    sequence[300:500] = sequence[100:300]
    sequence[-1] = letters
    one, two = (a.ravel() for a in np.meshgrid(np.arange(0, 700, 7), np.arange(0, 700, 3)))
    one, two = one[one != two], two[one != two]
    lengths = CommonPrefixes(sequence).lengths(one, two)
    for a, b, length in zip(one.tolist(), two.tolist(), lengths.tolist()):
        assert (sequence[a:a + length] == sequence[b:b + length]).all() and sequence[a + length] != sequence[b + length]
