"""Sketches against the full shingle sets; the texts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from retailflow.llm.fingerprints import add_sketches, merge_sketches


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_empty_table(spark):
    table = add_sketches(spark.createDataFrame([], "g int, text string"))
    assert table.count() == 0 and merge_sketches(table, ["g"]).count() == 0
