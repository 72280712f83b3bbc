"""Cuts and forms against a regular expression on the same texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from retailflow.llm.fill_in_middle import  move_middles
from retailflow.llm.wavelet import WaveletMatrix


def expected(doc_id, text, pattern):
    text = text or ""
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i: 8 * i + 8], 16) for i in range(4))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_empty_table(spark):
    assert move_middles(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_ranks():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, ends = WaveletMatrix(values, 3), np.arange(1001)
    for value in range(8):
        assert (matrix.rank(value, ends) == np.concatenate([[0], np.cumsum(values == value)])).all()
