"""Removing passages that an earlier document already has: windows of 13 words, counted twice.

First every partition fills a count-min sketch, two rows of cells, and the sketches are merged cell by
cell. What is counted for a window is its anchor, the four-word piece with the smallest hash: equal
windows have equal anchors, so the sketch can overestimate in how many texts a window occurs, never
underestimate it, and neighbouring windows of one text mostly share one count. Then only windows whose
estimate is two or more are grouped exactly, by 64-bit hash, to find the smallest document id of each.

Within a batch of documents only the smallest id of a window competes with other batches, so a
passage that a third of all documents share adds one row per batch to its group.

Cells grow with the text up to ``MOST_CELLS`` a row; beyond that more windows are grouped exactly,
with the same result.

Defined results: a null text, or one without words, stays as it is with no words; a null id counts as
larger than any other; rows with the same id don't remove windows from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import named, packed, row_schema, unpacked
from .shipping import ship, shipped
from .word_arrays import SPACED_WORD, Words, mix, word_slices

WINDOW = 13
PIECE = 4
ROWS = 2
#: A part of a row is merged by itself; a place in it fits 16 bits.
PART_CELLS = 1 << 16
MOST_CELLS = 1 << 29
#: Anchors that a task holds before it hands its sketch on.
HELD_ANCHORS = 1 << 22
_LAST_ID = (1 << 63) - 1


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word and hash of every window, and the hash of its anchor."""
    starts, hashes = words.windows(WINDOW)
    least = np.full(len(words.hash), np.iinfo(np.uint64).max)
    at, pieces = words.windows(PIECE)
    least[at] = pieces
    # Of the ten pieces in a window: the smallest of 2, 4 and 8 in a row, then of two overlapping eights.
    for step in (1, 2, 4, 2):
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
    return starts, hashes, least[starts] if len(starts) else np.empty(0, np.uint64)


def _cells(anchors: np.ndarray, row: int, width: int) -> np.ndarray:
    spread = mix(anchors + np.uint64(row + 1))
    return ((spread >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)


def _repeated_cells(texts: DataFrame, width: int) -> np.ndarray:
    """The merged sketch as bits: for each row and cell, whether it was counted twice or more."""
    parts = -(-width // PART_CELLS)

    def sketch(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchors = np.concatenate(held)
        for row in range(ROWS):
            cells, counts = np.unique(_cells(anchors, row, width), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2)).astype(np.int64)
            part = cells // PART_CELLS
            bounds = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            places = (cells % PART_CELLS).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[bounds[:-1]] + row * parts),
                 pa.array([places[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["part", "places"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in word_slices(batch.column(0), SPACED_WORD):
                starts, _, anchors = _anchors(words)
                if len(anchors):
                    text = words.text[starts]
                    held.append(anchors[np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]])
                    size += len(held[-1])
                if size >= HELD_ANCHORS:
                    yield from sketch(held)
                    held, size = [], 0
        if held:
            yield from sketch(held)

    def merged(group: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(group.column("places").to_pylist()), "<u2")
        bits = np.packbits(np.bincount(places, minlength=PART_CELLS) > 1, bitorder="little")
        return pa.table({"part": group.column("part").slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary())})

    sketches = texts.select("text").mapInArrow(counted, "part bigint, places binary")
    whole = np.zeros((ROWS * parts, PART_CELLS // 8), np.uint8)
    for row in sketches.groupBy("part").applyInArrow(merged, "part bigint, bits binary").toLocalIterator():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.reshape(ROWS, -1)


def _maybe_repeated(anchors: np.ndarray, sketch: np.ndarray, width: int) -> np.ndarray:
    """Whether the sketch counts each anchor twice or more."""
    if not len(anchors):
        return np.empty(0, bool)
    change = np.r_[True, anchors[1:] != anchors[:-1]]
    distinct = anchors[change]
    repeated = np.ones(len(distinct), bool)
    for row in range(ROWS):
        cells = _cells(distinct, row, width).astype(np.int64)
        repeated &= (sketch[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return repeated[np.cumsum(change) - 1]


def _candidates(texts: DataFrame, sketch_name: str, width: int) -> DataFrame:
    """Windows that may be repeated, once per document id; ``settled`` if the batch has a smaller id with the window."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            sketch, pairs = shipped(sketch_name), []
            for words in word_slices(batch.column("text"), SPACED_WORD):
                starts, hashes, anchors = _anchors(words)
                maybe = _maybe_repeated(anchors, sketch, width)
                pairs.append((hashes[maybe].view(np.int64), ids[words.row + words.text[starts[maybe]]]))
            if not pairs:
                continue
            window, owner = (np.concatenate(p) for p in zip(*pairs))
            order = np.lexsort((owner, window))
            window, owner = window[order], owner[order]
            new = np.r_[True, window[1:] != window[:-1]][: len(window)]
            distinct = new | np.r_[True, owner[1:] != owner[:-1]][: len(window)]
            yield pa.RecordBatch.from_arrays([pa.array(window[distinct]), pa.array(owner[distinct]), pa.array(~new[distinct])],
                                             ["window", "id", "settled"])

    return texts.select("id", "text").mapInArrow(found, "window bigint, id bigint, settled boolean")


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by single spaces.

    A word goes if any window around it also starts in a document with a smaller id. Columns of the
    three names are replaced.
    """
    spark = documents.sparkSession
    work = packed(documents, id=doc_id, text=text).withColumn("id", F.coalesce(F.col("id").cast("bigint"), F.lit(_LAST_ID)))
    size = work.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(max(size // 8, PART_CELLS), MOST_CELLS)
    candidates = _candidates(work, ship(spark, _repeated_cells(work, width)), width)
    # A settled row needs no comparison; its own id keeps it out of the window's group.
    group = Window.partitionBy("window", F.when(F.col("settled"), F.col("id")))
    later = candidates.withColumn("first", F.min("id").over(group)).where(F.col("settled") | (F.col("first") < F.col("id")))
    removed = later.groupBy("id").agg(F.collect_list("window").alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            column = batch.column("text")
            for words in word_slices(column, SPACED_WORD):
                starts, hashes = words.windows(WINDOW)
                bounds = np.searchsorted(words.text[starts], np.arange(words.texts + 1))
                for t in range(words.texts):
                    own = (column[words.row + t].as_py() or "").encode("utf-8").split()
                    gone = batch.column("removed")[words.row + t]
                    lost = 0
                    if gone.is_valid:
                        within = slice(bounds[t], bounds[t + 1])
                        repeated = np.isin(hashes[within].view(np.int64), gone.values.to_numpy())
                        edges = np.zeros(len(own) + 1, np.int64)
                        at = starts[within][repeated] - words.first[t]
                        edges[at] += 1
                        np.subtract.at(edges, at + WINDOW, 1)
                        left = np.cumsum(edges)[:-1] <= 0
                        lost = len(own) - int(left.sum())
                        own = list(compress(own, left.tolist()))
                    n_words.append(len(own) + lost)
                    n_removed.append(lost)
                    kept.append(b" ".join(own).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    schema = row_schema(work, "n_words bigint, n_removed bigint, kept_text string")
    joined = work.join(removed, "id", "left").select("row", "text", "removed")
    return unpacked(joined.mapInArrow(cut, schema), "n_words", "n_removed", "kept_text")
