"""Which keys occur often enough to be worth moving: a sketch of counts that never misses one.

Every key has one of many cells, chosen by its hash. Tasks send the cells of their keys, two bytes each, and a cell
counted often enough becomes one set bit. A key that occurs so often always finds its bit set; a rarer one may find it
set by others, so what passes is still counted exactly afterwards. The bits take at most 128 MB, at any number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .shipping import ship
from .word_arrays import mix

#: Cells are merged in parts of this size; a place in one fits 16 bits.
PART_CELLS = 1 << 16
MOST_CELLS = 1 << 30
#: Keys that a task holds before it hands their cells on.
HELD_KEYS = 1 << 21


def _cells(keys: np.ndarray, cells: int) -> np.ndarray:
    """Each key's cell; ``cells`` is a power of two."""
    return (mix(keys.view(np.uint64)) >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def ship_frequent_cells(table: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int, expected: int) -> str:
    """Name of the shipped bits for the keys that ``keys_of`` gives of the table's batches.

    ``least`` is how often a key must occur, ``expected`` roughly how many different keys there are.
    """
    cells = min(max(1 << (8 * expected).bit_length(), PART_CELLS), MOST_CELLS)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        cell, counts = np.unique(_cells(np.concatenate(held), cells), return_counts=True)
        cell = np.repeat(cell, np.minimum(counts, least))
        part = cell // PART_CELLS
        bounds = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        places = (cell % PART_CELLS).astype("<u2").tobytes()
        return pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]]), pa.array(
            [places[2 * a: 2 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())], ["part", "places"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                if len(keys):
                    held.append(keys)
                    size += len(keys)
                if size >= HELD_KEYS:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    def merged(group: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(group.column("places").to_pylist()), "<u2")
        bits = np.packbits(np.bincount(places, minlength=PART_CELLS) >= least, bitorder="little")
        return pa.table({"part": group.column("part").slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary())})

    parts = table.mapInArrow(sent, "part bigint, places binary").groupBy("part").applyInArrow(merged, "part bigint, bits binary")
    whole = np.zeros((cells // PART_CELLS, PART_CELLS // 8), np.uint8)
    for row in parts.toLocalIterator():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return ship(table.sparkSession, whole.ravel())


def may_be_frequent(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set in the shipped bits."""
    cell = _cells(np.ascontiguousarray(keys), 8 * len(bits))
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
