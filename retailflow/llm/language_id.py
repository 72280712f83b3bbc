"""Language of texts from hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is bound into one vector: the
first letter's vector rotated by two places, times the second's rotated by one, times the third's.
The sum over a text's runs is its profile, the sum over a language's texts that language's prototype,
and a text gets the language whose prototype has the largest cosine with its profile. What all
prototypes have in common is taken off both sides first.

Defined results: a null text, or one without any letter, is ``und`` with score 0; so is every text if
there is nothing to learn from; equal cosines go to the first language by the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import named, packed, row_schema, unpacked
from .pretokens import text_slices

DIMENSIONS = 1024
#: Letter classes: 1 to 26 for a to z, the rest shared out among all other letters, 0 for everything else.
CLASSES = 64
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of each code point."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    points = np.arange(0x110000)
    classes = np.where(letters, 27 + points * 7919 % 104729 % (CLASSES - 27), 0).astype(np.uint8)
    classes[ord("a"): ord("z") + 1] = np.arange(1, 27)
    return classes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """The vectors of each class, rotated by 2, 1 and 0 places."""
    letters = np.random.default_rng(8).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return np.stack([np.roll(letters, shift, axis=1) for shift in (2, 1, 0)])


def bound(runs: np.ndarray) -> np.ndarray:
    """The vector of each run of three letters."""
    first, second, third = _letter_vectors()
    return first[runs // CLASSES ** 2] * second[runs // CLASSES % CLASSES] * third[runs % CLASSES]


def letter_runs(text: str) -> np.ndarray:
    """The runs of three letters of a text; everything between two words counts as one blank."""
    letters = _letter_classes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")].astype(np.int64)
    letters = letters[np.r_[True, (letters[1:] > 0) | (letters[:-1] > 0)]]
    if not letters.any():
        return np.empty(0, np.int64)
    return (letters[:-2] * CLASSES + letters[1:-1]) * CLASSES + letters[2:]


def train_prototypes(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each language, from all labelled texts; rows without a language are left out."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, at = batch.column("language").to_pylist(), 0
            for texts in text_slices(batch.column("text")):
                for own in texts:
                    total = totals.setdefault(languages[at], np.zeros(CLASSES ** 3, np.int64))
                    runs, counts = np.unique(letter_runs(own), return_counts=True)
                    total[runs] += counts
                    at += 1
        for name, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(total[some])],
                                             ["language", "run", "n"])

    texts = labelled.select(named(language).alias("language"), named(text).alias("text")).where("language IS NOT NULL")
    counts = texts.mapInArrow(counted, "language string, run bigint, n bigint").groupBy("language", "run").agg(F.sum("n").alias("n"))
    sums: dict[str, np.ndarray] = {}
    # At most one row for each language and run of letters.
    found = counts.toArrow()
    names = np.array(found.column("language").to_pylist(), object)
    for name in sorted(set(names)):
        own = np.flatnonzero(names == name)
        runs, n = found.column("run").to_numpy()[own], found.column("n").to_numpy()[own]
        total = np.zeros(DIMENSIONS)
        for part in range(0, len(runs), 1 << 14):
            total += n[part: part + (1 << 14)] @ bound(runs[part: part + (1 << 14)]).astype(np.float64)
        if total.any():
            sums[name] = total / np.linalg.norm(total)
    return sums


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the cosine if it is positive; columns of these names are replaced."""
    names = [*prototypes]
    whole = np.array([*prototypes.values()]).reshape(len(names), DIMENSIONS)
    common = whole.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    centred = whole - common
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-12)

    def closest(own: str) -> tuple[str, float]:
        runs, counts = np.unique(letter_runs(own), return_counts=True)
        if not len(runs) or not names:
            return UNKNOWN, 0.0
        profile = np.zeros(DIMENSIONS)
        for part in range(0, len(runs), 1 << 14):
            profile += counts[part: part + (1 << 14)].astype(np.float32) @ bound(runs[part: part + (1 << 14)]).astype(np.float32)
        profile = profile / max(np.linalg.norm(profile), 1e-12) - common
        cosines = centred @ (profile / max(np.linalg.norm(profile), 1e-12))
        best = int(np.argmax(cosines))
        return names[best], min(max(float(cosines[best]), 0.0), 1.0)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(own) for texts in text_slices(batch.column("text")) for own in texts]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["row", "lang_pred", "score"])

    work = packed(documents, text=text)
    return unpacked(work.mapInArrow(identified, row_schema(work, "lang_pred string, score double")), "lang_pred", "score")
