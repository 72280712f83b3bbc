"""Tables of a bounded size that every executor reads as a memory-mapped file."""

from __future__ import annotations

import os
import tempfile
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ship(spark: SparkSession, table: np.ndarray) -> str:
    """Send an array to all executors, also those that start later; gives the name for ``shipped``."""
    file, path = tempfile.mkstemp(prefix="table-", suffix=".npy")
    with os.fdopen(file, "wb") as out:
        np.save(out, table)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=1)
def shipped(name: str) -> np.ndarray:
    """The array of this name, page by page from the executor's disk."""
    return np.load(SparkFiles.get(name), mmap_mode="r")


def least_frequent_shipped(table: DataFrame, count: str, most: int) -> int:
    """The count from which on the table has at most ``most`` rows.

    Rows are counted by the size of their counts, in steps of about an eighth, so only a few hundred sums are collected
    and no task gathers the most frequent rows of all others.
    """
    step = F.floor(F.log2(F.greatest(F.col(count), F.lit(1))) * 6)
    steps = table.groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min(count).alias("least")).orderBy(F.desc("step")).collect()
    least, rows = 1 << 62, 0
    for s in steps:
        rows += s["rows"]
        if rows > most:
            break
        least = s["least"]
    return least
