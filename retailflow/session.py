"""Spark session settings the jobs are written for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution with
# skew splitting and partition coalescing, and Arrow for the few pandas steps.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "retailflow",
                  extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime (SQL) settings to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A task that sorts so many rows of sales stays well under half a gigabyte.
ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to shuffle ``rows`` to: as many as the session does, and more for many rows."""
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), -(-rows // ROWS_PER_TASK))


@contextmanager
def shuffling_to(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Within it the session shuffles to ``tasks``. It holds for what runs there, not for what is only described there."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(tasks))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
