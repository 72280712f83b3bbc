"""Structured Streaming jobs of the classic track.

Every job reads a landing folder as a file stream with a checkpoint and does its work
in ``foreachBatch``. Batch ``N`` writes its results as version ``N + 1`` of each table,
computed from version ``N`` (the state after the previous committed batch). If the job
dies after writing and before the checkpoint commits, the replayed batch finds its
version already complete and leaves it, so a replay never applies a change twice.
The clock stamped on rows comes from the batch's data, so a replay also writes the
same values. With no new file there is no batch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cdc
from ..operators.dimensions import dim_customer, dim_product
from ..operators.facts import fact_sales
from ..operators.runs import new_error_rows
from ..plans.classic_jobs import load_raw_job
from ..plans.classic_star import CALENDAR_END, CALENDAR_START
from ..sources.classic_feed import CSV_OPTIONS, CSV_SCHEMA, FIELD_NAMES, csv_lines, number_csv_lines
from ..sources.storage import BucketedTable, Store, materialize

# How often the scheduled jobs wake up.
SCHEDULE = {"processingTime": "5 minutes"}

# Spark's file source forgets files a week older than the newest one: it would skip files that arrive
# late and take touched ones again. This keeps every path it has taken, in the stream's own log.
KEEP_ALL_FILES = {"maxFileAge": "36500d"}

# Files of one batch together; each batch has a fixed cost of several jobs.
BATCH_BYTES = 1 << 30

CHANGE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in FIELD_NAMES]
    + [T.StructField("cdc_action", T.StringType()), T.StructField("is_update", T.BooleanType()),
       T.StructField("row_id", T.StringType()), T.StructField("change_seq", T.LongType()),
       T.StructField("changed_at", T.TimestampNTZType())]
)

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("pipeline_name", T.StringType()),
    T.StructField("task_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows_processed", T.LongType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()), T.StructField("duration_seconds", T.LongType()),
    T.StructField("query_id", T.StringType()), T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


# Spark looks up a batch's files again before it reads them, by default with a task for each of up to 10,000 files.
LISTING_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")


def _run(stream: DataFrame, on_batch, checkpoint: str, trigger: dict | None) -> None:
    conf, (listing, tasks) = stream.sparkSession.conf, LISTING_TASKS
    before = conf.get(listing)
    # The file source reads this setting for every batch.
    conf.set(listing, tasks)
    try:
        q = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or SCHEDULE)).start())
        q.awaitTermination()
    finally:
        conf.set(listing, before)


def daily_rollup(fact: DataFrame) -> DataFrame:
    """Revenue, profit and number of fact rows per ``date_sk`` (NULL dates form one row)."""
    return fact.groupBy("date_sk").agg(F.sum("sales_amount").cast("decimal(28,2)").alias("revenue"),
                                       F.sum("profit_amount").cast("decimal(28,2)").alias("profit"),
                                       F.count(F.lit(1)).alias("fact_rows"))


def refresh_daily(daily: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Take the removed fact rows off their dates and add the new ones; a date left without rows goes."""
    sums = ["revenue", "profit", "fact_rows"]
    less = daily_rollup(removed).select("date_sk", *((-F.col(c)).alias(c) for c in sums))
    parts = daily.unionByName(less).unionByName(daily_rollup(added))
    totals = parts.groupBy("date_sk").agg(*(F.sum(c).cast(daily.schema[c].dataType).alias(c) for c in sums))
    return totals.where(F.col("fact_rows") > 0)


# Hash buckets of order_id for staging and the fact; size so one bucket holds a few hundred MB.
DEFAULT_BUCKETS = 64


def staging_table(store: Store, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(store, "stg_sales", "order_id", buckets)


def fact_table(store: Store, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(store, "fact_sales", "order_id", buckets)


# Every so many batches the positions of all orders are written together, so that a batch reads no more folders.
COMPACT_EVERY = 64


def applied_changes(store: Store, version: int) -> DataFrame | None:
    """(``order_id``, ``_rank``) of the changes applied before ``version``, deletes included; the greatest rank counts."""
    first = (version - 1) // COMPACT_EVERY * COMPACT_EVERY
    parts = [store.read("applied_changes", v) for v in range(first, version) if store.exists("applied_changes", v)]
    return reduce(DataFrame.unionByName, parts) if parts else None


def store_applied(store: Store, net: DataFrame, before: DataFrame | None, version: int) -> None:
    """Append the batch's own positions, or now and then write those of all orders."""
    own = net.select("order_id", "_rank")
    if version % COMPACT_EVERY == 0 and before is not None:
        own = own.unionByName(before).groupBy("order_id").agg(F.max("_rank").alias("_rank"))
    store.write(own, "applied_changes", version, read_back=False)


def start_change_stream(spark: SparkSession, changes_dir: str, store: Store, checkpoint: str,
                        trigger: dict | None = None, refresh_star: bool = False,
                        buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge change files landing in ``changes_dir`` into ``stg_sales`` (and the star, if asked).

    ``store`` must hold version 0 of the bucketed ``stg_sales`` (and, with ``refresh_star``,
    of ``dim_customer``, ``dim_product``, ``dim_region``, the bucketed ``fact_sales`` and
    ``daily_revenue``). A batch takes the waiting files in arrival order, up to ``BATCH_BYTES``, since each batch
    rewrites nearly all buckets. Files are taken whole, so the two halves of an update, which always land in one
    file, never split across batches. A file may arrive late: an order keeps the last change applied to it, deletes included, and older ones are passed over.
    A batch rewrites only the order-id buckets its changes touch.
    """
    stream = spark.readStream.schema(CHANGE_SCHEMA).options(**KEEP_ALL_FILES).option("maxBytesPerTrigger", BATCH_BYTES).parquet(changes_dir)
    stg_table = staging_table(store, buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.exists("cdc_offset", version):
            return
        batch = materialize(batch)
        if not stg_table.exists(version):
            merge_batch(batch, batch_id)
        # The position moves on only after everything it stands for is stored.
        position = batch.select("change_seq")
        if store.exists("cdc_offset", batch_id):
            position = position.unionByName(store.read("cdc_offset", batch_id))
        store.write(position.agg(F.max("change_seq").alias("change_seq")), "cdc_offset", version)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest = batch.agg(F.max("changed_at")).first()[0]
        now = latest or dt.datetime(1970, 1, 1)
        before = applied_changes(store, version)
        net = materialize(cdc.newer_than_applied(cdc.net_changes(cdc.staged_changes(batch, now)), before))
        store_applied(store, net, before, version)
        # At most one row per bucket comes back to the driver.
        touched = [r[0] for r in net.select(stg_table.bucket_of().alias("b")).distinct().collect()]
        prev = stg_table.read(batch_id, touched)
        merged = materialize(cdc.merge_changes(prev, net))
        if refresh_star:
            refresh_star_tables(store, stg_table, merged, net, touched, batch_id, now, buckets)
        stg_table.write(merged, version, touched, previous=batch_id)

    _run(stream, on_batch, checkpoint, trigger)


def refresh_star_tables(store: Store, stg_table: BucketedTable, merged: DataFrame, net: DataFrame,
                        touched: list[int], batch_id: int, now: dt.datetime, buckets: int) -> None:
    """Rebuild dimensions from the merged staging and replace the fact rows of the batch's orders.

    Only the touched order-id buckets of the fact are rewritten. The dimensions are
    recomputed from all of staging, since a customer's attributes span all its rows.
    """
    version = batch_id + 1
    # Touched buckets come whole from the merge; every other bucket is as it was.
    stg = stg_table.read(batch_id).where(~stg_table.bucket_of().isin(touched)).unionByName(merged)
    dc = store.write(dim_customer(stg, now, existing=store.read("dim_customer", batch_id)), "dim_customer", version)
    dp = store.write(dim_product(stg, now, existing=store.read("dim_product", batch_id)), "dim_product", version)
    dr = store.read("dim_region", 0)
    keys = net.select("order_id").distinct()
    ft = fact_table(store, buckets)
    old_part = ft.read(batch_id, touched)
    removed = old_part.join(keys, "order_id", "left_semi")
    added = fact_sales(merged.join(keys, "order_id", "left_semi"), dc, dp, dr, CALENDAR_START, CALENDAR_END)
    new_part = materialize(old_part.join(keys, "order_id", "left_anti").unionByName(added))
    ft.write(new_part, version, touched, previous=batch_id)
    daily = store.read("daily_revenue", batch_id)
    store.write(refresh_daily(daily, removed, new_part.join(keys, "order_id", "left_semi")), "daily_revenue", version)


def start_file_ingest(spark: SparkSession, landing_dir: str, store: Store, checkpoint: str,
                      trigger: dict | None = None, bytes_per_batch: int | None = BATCH_BYTES) -> None:
    """Load each new CSV file of ``landing_dir``, compressed or not, into ``raw_sales`` once, rejects into ``raw_rejects``.

    A batch takes waiting files up to ``bytes_per_batch``, so the number of batches follows the amount of data and not
    the number of files.

    The stream's checkpoint remembers every file path it has taken and ``load_log`` every file loaded, so a
    restart, a replayed batch or a touched file loads nothing twice; source files stay in place.
    """
    limit = {} if bytes_per_batch is None else {"maxBytesPerTrigger": bytes_per_batch}
    scan = spark.readStream.schema(CSV_SCHEMA).options(**KEEP_ALL_FILES, **CSV_OPTIONS, **limit).csv(landing_dir)
    _run(csv_lines(scan), lambda batch, _: load_raw_job(store, number_csv_lines(batch)), checkpoint, trigger)


def load_archive(spark: SparkSession, landing_dir: str, store: Store, checkpoint: str) -> None:
    """Load all files that wait in ``landing_dir`` in one batch run, then stop.

    ``start_file_ingest`` with the same checkpoint goes on from there and doesn't read these files again.
    """
    start_file_ingest(spark, landing_dir, store, checkpoint, {"availableNow": True}, bytes_per_batch=None)


def start_run_error_capture(spark: SparkSession, runs_dir: str, store: Store, checkpoint: str,
                            trigger: dict | None = None) -> None:
    """Copy failed runs from run-log files landing in ``runs_dir`` into ``run_errors``, each run once."""
    stream = spark.readStream.schema(RUN_SCHEMA).options(**KEEP_ALL_FILES).option("maxFilesPerTrigger", 1).parquet(runs_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.exists("run_errors", batch_id):
            return
        current = store.read_all("run_errors")
        store.write(new_error_rows(batch, current), "run_errors", batch_id)

    _run(stream, on_batch, checkpoint, trigger)

