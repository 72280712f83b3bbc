"""Reports over the task run log and the warehouse query log.

All are single-pass aggregates or filters. Per-group top-k uses ``row_number() <= k``,
which Spark plans with a window group limit: each task keeps only its local top k
per group before the shuffle, so a database holding most queries stays cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import boundaries_crossed, seconds_between
from .keys import assign_surrogate_keys

# Scheduled run interval, in seconds; runs longer than this overrun the schedule.
SCHEDULE_SECONDS = 300

ERROR_COLUMNS = ["error_id", "run_id", "pipeline_name", "task_name", "error_code", "error_message", "occurred_at"]


def run_history(runs: DataFrame, now: dt.datetime, n: int = 10, hours: int = 24) -> DataFrame:
    since = F.lit(now - dt.timedelta(hours=hours)).cast("timestamp_ntz")
    recent = runs.where(F.col("started_at") >= since)
    top = recent.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
    duration = F.when(F.col("ended_at").isNotNull(),
                      boundaries_crossed("SECOND", F.col("started_at"), F.col("ended_at")))
    return top.select("run_id", "pipeline_name", "task_name", "status", "started_at", "ended_at",
                      duration.cast("bigint").alias("duration_seconds"), "error_message")


def failed_run_errors(runs: DataFrame) -> DataFrame:
    """Error rows (without ``error_id``) of the failed runs."""
    return runs.where(F.col("status") == "FAILED").select(
        "run_id", "pipeline_name", "task_name", "error_code", "error_message",
        F.coalesce("ended_at", "started_at").cast("timestamp_ntz").alias("occurred_at"))


def new_error_rows(runs: DataFrame, errors: DataFrame | None) -> DataFrame:
    """Error rows for failed runs not yet in ``errors``, with fresh ``error_id`` values."""
    fresh = failed_run_errors(runs)
    if errors is not None:
        fresh = fresh.join(errors.select("run_id"), "run_id", "left_anti")
    existing = None if errors is None else errors.select("run_id", "error_id")
    keys = assign_surrogate_keys(fresh, ["run_id"], "error_id", existing).where(F.col("is_new")).drop("is_new")
    return fresh.join(keys, "run_id").select(*ERROR_COLUMNS)


def query_perf_report(queries: DataFrame, db: str, now: dt.datetime, days: int = 7) -> DataFrame:
    since = F.lit(now - dt.timedelta(days=days)).cast("timestamp_ntz")
    return queries.where((F.col("database_name") == db) & (F.col("start_time") >= since)).select(
        "query_id", "user_name", "warehouse_name", (F.col("total_elapsed_time") / 1000.0).alias("elapsed_sec"),
        "bytes_scanned", "rows_produced", "start_time")


def task_run_summary(runs: DataFrame) -> DataFrame:
    dur = F.when(F.col("ended_at").isNotNull(), seconds_between(F.col("started_at"), F.col("ended_at")))
    g = runs.groupBy("pipeline_name", "task_name", F.to_date("started_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
        F.avg(dur).alias("avg_duration_sec"),
        F.sum("rows_processed").cast("bigint").alias("rows_processed"),
    )
    return g.select("pipeline_name", "task_name", "run_date", "runs", "succeeded", "failed", "skipped",
                    F.round(F.col("failed") / F.col("runs"), 4).alias("failure_rate"), "avg_duration_sec",
                    "rows_processed")


def task_duration_percentiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95 (rank error at most runs / ``accuracy``) of successful run times."""
    ok = runs.where((F.col("status") == "SUCCEEDED") & F.col("ended_at").isNotNull()).select(
        "pipeline_name", "task_name", seconds_between(F.col("started_at"), F.col("ended_at")).alias("d"))
    g = ok.groupBy("pipeline_name", "task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("d", [0.5, 0.95], accuracy).alias("_p"),
        F.count_if(F.col("d") > SCHEDULE_SECONDS).alias("over_budget"),
    )
    return g.select("pipeline_name", "task_name", "runs", F.col("_p")[0].cast("double").alias("p50_sec"),
                    F.col("_p")[1].cast("double").alias("p95_sec"), "over_budget")


def warehouse_daily_usage(queries: DataFrame) -> DataFrame:
    return queries.groupBy("warehouse_name", F.to_date("start_time").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.countDistinct("user_name").alias("users"),
        (F.sum("total_elapsed_time") / 1000.0).alias("elapsed_sec"),
        F.sum("bytes_scanned").cast("bigint").alias("bytes_scanned"),
        F.sum("rows_produced").cast("bigint").alias("rows_produced"),
    )


def slowest_queries_per_database(queries: DataFrame, now: dt.datetime, k: int = 20, days: int = 7) -> DataFrame:
    since = F.lit(now - dt.timedelta(days=days)).cast("timestamp_ntz")
    recent = queries.where(F.col("database_name").isNotNull() & (F.col("start_time") >= since))
    w = Window.partitionBy("database_name").orderBy(F.col("total_elapsed_time").desc(), F.col("query_id").asc())
    ranked = recent.withColumn("rank_in_database", F.row_number().over(w)).where(F.col("rank_in_database") <= k)
    return ranked.select("database_name", "query_id", "user_name", "warehouse_name", "total_elapsed_time",
                         "bytes_scanned", "start_time", F.col("rank_in_database").cast("int"))


def incidents(runs: DataFrame) -> DataFrame:
    """Failed runs of each task from the first one to the next success, which ends the incident.

    A failed run belongs to the incident after as many successes as came before it. Successes are counted per day first
    and then within the day, so a task's whole history never has to be sorted in one place.
    """
    task = ["pipeline_name", "task_name"]
    known = runs.where(F.col("status").isin("FAILED", "SUCCEEDED")).withColumn("day", F.to_date("started_at"))
    good = (F.col("status") == "SUCCEEDED").cast("bigint")
    days = known.groupBy(*task, "day").agg(F.sum(good).alias("of_day"))
    earlier = Window.partitionBy(*task).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*task, "day", F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*task, "day").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("before", F.coalesce(F.sum(good).over(within), F.lit(0))).join(days, [*task, "day"])
    failed = F.col("status") == "FAILED"
    first = F.min(F.when(failed, F.struct("started_at", "run_id")))
    ended = F.max(F.when(~failed, F.coalesce("ended_at", "started_at")))
    grouped = placed.groupBy(*task, (F.col("earlier") + F.col("before")).alias("successes")).agg(
        first.alias("first"), F.count_if(failed).alias("failed_runs"), ended.alias("recovered_at"))
    return grouped.where("failed_runs > 0").select(
        *task, F.col("first.run_id").alias("first_run_id"), F.col("first.started_at").alias("opened_at"), "recovered_at", "failed_runs")
