"""Run-log, query-log and check-log queries as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality, runs
from ..sources.storage import Store, scratch_root
from ..sources.tables import read_table

# Default clocks of the reports.
RUN_HISTORY_NOW = dt.datetime(2025, 12, 31, 12, 0, 0)
QUERY_LOG_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_DATABASE = "retail_platform"


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_history(read_table(spark, data_dir, "pipeline_runs"), RUN_HISTORY_NOW)


def capture_run_errors(store: Store, run_log: DataFrame) -> DataFrame:
    """Append error rows for failed runs not yet captured; returns the whole error table."""
    current = store.read_all("run_errors")
    store.write(runs.new_error_rows(run_log, current), "run_errors")
    return store.read_all("run_errors")


def run_error_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_run_errors(Store(spark, scratch_root(spark, "run-errors")), read_table(spark, data_dir, "pipeline_runs"))


def query_perf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.query_perf_report(read_table(spark, data_dir, "query_history"), DEFAULT_DATABASE, QUERY_LOG_NOW)


def task_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.task_run_summary(read_table(spark, data_dir, "pipeline_runs"))


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.task_duration_percentiles(read_table(spark, data_dir, "pipeline_runs"))


def warehouse_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.warehouse_daily_usage(read_table(spark, data_dir, "query_history"))


def slowest_queries_per_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.slowest_queries_per_database(read_table(spark, data_dir, "query_history"), QUERY_LOG_NOW)


def dq_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_dashboard(read_table(spark, data_dir, "check_history"))


def check_log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_log_listing(read_table(spark, data_dir, "check_history"))


def check_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_failure_trend(read_table(spark, data_dir, "check_history"))


def pipeline_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each pipeline task was down: from its first failed run to the next success."""
    return runs.incidents(read_table(spark, data_dir, "pipeline_runs"))
