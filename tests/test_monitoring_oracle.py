"""Run-log, query-log and check-log reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from retailflow.plans import monitoring_queries as mq
from retailflow.plans import monitoring_sql as S

from .compare import assert_same, duck

CASES = [
    ("run_history", mq.run_history, S.RUN_HISTORY_SQL),
    ("query_perf_report", mq.query_perf_report, S.QUERY_PERF_REPORT_SQL),
    ("task_run_summary", mq.task_run_summary, S.TASK_RUN_SUMMARY_SQL),
    ("warehouse_daily_usage", mq.warehouse_daily_usage, S.WAREHOUSE_DAILY_USAGE_SQL),
    ("slowest_queries_per_database", mq.slowest_queries_per_database, S.SLOWEST_QUERIES_PER_DATABASE_SQL),
    ("check_log_listing", mq.check_log_listing, S.CHECK_LOG_LISTING_SQL),
    ("check_failure_trend", mq.check_failure_trend, S.CHECK_FAILURE_TREND_SQL),
    ("dq_dashboard", mq.dq_dashboard, S.DQ_DASHBOARD_SQL),
    ("pipeline_incidents", mq.pipeline_incidents, S.PIPELINE_INCIDENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)
