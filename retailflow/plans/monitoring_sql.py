"""Independent DuckDB SQL for the run-log, query-log and check-log reports, used by the tests as an oracle.

Each statement runs over ``pipeline_runs``, ``query_history`` or ``check_history`` registered
as views under those names, with the same default clocks as the queries.
"""

RUN_HISTORY_SQL = """
SELECT run_id, pipeline_name, task_name, status, started_at, ended_at,
       CASE WHEN ended_at IS NOT NULL THEN
         CAST(date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) AS BIGINT) END
         AS duration_seconds,
       error_message
FROM pipeline_runs
WHERE started_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 24 HOUR
ORDER BY started_at DESC, run_id DESC LIMIT 10
"""

QUERY_PERF_REPORT_SQL = """
SELECT query_id, user_name, warehouse_name, CAST(total_elapsed_time / 1000.0 AS DOUBLE) AS elapsed_sec, bytes_scanned,
       rows_produced, start_time
FROM query_history
WHERE database_name = 'retail_platform' AND start_time >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
"""

TASK_RUN_SUMMARY_SQL = """
SELECT pipeline_name, task_name, CAST(started_at AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'SKIPPED') AS BIGINT) AS skipped,
       CAST(round(count(*) FILTER (WHERE status = 'FAILED') / count(*), 4) AS DOUBLE) AS failure_rate,
       CAST(avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS DOUBLE) AS avg_duration_sec,
       CAST(sum(rows_processed) AS BIGINT) AS rows_processed
FROM pipeline_runs GROUP BY 1, 2, 3
"""

WAREHOUSE_DAILY_USAGE_SQL = """
SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, CAST(count(*) AS BIGINT) AS queries,
       CAST(count(DISTINCT user_name) AS BIGINT) AS users, CAST(sum(total_elapsed_time) / 1000.0 AS DOUBLE) AS elapsed_sec,
       CAST(sum(bytes_scanned) AS BIGINT) AS bytes_scanned, CAST(sum(rows_produced) AS BIGINT) AS rows_produced
FROM query_history GROUP BY 1, 2
"""

SLOWEST_QUERIES_PER_DATABASE_SQL = """
SELECT database_name, query_id, user_name, warehouse_name, total_elapsed_time, bytes_scanned, start_time,
       CAST(rank_in_database AS INTEGER) AS rank_in_database
FROM (
  SELECT *, row_number() OVER (PARTITION BY database_name ORDER BY total_elapsed_time DESC, query_id) AS rank_in_database
  FROM query_history
  WHERE database_name IS NOT NULL AND start_time >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
) WHERE rank_in_database <= 20
"""

CHECK_LOG_LISTING_SQL = """
SELECT check_id, check_name, table_name, status, rows_checked, rows_failed, CAST(failure_rate * 100 AS DOUBLE) AS failure_pct,
       threshold, run_timestamp, comments
FROM check_history
"""

CHECK_FAILURE_TREND_SQL = """
SELECT check_name, CAST(date_trunc('month', run_timestamp) AS DATE) AS month, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failures,
       CAST(round(100.0 * count(*) FILTER (WHERE status = 'FAIL') / count(*), 2) AS DOUBLE) AS fail_pct,
       max(rows_failed) AS max_rows_failed
FROM check_history GROUP BY 1, 2
"""

DQ_DASHBOARD_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS check_count, string_agg(check_name, ', ' ORDER BY check_name) AS checks
FROM check_history
WHERE CAST(run_timestamp AS DATE) = (SELECT CAST(max(run_timestamp) AS DATE) FROM check_history)
GROUP BY status
"""

PIPELINE_INCIDENTS_SQL = """
WITH placed AS (
  SELECT *, count(*) FILTER (status = 'SUCCEEDED') OVER (
    PARTITION BY pipeline_name, task_name ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes
  FROM pipeline_runs
)
SELECT pipeline_name, task_name, arg_min(run_id, (started_at, run_id)) FILTER (status = 'FAILED') AS first_run_id,
  min(started_at) FILTER (status = 'FAILED') AS opened_at,
  max(coalesce(ended_at, started_at)) FILTER (status = 'SUCCEEDED') AS recovered_at, count(*) FILTER (status = 'FAILED') AS failed_runs
FROM placed GROUP BY pipeline_name, task_name, successes HAVING count(*) FILTER (status = 'FAILED') > 0
"""
