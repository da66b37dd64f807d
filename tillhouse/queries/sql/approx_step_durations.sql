-- open: p50_seconds, p95_seconds
SELECT step_name, count(*) AS run_count, max(date_diff('microsecond', start_ts, end_ts)) / 1e6 AS max_seconds
FROM etl_step_run WHERE status = 'SUCCESS' AND end_ts >= start_ts GROUP BY step_name
