SELECT batch_id, job_name, status, date_diff('microsecond', start_ts, end_ts) / 1e6 AS duration_seconds,
    coalesce(COLUMNS('^(step_count|failed_steps|rows_.*|registered_files|error_events)$'), 0)::BIGINT
FROM etl_batch_run
LEFT JOIN (
    SELECT batch_id, count(*) AS step_count, count(*) FILTER (status = 'FAILED') AS failed_steps,
        sum(rows_inserted) AS rows_inserted, sum(rows_updated) AS rows_updated, sum(rows_rejected) AS rows_rejected
    FROM etl_step_run GROUP BY batch_id
) USING (batch_id)
LEFT JOIN (
    SELECT batch_id, count(*) AS registered_files, sum(rows_read) AS rows_read FROM etl_file_registry GROUP BY batch_id
) USING (batch_id)
LEFT JOIN (
    SELECT batch_id, count(*) AS error_events FROM etl_log WHERE log_type = 'ERROR' GROUP BY batch_id
) USING (batch_id)
