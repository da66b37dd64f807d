SELECT run.batch_id, run.job_name, run.status,
    (SELECT count(*) FROM etl_step_run WHERE batch_id = run.batch_id AND status = 'SUCCESS') AS finished_steps,
    stop.step_name AS stopped_step_name, stop.step_order AS stopped_step_order, stop.error_message AS step_error,
    recovery.batch_id AS recovered_batch_id, recovery.start_ts AS recovered_start_ts
FROM etl_batch_run AS run
LEFT JOIN LATERAL (
    SELECT * FROM etl_step_run WHERE batch_id = run.batch_id AND status <> 'SUCCESS'
    ORDER BY step_order, step_run_id LIMIT 1
) AS stop ON true
LEFT JOIN LATERAL (
    SELECT * FROM etl_batch_run WHERE job_name = run.job_name AND status = 'SUCCESS' AND start_ts > run.start_ts
    ORDER BY start_ts, batch_id LIMIT 1
) AS recovery ON true
WHERE run.status <> 'SUCCESS'
