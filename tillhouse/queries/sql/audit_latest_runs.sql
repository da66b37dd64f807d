SELECT procedure_name, coalesce(table_name, 'n.a.') AS table_name, log_id, log_ts, status, rows_affected, log_message,
    count(*) OVER pair AS event_count, count(*) FILTER (status = 'FAILED') OVER pair AS failed_count
FROM etl_log
WINDOW pair AS (PARTITION BY procedure_name, coalesce(table_name, 'n.a.'))
QUALIFY row_number() OVER (pair ORDER BY log_ts DESC, log_id DESC) = 1
