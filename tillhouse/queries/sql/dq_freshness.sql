-- uses: raw_tables, sales
SELECT source_system, max(transaction_dt) AS max_transaction_dt,
    count(*) FILTER (transaction_date > DATE '2025-01-11') AS future_lines,
    max(transaction_date) FILTER (transaction_date <= DATE '2025-01-11') AS latest_date,
    (DATE '2025-01-11' - latest_date)::INT AS freshness_lag_days, if(freshness_lag_days <= 1, 'PASS', 'FAIL') AS status,
    (SELECT max(start_ts) FROM etl_batch_run) AS last_batch_start, (SELECT max(log_ts) FROM etl_log) AS last_log_ts
FROM (VALUES ('sl_offline_retail'), ('sl_online_retail')) AS channels(source_system)
LEFT JOIN sales USING (source_system)
GROUP BY source_system
