-- uses: raw_tables, sales, replayed
-- open: employee_surr_id
SELECT row_sig, source_system, transaction_dt, total_sales, coalesce(employee_src_id, 'n.a.') AS employee_key,
    start_dt AS employee_start_dt, replayed.employee_position, replayed.employee_salary
FROM sales LEFT JOIN replayed
    ON employee_src_id = nullif(employee_reference, 'n.a.') AND start_dt <= transaction_dt AND transaction_dt < end_dt
