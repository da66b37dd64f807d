SELECT row_sig, transaction_dt, sale.employee_id, effective.start_dt AS version_start_dt,
    effective.employee_position AS position_then, effective.employee_salary AS salary_then,
    active.employee_position AS position_now, active.employee_salary AS salary_now
FROM prior_transactions AS sale
LEFT JOIN prior_employees AS effective ON effective.employee_id = sale.employee_id
    AND effective.start_dt <= transaction_dt AND transaction_dt < effective.end_dt
LEFT JOIN prior_employees AS active ON active.employee_id = sale.employee_id AND active.is_active
QUALIFY row_number() OVER (PARTITION BY row_sig ORDER BY effective.start_dt DESC, active.start_dt DESC) = 1
