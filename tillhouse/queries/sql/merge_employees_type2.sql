-- open: employee_id
WITH latest AS (
    SELECT employee_src_id, coalesce(transaction_dt, TIMESTAMP '1900-01-01') AS observed,
        coalesce(employee_position, 'n.a.') AS new_position, employee_salary AS new_salary
    FROM employee_feed WHERE employee_src_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_src_id
        ORDER BY observed DESC, new_salary DESC, new_position DESC) = 1
),
current_versions AS (
    SELECT * FROM prior_employees WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY employee_src_id ORDER BY start_dt DESC, employee_id DESC) = 1
),
accepted AS (
    SELECT employee_src_id, new_position, new_salary,
        if(start_dt IS NULL AND observed <= TIMESTAMP '1900-01-01', TIMESTAMP '2025-01-11', observed) AS changed_at
    FROM latest LEFT JOIN current_versions USING (employee_src_id)
    WHERE start_dt IS NULL
        OR (observed > start_dt AND (new_position, new_salary) IS DISTINCT FROM (employee_position, employee_salary))
)
SELECT employee_src_id, start_dt, if(closes, changed_at, end_dt) AS end_dt, is_active AND NOT closes AS is_active,
    employee_position, employee_salary, if(closes, 'closed', 'unchanged') AS merge_action
FROM (
    SELECT *, is_active AND changed_at IS NOT NULL AS closes
    FROM prior_employees LEFT JOIN accepted USING (employee_src_id)
)
UNION ALL
SELECT employee_src_id, changed_at, TIMESTAMP '9999-12-31 23:59:59', true, new_position, new_salary, 'inserted'
FROM accepted
