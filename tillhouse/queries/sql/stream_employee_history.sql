WITH best AS (
    SELECT employee_src_id, transaction_dt AS start_dt, coalesce(employee_position, 'n.a.') AS job, employee_salary
    FROM employee_feed WHERE employee_src_id IS NOT NULL AND transaction_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_src_id, start_dt ORDER BY employee_salary DESC, job DESC) = 1
),
changes AS (
    SELECT * FROM best
    QUALIFY (job, employee_salary)
        IS DISTINCT FROM lag((job, employee_salary)) OVER (PARTITION BY employee_src_id ORDER BY start_dt)
)
SELECT employee_src_id, start_dt, coalesce(lead(start_dt) OVER timeline, TIMESTAMP '9999-12-31 23:59:59') AS end_dt,
    lead(start_dt) OVER timeline IS NULL AS is_active, job AS employee_position, employee_salary
FROM changes WINDOW timeline AS (PARTITION BY employee_src_id ORDER BY start_dt)
