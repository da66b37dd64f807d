-- A version for every observed change of position or salary.
observed AS (
    SELECT employee_key AS employee_src_id, transaction_dt AS start_dt, employee_position, employee_salary,
        false AS from_feed
    FROM clean WHERE employee_name <> 'n.a.' AND employee_hire_date IS NOT NULL
    UNION ALL
    SELECT employee_src_id, transaction_dt, coalesce(employee_position, 'n.a.'), employee_salary, true
    FROM employee_feed
),
best AS (
    SELECT * FROM observed WHERE employee_src_id IS NOT NULL AND start_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_src_id, start_dt ORDER BY employee_salary DESC, from_feed DESC, employee_position DESC
    ) = 1
),
changes AS (
    SELECT * FROM best
    QUALIFY (employee_position, employee_salary)
        IS DISTINCT FROM lag((employee_position, employee_salary)) OVER (PARTITION BY employee_src_id ORDER BY start_dt)
),
replayed AS (
    SELECT employee_src_id, start_dt,
        coalesce(lead(start_dt) OVER timeline, TIMESTAMP '9999-12-31 23:59:59') AS end_dt,
        lead(start_dt) OVER timeline IS NULL AS is_active, (row_number() OVER timeline)::INT AS version_no,
        employee_position, employee_salary
    FROM changes WINDOW timeline AS (PARTITION BY employee_src_id ORDER BY start_dt)
)
