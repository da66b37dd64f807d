-- Observations of employees, and the versions that the loads make of them.
observations AS (
    SELECT employee_key AS employee_src_id, employee_name AS employee_name_nk, employee_position, employee_salary,
        employee_hire_date, coalesce(transaction_dt, TIMESTAMP '1900-01-01') AS observed_ts,
        'src_offline_retail' AS source_table, min(load_no) AS load_no
    FROM loaded WHERE employee_hire_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT employee_src_id, coalesce(employee_name, 'n.a.'), coalesce(employee_position, 'n.a.'), employee_salary,
        employee_hire_date, coalesce(transaction_dt, TIMESTAMP '1900-01-01'),
        'src_offline_retail_employee_inc', (SELECT feed_load_no FROM first_run)
    FROM employee_feed WHERE employee_src_id IS NOT NULL
),
best_observations AS (
    SELECT *, if(
        observed_ts > TIMESTAMP '1900-01-01',
        observed_ts,
        if(after_load = 1, (SELECT run_time FROM first_run), TIMESTAMP '2025-01-11')
    ) AS start_dt
    FROM (SELECT *, unnest(generate_series(load_no, 2))::INT AS after_load FROM observations)
    WHERE employee_src_id <> 'n.a.-1900-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY employee_src_id, after_load
        ORDER BY observed_ts DESC, employee_salary DESC, source_table DESC, employee_position DESC
    ) = 1
),
employee_versions AS (
    SELECT employee_src_id, start_dt,
        coalesce(lead(start_dt) OVER later, TIMESTAMP '9999-12-31 23:59:59') AS end_dt,
        lead(start_dt) OVER later IS NULL AS is_active,
        employee_position, employee_salary, after_load AS load_no
    FROM (
        SELECT * FROM best_observations
        WINDOW earlier AS (PARTITION BY employee_src_id ORDER BY after_load)
        QUALIFY lag(start_dt) OVER earlier IS NULL OR (
            observed_ts > lag(start_dt) OVER earlier
            AND (employee_position, employee_salary)
                IS DISTINCT FROM lag((employee_position, employee_salary)) OVER earlier
        )
    )
    WINDOW later AS (PARTITION BY employee_src_id ORDER BY after_load)
)
