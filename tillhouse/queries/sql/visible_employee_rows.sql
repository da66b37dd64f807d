SELECT session_id, employee_id, start_dt, employee_src_id, employee_position, employee_salary, is_active
FROM app_sessions
JOIN prior_employees ON employee_src_id = nullif(current_employee_src_id, '')
    OR list_contains(string_split(nullif(allowed_employee_positions, ''), ','), employee_position)
WHERE role_name = 'role_employee_app'
