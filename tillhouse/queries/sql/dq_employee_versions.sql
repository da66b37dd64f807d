WITH history AS (SELECT * FROM prior_employees WHERE employee_id <> -1)
SELECT employee_src_id, count(*) AS versions, count(*) FILTER (is_active) AS active_versions,
    count(*) FILTER (end_dt < start_dt) AS reversed_windows, count(*) FILTER (is_overlapping) AS overlapping_versions,
    count(*) FILTER (employee_salary < 0) AS negative_salaries
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM history AS earlier
        WHERE earlier.employee_src_id = version.employee_src_id
            AND earlier.start_dt < version.start_dt AND version.start_dt < earlier.end_dt
    ) AS is_overlapping
    FROM history AS version
)
GROUP BY employee_src_id
HAVING active_versions > 1 OR reversed_windows + overlapping_versions + negative_salaries > 0
