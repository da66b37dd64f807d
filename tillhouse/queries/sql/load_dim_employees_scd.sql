-- uses: raw_tables, sales, two_loads, employees
-- open: surr_id
SELECT *, NOT is_active AS was_updated FROM employee_versions
