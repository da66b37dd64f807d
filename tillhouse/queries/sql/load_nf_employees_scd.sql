-- uses: raw_tables, sales, two_loads, employees
-- open: nf_id
SELECT * FROM employee_versions
