-- uses: raw_tables, sales, two_loads, employees
SELECT * FROM observations
