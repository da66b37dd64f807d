-- uses: raw_tables, sales, two_loads, members, employees, calendar, table_rows
SELECT target_table, count(*) FILTER (load_no = 1) AS bulk_inserted,
    count(*) FILTER (load_no = 2) AS increment_inserted,
    count(*) FILTER (was_updated) AS increment_updated
FROM load_steps LEFT JOIN table_rows USING (target_table)
GROUP BY target_table
