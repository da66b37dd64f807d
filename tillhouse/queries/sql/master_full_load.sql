-- uses: raw_tables, sales, one_load, members, employees, calendar, table_rows
SELECT step_order, target_table, count(was_updated) AS rows_inserted,
    if(count(was_updated) > 0, 'SUCCESS', 'NO_CHANGE') AS status
FROM load_steps LEFT JOIN table_rows USING (target_table)
GROUP BY step_order, target_table
