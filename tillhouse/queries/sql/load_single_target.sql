-- uses: raw_tables, sales, one_load, members, employees, calendar, table_rows
SELECT step_order, target_table, count(was_updated) AS rows_inserted, 0::BIGINT AS rerun_inserted
FROM load_steps LEFT JOIN table_rows USING (target_table)
WHERE target_table IN (
    'mapping_customers', 'mapping_stores', 'nf_states', 'nf_cities', 'nf_addresses', 'nf_stores', 'dim_stores'
)
GROUP BY step_order, target_table
