-- uses: raw_tables, sales, two_loads, members, employees, resolved
SELECT source_system, replace(key_name, '_key', '') AS dimension_name, count(key) AS fact_rows,
    count(*) FILTER (key = 'n.a.') AS unknown_rows, unknown_rows / nullif(fact_rows, 0) AS unknown_share
FROM (
    SELECT source_system, resolved_keys.* EXCLUDE (row_sig, employee_start_dt, city_key)
    FROM (VALUES ('sl_offline_retail'), ('sl_online_retail')) AS channels(source_system)
    LEFT JOIN caught_up_sales USING (source_system) LEFT JOIN resolved_keys USING (row_sig)
) UNPIVOT INCLUDE NULLS (key FOR key_name IN (COLUMNS(* EXCLUDE (source_system))))
GROUP BY source_system, key_name
