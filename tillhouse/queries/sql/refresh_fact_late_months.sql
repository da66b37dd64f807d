-- uses: raw_tables, sales
SELECT month_key, CASE WHEN max(load_no) = 1 THEN 'kept' WHEN min(load_no) = 2 THEN 'added' ELSE 'reloaded' END
        AS month_action,
    count(*) FILTER (load_no = 1) AS rows_before, count(*) AS rows_after,
    sum(if(load_no = 1, total_sales, 0))::DECIMAL(20, 2) AS sales_before,
    sum(total_sales)::DECIMAL(20, 2) AS sales_after
FROM sales GROUP BY month_key
