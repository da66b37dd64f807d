-- uses: raw_tables, sales
SELECT month_key, if(month_key < 202402, 'dropped', 'kept') AS month_action, count(*) AS rows_before,
    count(*) FILTER (month_key >= 202402) AS rows_after,
    sum(if(month_key >= 202402, total_sales, 0))::DECIMAL(20, 2) AS sales_after
FROM sales GROUP BY month_key
