-- uses: raw_tables, sales
SELECT month_key, source_system, count(*) FILTER (was_loaded) AS rows_before, count(*) AS rows_after,
    sum(quantity)::BIGINT AS quantity, sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM (SELECT *, row_sig IN (SELECT row_sig FROM caught_up_sales) AS was_loaded FROM sales)
WHERE was_loaded OR month_key = 202411
GROUP BY ALL
