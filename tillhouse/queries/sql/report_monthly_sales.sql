-- uses: raw_tables, sales, one_load, members
SELECT month_key, source_system, category AS product_category, count(*) AS line_count,
    count(DISTINCT transaction_id) AS transaction_count, sum(quantity)::BIGINT AS quantity,
    sum(discount_applied)::DECIMAL(20, 2) AS discount_applied, sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM (SELECT *, if(product_key IN (SELECT product_key FROM products), product_category, 'n.a.') AS category FROM sales)
GROUP BY month_key, source_system, category
