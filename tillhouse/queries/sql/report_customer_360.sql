-- uses: raw_tables, sales, one_load, members
SELECT customer_key AS customer_src_id, min(transaction_dt) AS first_transaction_dt,
    max(transaction_dt) AS last_transaction_dt, (DATE '2025-01-11' - max(transaction_date))::INT AS recency_days,
    count(*) AS line_count, count(DISTINCT (source_name, transaction_id)) AS transaction_count,
    sum(if(source_name = 'offline', total_sales, 0))::DECIMAL(20, 2) AS offline_sales,
    sum(if(source_name = 'online', total_sales, 0))::DECIMAL(20, 2) AS online_sales,
    sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM sales SEMI JOIN customers USING (customer_key)
WHERE transaction_date <= DATE '2025-01-11'
GROUP BY customer_key
