-- uses: raw_tables, sales
SELECT transaction_date, source_system, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
    sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM sales GROUP BY ALL
