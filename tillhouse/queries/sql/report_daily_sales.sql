-- uses: raw_tables, sales
SELECT transaction_date, sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM sales GROUP BY ALL ORDER BY transaction_date DESC LIMIT 31
