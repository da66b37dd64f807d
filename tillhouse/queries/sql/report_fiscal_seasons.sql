-- uses: raw_tables, sales
SELECT (year(transaction_date) - if(month(transaction_date) < 4, 1, 0))::INT AS fiscal_year,
    [4, 1, 2, 3][quarter(transaction_date)] AS fiscal_quarter,
    ['winter', 'spring', 'summer', 'autumn', 'winter'][month(transaction_date) // 3 + 1] AS season,
    count(DISTINCT transaction_date) AS sales_days, count(*) AS line_count,
    sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM sales GROUP BY ALL
