-- uses: raw_tables, sales
WITH daily AS (
    SELECT source_system, product_category, transaction_date - DATE '2023-01-01' AS t, sum(total_sales) AS amount
    FROM sales GROUP BY ALL
),
series AS (
    SELECT source_system, product_category, t, t <= 712 AS is_training, coalesce(amount, 0) AS y
    FROM (
        SELECT *, unnest(range(741)) AS t
        FROM (SELECT DISTINCT source_system, product_category FROM daily WHERE t BETWEEN 0 AND 712)
    )
    LEFT JOIN daily USING (source_system, product_category, t)
),
centred AS (
    SELECT *, avg(y) FILTER (is_training) OVER weekday AS level, t - avg(t) FILTER (is_training) OVER weekday AS x
    FROM series WINDOW weekday AS (PARTITION BY source_system, product_category, t % 7)
)
SELECT source_system, product_category, DATE '2023-01-01' + t::INT AS forecast_date,
    level + x * regr_slope(y, x) FILTER (is_training) OVER (PARTITION BY source_system, product_category)
        AS forecast_sales,
    y::DECIMAL(20, 2) AS actual_sales
FROM centred QUALIFY NOT is_training
