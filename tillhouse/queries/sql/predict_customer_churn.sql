-- uses: raw_tables, sales
-- open: churn_score
SELECT customer_id AS customer_id_nk, count(*) FILTER (is_earlier) AS line_count,
    (DATE '2024-07-01' - max(transaction_date) FILTER (is_earlier))::INT AS recency_days,
    bool_and(is_earlier OR transaction_date >= DATE '2024-12-28') AS churned
FROM (SELECT *, transaction_date < DATE '2024-07-01' AS is_earlier FROM sales WHERE customer_id <> 'n.a.')
GROUP BY customer_id HAVING line_count > 0
