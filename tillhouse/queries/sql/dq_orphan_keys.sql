SELECT reference_name, missing_id, count(*) AS orphan_rows, sum(total_sales)::DECIMAL(20, 2) AS total_sales,
    min(transaction_id) AS example_transaction_id
FROM (
    SELECT 'customer' AS reference_name, customer_id AS missing_id, total_sales, transaction_id
    FROM prior_transactions ANTI JOIN prior_customers USING (customer_id)
    UNION ALL
    SELECT 'employee', employee_id, total_sales, transaction_id
    FROM prior_transactions ANTI JOIN prior_employees USING (employee_id)
)
GROUP BY ALL
