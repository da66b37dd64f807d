-- uses: raw_tables, sales
SELECT source_name, rule_name, count(transaction_id) AS checked_rows, count(*) FILTER (is_broken) AS failed_rows,
    min(transaction_id) FILTER (is_broken) AS example_transaction_id, if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT source_name, transaction_id,
        quantity < 0 AS negative_quantity,
        least(unit_price, discount_applied, total_sales) < 0 AS negative_amount,
        week_of_year NOT BETWEEN 1 AND 53 AS week_range,
        transaction_dt > TIMESTAMP '2025-01-12' AS future_transaction,
        birth_of_dt > DATE '2025-01-11' AS future_birth,
        promotion_end_dt < promotion_start_dt AS promotion_window,
        employee_salary < 0 AS negative_salary
    FROM (VALUES ('offline'), ('online')) AS channels(source_name) LEFT JOIN clean USING (source_name)
) UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (source_name, transaction_id))))
WHERE source_name = 'offline' OR rule_name <> 'negative_salary'
GROUP BY source_name, rule_name
