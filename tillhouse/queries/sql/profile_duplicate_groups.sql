-- uses: raw_tables, sales
SELECT source_name, count(size) AS duplicate_group_count, coalesce(sum(size - 1), 0)::BIGINT AS surplus_rows
FROM (VALUES ('offline'), ('online')) AS channels(source_name)
LEFT JOIN (
    SELECT source_name, count(*) AS size FROM clean
    GROUP BY source_name, transaction_id, transaction_dt, customer_id, product_id, promotion_id, delivery_id,
        quantity, unit_price, total_sales, engagement_id, store_location, employee_name
    HAVING size > 1
) USING (source_name)
GROUP BY source_name
