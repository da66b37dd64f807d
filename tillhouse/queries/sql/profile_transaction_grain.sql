-- uses: raw_tables, sales, profiled
SELECT source_name, count(*) AS transaction_count, sum(size - 1)::BIGINT AS repeated_transaction_rows,
    count_if(COLUMNS('^(.*)_values$') > 1)::BIGINT AS "multi_\1_txn"
FROM (
    SELECT source_name, count(*) AS size,
        count(DISTINCT product_id) AS product_values, count(DISTINCT delivery_id) AS delivery_values,
        count(DISTINCT promotion_id) AS promotion_values, count(DISTINCT store_location) AS store_location_values,
        count(DISTINCT employee_name) AS employee_values, count(DISTINCT engagement_id) AS engagement_values
    FROM profiled GROUP BY source_name, transaction_id
)
GROUP BY source_name
