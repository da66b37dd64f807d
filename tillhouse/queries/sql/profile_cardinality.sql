-- uses: raw_tables, sales, profiled
SELECT source_name, count(*) AS total_rows,
    count(DISTINCT COLUMNS('^(transaction|customer|product|promotion|delivery|store|employee|engagement)_.*$'))
        AS "distinct_\0"
FROM (
    SELECT source_name, transaction_id, transaction_dt, customer_id, product_id, promotion_id, delivery_id,
        store_location, employee_name, engagement_id
    FROM profiled
)
GROUP BY source_name
