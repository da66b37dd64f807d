-- uses: raw_tables, sales, profiled
SELECT source_name, transaction_id,
    (row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, transaction_id))::INT AS rank_no,
    count(*) AS line_count, count(DISTINCT COLUMNS('^of_(.*)$')) AS "distinct_\1_count"
FROM (
    SELECT source_name, transaction_id, product_id AS of_product, delivery_id AS of_delivery,
        promotion_id AS of_promotion, engagement_id AS of_engagement, store_location AS of_store_location,
        employee_name AS of_employee
    FROM profiled
)
GROUP BY source_name, transaction_id HAVING line_count > 1 QUALIFY rank_no <= 20
