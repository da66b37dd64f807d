-- uses: raw_tables, sales
WITH described AS (
    SELECT 'product' AS entity, concat_ws('-', product_category, product_name, product_brand, product_material)
        AS value_key, product_id AS id FROM clean
    UNION ALL SELECT 'promotion', concat_ws('-', promotion_type, promotion_channel), promotion_id FROM clean
    UNION ALL SELECT 'delivery', concat_ws('-', delivery_type, delivery_status, shipping_partner), delivery_id
        FROM clean
    UNION ALL
    SELECT 'engagement',
        concat_ws('-', order_channel, customer_support_method, issue_status, app_usage, social_media_engagement),
        engagement_id
    FROM clean WHERE source_name = 'online'
    UNION ALL SELECT 'store', store_key, store_zip_code FROM clean WHERE source_name = 'offline'
    UNION ALL
    SELECT 'employee', concat_ws('-',
        employee_name, employee_position, employee_salary, employee_hire_date), employee_name
    FROM clean WHERE employee_salary IS NOT NULL AND employee_hire_date IS NOT NULL
)
SELECT entity, value_key, (row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, value_key))::INT AS rank_no,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids, count(*) OVER (PARTITION BY entity) AS entity_keys
FROM described GROUP BY entity, value_key QUALIFY rank_no <= 20 AND row_count > 1
