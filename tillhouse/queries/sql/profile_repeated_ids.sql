-- uses: raw_tables, sales
WITH sightings AS (
    SELECT 'customer' AS entity, customer_id AS natural_id, customer_key AS key FROM clean
    UNION ALL SELECT 'product', product_id, product_key FROM clean
    UNION ALL SELECT 'promotion', promotion_id, promotion_key FROM clean
    UNION ALL SELECT 'delivery', delivery_id, delivery_key FROM clean
    UNION ALL SELECT 'store', store_location, store_key FROM clean WHERE source_name = 'offline'
    UNION ALL SELECT 'engagement', engagement_id, engagement_id FROM clean WHERE source_name = 'online'
)
SELECT entity, natural_id, count(*) AS row_count, count(DISTINCT key) AS distinct_keys,
    (row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, natural_id))::INT AS rank_no
FROM sightings GROUP BY entity, natural_id HAVING row_count > 1 QUALIFY rank_no <= 20
