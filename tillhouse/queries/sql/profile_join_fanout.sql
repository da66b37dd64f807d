-- uses: raw_tables, sales, one_load, members
WITH left_side AS (
    SELECT 'lines_to_customers' AS lookup_name, customer_key AS key FROM sales
    UNION ALL SELECT 'lines_to_products', product_key FROM sales
    UNION ALL SELECT 'lines_to_stores', store_reference FROM sales WHERE store_reference <> 'n.a.'
    UNION ALL SELECT 'stores_to_addresses', concat_ws('-', store_city, store_state, store_zip_code) FROM mapped_stores
),
right_side AS (
    SELECT 'lines_to_customers' AS lookup_name, customer_src_id AS key FROM mapped_customers
    UNION ALL SELECT 'lines_to_products', product_src_id FROM mapped_products
    UNION ALL SELECT 'lines_to_stores', store_src_id FROM mapped_stores
    UNION ALL SELECT 'stores_to_addresses', src_id FROM geography WHERE geo_level = 'address'
),
per_key AS (
    SELECT lookup_name, size, count(right_side.key) AS matches
    FROM (SELECT lookup_name, key, count(*) AS size FROM left_side GROUP BY ALL) AS wanted
    LEFT JOIN right_side USING (lookup_name, key)
    GROUP BY lookup_name, wanted.key, size
)
SELECT lookup_name, coalesce(sum(size), 0)::BIGINT AS left_rows, count(size) AS left_keys,
    count(*) FILTER (matches = 0) AS unmatched_keys, count(*) FILTER (matches = 1) AS single_keys,
    count(*) FILTER (matches > 1) AS multi_keys, max(matches) AS max_matches,
    sum(matches) / count(matches) AS avg_matches,
    coalesce(sum(size * greatest(matches, 1)), 0)::BIGINT AS joined_rows
FROM (SELECT unnest(['lines_to_customers', 'lines_to_products', 'lines_to_stores',
    'stores_to_addresses']) AS lookup_name)
LEFT JOIN per_key USING (lookup_name)
GROUP BY lookup_name
