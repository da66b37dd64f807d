-- uses: raw_tables, sales
SELECT entity, natural_id,
    count(DISTINCT key) FILTER (source_name = 'offline') AS offline_keys,
    count(DISTINCT key) FILTER (source_name = 'online') AS online_keys,
    offline_keys + online_keys - count(DISTINCT key) AS shared_keys,
    if(shared_keys = 0, 'FAIL', 'WARN') AS status
FROM (
    SELECT 'customer' AS entity, lower(customer_id) AS natural_id, customer_key AS key, source_name FROM clean
    UNION ALL SELECT 'product', lower(product_id), product_key, source_name FROM clean
)
WHERE natural_id <> 'n.a.'
GROUP BY entity, natural_id
HAVING offline_keys > 0 AND online_keys > 0 AND shared_keys < count(DISTINCT key)
