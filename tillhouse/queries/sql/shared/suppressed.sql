-- The keys that the increment brings only under natural ids which the bulk has used.
described AS (
    SELECT 'customer' AS entity, source_name, load_no, customer_id AS id, customer_key AS business_key FROM clean
    UNION ALL SELECT 'product', source_name, load_no, product_id, product_key FROM clean
    UNION ALL SELECT 'promotion', source_name, load_no, promotion_id, promotion_key FROM clean
    UNION ALL SELECT 'delivery', source_name, load_no, delivery_id, delivery_key FROM clean
    UNION ALL SELECT 'store', source_name, load_no, store_location, store_key FROM clean
),
suppressed AS (
    SELECT entity, business_key, count(*) AS blocked_rows, count(DISTINCT id) AS natural_ids,
        min(id) AS first_natural_id
    FROM (
        SELECT *, load_no > min(load_no) OVER (PARTITION BY entity, source_name, id) AS is_blocked
        FROM described WHERE if(entity = 'store', business_key <> 'n.a.-n.a.-n.a.', id <> 'n.a.')
    )
    GROUP BY entity, business_key HAVING bool_and(is_blocked)
)
