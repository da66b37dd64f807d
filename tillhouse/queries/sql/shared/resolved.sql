-- The members that each sale line finds after its own load.
resolved AS (
    SELECT line.row_sig,
        coalesce(customers.customer_key, 'n.a.') AS customer_key,
        coalesce(products.product_key, 'n.a.') AS product_key,
        coalesce(promotions.promotion_key, 'n.a.') AS promotion_key,
        coalesce(deliveries.delivery_key, 'n.a.') AS delivery_key,
        coalesce(engagements.engagement_id, 'n.a.') AS engagement_key,
        coalesce(stores.store_key, 'n.a.') AS store_key,
        (
            SELECT max(start_dt) FROM employee_versions AS version
            WHERE version.employee_src_id = nullif(line.employee_reference, 'n.a.') AND version.load_no <= line.load_no
        ) AS employee_start_dt,
        line.employee_reference,
        coalesce(geography.src_id, 'n.a.') AS city_key
    FROM sales AS line
    LEFT JOIN customers ON customers.customer_key = line.customer_key AND customers.load_no <= line.load_no
    LEFT JOIN products ON products.product_key = line.product_key AND products.load_no <= line.load_no
    LEFT JOIN promotions ON promotions.promotion_key = line.promotion_key AND promotions.load_no <= line.load_no
    LEFT JOIN deliveries ON deliveries.delivery_key = line.delivery_key AND deliveries.load_no <= line.load_no
    LEFT JOIN engagements ON engagements.engagement_id = line.engagement_id AND engagements.load_no <= line.load_no
    LEFT JOIN stores ON stores.store_key = line.store_reference AND stores.load_no <= line.load_no
    LEFT JOIN geography
        ON geography.geo_level = 'city' AND geography.src_id = line.city_key AND geography.load_no <= line.load_no
),
resolved_keys AS (
    SELECT row_sig, customer_key, product_key, promotion_key, delivery_key, engagement_key, store_key,
        if(employee_start_dt IS NULL, 'n.a.', employee_reference) AS employee_key, employee_start_dt, city_key
    FROM resolved
)
