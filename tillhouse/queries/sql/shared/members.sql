-- The rows that mapping admits: those of the first load that has their channel and id.
customer_rows AS (
    SELECT * FROM loaded WHERE customer_id <> 'n.a.'
    QUALIFY load_no = min(load_no) OVER (PARTITION BY source_name, customer_id)
),
store_rows AS (
    SELECT * FROM loaded WHERE store_key <> 'n.a.-n.a.-n.a.'
    QUALIFY load_no = min(load_no) OVER (PARTITION BY store_location)
),
product_rows AS (
    SELECT * FROM loaded WHERE product_id <> 'n.a.'
    QUALIFY load_no = min(load_no) OVER (PARTITION BY source_name, product_id)
),
promotion_rows AS (
    SELECT * FROM loaded WHERE promotion_id <> 'n.a.'
    QUALIFY load_no = min(load_no) OVER (PARTITION BY source_name, promotion_id)
),
delivery_rows AS (
    SELECT * FROM loaded WHERE delivery_id <> 'n.a.'
    QUALIFY load_no = min(load_no) OVER (PARTITION BY source_name, delivery_id)
),
engagement_rows AS (
    SELECT * FROM loaded WHERE engagement_id <> 'n.a.'
    QUALIFY load_no = min(load_no) OVER (PARTITION BY engagement_id)
),
mapped_customers AS (
    SELECT DISTINCT customer_id AS customer_id_nk, customer_key AS customer_src_id, gender, marital_status,
        birth_of_dt, membership_dt, customer_zip_code, customer_city, customer_state, last_purchase_dt,
        source_system, load_no
    FROM customer_rows
),
mapped_stores AS (
    SELECT DISTINCT store_location AS store_location_nk, store_key AS store_src_id, store_location AS store_name,
        store_zip_code, store_city, store_state, source_system, load_no
    FROM store_rows
),
mapped_products AS (
    SELECT DISTINCT product_id AS product_id_nk, product_key AS product_src_id, product_category, product_name,
        product_brand, product_stock, product_material, product_manufacture_dt, product_expiry_dt,
        source_system, load_no
    FROM product_rows
),
mapped_promotions AS (
    SELECT DISTINCT promotion_id AS promotion_id_nk, promotion_key AS promotion_src_id, promotion_type,
        promotion_channel, promotion_start_dt, promotion_end_dt, source_system, load_no
    FROM promotion_rows
),
mapped_deliveries AS (
    SELECT DISTINCT delivery_id AS delivery_id_nk, delivery_key AS delivery_src_id, delivery_type,
        delivery_status, shipping_partner, source_system, load_no
    FROM delivery_rows
),
mapped_engagements AS (
    SELECT DISTINCT engagement_id AS engagement_id_nk, customer_support_calls, website_address, order_channel,
        customer_support_method, issue_status, app_usage, website_visits, social_media_engagement,
        source_system, load_no
    FROM engagement_rows
),
-- One member per key; its load_no is that of the load that inserted it.
places AS (
    SELECT customer_state AS state, customer_city AS city, customer_zip_code AS zip, load_no FROM customer_rows
    UNION SELECT store_state, store_city, store_zip_code, load_no FROM store_rows
),
geography AS (
    SELECT * FROM (
        SELECT 'state' AS geo_level, state AS src_id, state AS member_name, NULL AS parent_src_id, load_no
        FROM places WHERE state <> 'n.a.'
        UNION ALL
        SELECT 'city', city || '-' || state, city, state, load_no FROM places WHERE 'n.a.' NOT IN (city, state)
        UNION ALL
        SELECT 'address', city || '-' || state || '-' || zip, zip, city || '-' || state, load_no
        FROM places WHERE 'n.a.' NOT IN (city, state)
    )
    QUALIFY row_number() OVER (PARTITION BY geo_level, src_id ORDER BY load_no, member_name) = 1
),
lookups AS (
    SELECT lookup_name, member_name, min(load_no) AS load_no
    FROM (
        SELECT 'product_category' AS lookup_name, product_category AS member_name, load_no FROM product_rows
        UNION ALL SELECT 'promotion_type', promotion_type, load_no FROM promotion_rows
        UNION ALL SELECT 'shipping_partner', shipping_partner, load_no FROM delivery_rows
    )
    WHERE member_name <> 'n.a.' GROUP BY ALL
),
customers AS (
    SELECT * REPLACE (first_load AS load_no),
        first_load = 1 AND (last_purchase_dt, customer_id) IS DISTINCT FROM first_survivor AS was_updated,
        first_load = 1 AND last_purchase_dt IS DISTINCT FROM first_survivor[1] AS dimension_was_updated
    FROM (
        SELECT *, first(load_no) OVER earliest AS first_load,
            first((last_purchase_dt, customer_id)) OVER earliest AS first_survivor
        FROM customer_rows
        WINDOW earliest AS (PARTITION BY customer_key ORDER BY load_no, last_purchase_dt DESC, customer_id DESC)
    )
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY last_purchase_dt DESC, customer_id DESC) = 1
),
stores AS (
    SELECT * FROM store_rows
    QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY load_no, store_zip_code DESC) = 1
),
products AS (
    SELECT * REPLACE (first_load AS load_no),
        first_load = 1 AND (product_manufacture_dt, product_expiry_dt, product_stock) IS DISTINCT FROM first_values
            AS dimension_was_updated,
        dimension_was_updated OR (first_load = 1 AND product_id <> first_id) AS was_updated
    FROM (
        SELECT *, first(load_no) OVER earliest AS first_load, first(product_id) OVER earliest AS first_id,
            first((product_manufacture_dt, product_expiry_dt, product_stock)) OVER earliest AS first_values
        FROM product_rows WHERE product_key <> 'n.a.-n.a.-n.a.-n.a.'
        WINDOW earliest AS (
            PARTITION BY product_key
            ORDER BY load_no, product_manufacture_dt DESC, product_expiry_dt DESC, product_stock DESC, product_id DESC
        )
    )
    QUALIFY row_number() OVER (
        PARTITION BY product_key
        ORDER BY product_manufacture_dt DESC, product_expiry_dt DESC, product_stock DESC, product_id DESC
    ) = 1
),
promotions AS (
    SELECT * FROM promotion_rows
    QUALIFY row_number() OVER (
        PARTITION BY promotion_key
        ORDER BY load_no, promotion_start_dt DESC, promotion_end_dt DESC, promotion_type DESC, promotion_channel DESC
    ) = 1
),
deliveries AS (
    SELECT * FROM delivery_rows WHERE delivery_key <> 'n.a.-n.a.'
    QUALIFY row_number() OVER (PARTITION BY delivery_key ORDER BY load_no, delivery_status, delivery_type) = 1
),
engagements AS (
    SELECT * FROM engagement_rows
    QUALIFY row_number() OVER (
        PARTITION BY engagement_id
        ORDER BY website_visits DESC, customer_support_calls DESC, website_address DESC, order_channel DESC,
            customer_support_method DESC, issue_status DESC, app_usage DESC, social_media_engagement DESC
    ) = 1
)
