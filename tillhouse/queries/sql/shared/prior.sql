-- The ids of the earlier warehouse: normalized members by key, and dimension rows by normalized id or version.
prior_members AS (
    SELECT member[1] AS entity, member[2] AS member_key, member[3] AS member_id, member[4] AS parent_id
    FROM (
        SELECT CASE table_name
            WHEN 'nf_states' THEN ('state', state_src_id, state_id, -1)
            WHEN 'nf_cities' THEN ('city', city_src_id, city_id, state_id)
            WHEN 'nf_addresses' THEN ('address', address_src_id, address_id, city_id)
            WHEN 'nf_product_categories' THEN ('product_category', product_category_src_id, product_category_id, -1)
            WHEN 'nf_promotion_types' THEN ('promotion_type', promotion_type_src_id, promotion_type_id, -1)
            WHEN 'nf_shipping_partners' THEN ('shipping_partner', shipping_partner_src_id, shipping_partner_id, -1)
            WHEN 'nf_stores' THEN ('store', store_src_id, store_id, address_id)
            WHEN 'nf_products' THEN ('product', product_src_id, product_id, product_category_id)
            WHEN 'nf_promotions' THEN ('promotion', promotion_src_id, promotion_id, promotion_type_id)
            WHEN 'nf_deliveries' THEN ('delivery', delivery_src_id, delivery_id, shipping_partner_id)
            WHEN 'nf_engagements' THEN ('engagement', engagement_src_id, engagement_id, -1)
        END AS member FROM prior_normalized
    )
    WHERE member_key IS NOT NULL AND member_id IS NOT NULL AND parent_id IS NOT NULL
    UNION ALL SELECT 'customer', customer_src_id, customer_id, address_id FROM prior_customers
),
prior_versions AS (
    SELECT employee_surr_id, employee_src_id, start_dt FROM prior_dimensions
    WHERE table_name = 'dim_employees_scd'
        AND COLUMNS('^(employee_surr_id|employee_src_id|start_dt|end_dt|is_active)$') IS NOT NULL
),
prior_surrogates AS (
    SELECT member[1] AS entity, member[2] AS member_id, member[3] AS surr_id
    FROM (
        SELECT CASE table_name
            WHEN 'dim_customers' THEN ('customer', customer_src_id, customer_surr_id)
            WHEN 'dim_stores' THEN ('store', store_src_id, store_surr_id)
            WHEN 'dim_products' THEN ('product', product_src_id, product_surr_id)
            WHEN 'dim_promotions' THEN ('promotion', promotion_src_id, promotion_surr_id)
            WHEN 'dim_deliveries' THEN ('delivery', delivery_src_id, delivery_surr_id)
            WHEN 'dim_engagements' THEN ('engagement', engagement_src_id, engagement_surr_id)
        END AS member FROM prior_dimensions
    )
    WHERE member_id IS NOT NULL AND surr_id IS NOT NULL
    UNION ALL SELECT 'employee', NULL, employee_surr_id FROM prior_versions
)
