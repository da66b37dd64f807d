-- uses: raw_tables, sales, two_loads, members, employees, suppressed
WITH arrivals AS (
    SELECT 'customer' AS entity, customer_key AS business_key, load_no AS arrived FROM customers
    UNION ALL SELECT 'product', product_key, load_no FROM products
    UNION ALL SELECT 'promotion', promotion_key, load_no FROM promotions
    UNION ALL SELECT 'delivery', delivery_key, load_no FROM deliveries
    UNION ALL SELECT 'engagement', engagement_id, load_no FROM engagements
    UNION ALL SELECT 'store', store_key, load_no FROM stores
    UNION ALL SELECT 'city', src_id, load_no FROM geography WHERE geo_level = 'city'
    UNION ALL SELECT 'employee', nullif(employee_src_id, 'n.a.'), min(load_no) FROM employee_versions GROUP BY ALL
),
wanted AS (
    SELECT row_sig, source_name, source_system, total_sales, load_no,
        unnest(['customer', 'product', 'promotion', 'delivery', 'engagement', 'store', 'employee', 'city']) AS entity,
        unnest([
            customer_key, product_key, promotion_key, delivery_key, engagement_id, store_reference,
            employee_reference, city_key
        ]) AS business_key,
        unnest([
            MAP {
                'customer_id': customer_id, 'gender': gender, 'marital_status': marital_status,
                'birth_of_dt': birth_of_dt::TEXT, 'membership_dt': membership_dt::TEXT,
                'customer_zip_code': customer_zip_code, 'customer_city': customer_city, 'customer_state': customer_state
            },
            MAP {
                'product_id': product_id, 'product_name': product_name, 'product_category': product_category,
                'product_brand': product_brand, 'product_material': product_material
            },
            MAP {'promotion_id': promotion_id, 'promotion_type': promotion_type},
            MAP {'delivery_id': delivery_id, 'delivery_type': delivery_type, 'shipping_partner': shipping_partner},
            MAP {'engagement_id': engagement_id},
            MAP {'store_location': store_location, 'store_city': store_city, 'store_state': store_state},
            MAP {'employee_name': employee_name, 'employee_hire_date': employee_hire_date::TEXT},
            if(store_is_placed, MAP {}, MAP {'customer_city': customer_city, 'customer_state': customer_state})
        ]) AS parts
    FROM sales
)
SELECT row_sig, entity AS reference_name, source_system, business_key AS wanted_key,
    list_sort([part.key FOR part IN map_entries(parts) IF coalesce(part.value, 'n.a.') = 'n.a.']) AS missing_parts,
    CASE
        WHEN arrived IS NOT NULL THEN 'late_member'
        WHEN blocked_rows IS NOT NULL THEN 'suppressed'
        WHEN len(missing_parts) > 0 THEN 'incomplete'
        ELSE 'no_member'
    END AS reason,
    total_sales
FROM wanted LEFT JOIN arrivals USING (entity, business_key) LEFT JOIN suppressed USING (entity, business_key)
WHERE coalesce(arrived > load_no, true)
    AND if(source_name = 'offline', entity <> 'engagement', entity NOT IN ('store', 'employee'))
