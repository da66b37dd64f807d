SELECT table_name, greatest(count(*) FILTER (id = -1), 1) AS unknown_rows,
    count(*) FILTER (id <> -1) + greatest(count(*) FILTER (id = -1), 1) AS total_rows
FROM (SELECT unnest([
    'nf_states', 'nf_cities', 'nf_addresses', 'nf_product_categories', 'nf_promotion_types', 'nf_shipping_partners',
    'nf_customers', 'nf_stores', 'nf_products', 'nf_promotions', 'nf_deliveries', 'nf_engagements', 'nf_employees_scd',
    'dim_customers', 'dim_stores', 'dim_products', 'dim_promotions', 'dim_deliveries', 'dim_engagements',
    'dim_employees_scd', 'dim_dates'
]) AS table_name)
LEFT JOIN (
    SELECT 'nf_customers' AS table_name, customer_id AS id FROM prior_customers
    UNION ALL SELECT 'nf_employees_scd', employee_id FROM prior_employees
) USING (table_name)
GROUP BY table_name
