-- One row for every row of the 31 warehouse tables, and the tables in load order.
table_rows AS (
    SELECT 'mapping_customers' AS target_table, load_no, false AS was_updated FROM mapped_customers
    UNION ALL SELECT 'mapping_stores', load_no, false FROM mapped_stores
    UNION ALL SELECT 'mapping_products', load_no, false FROM mapped_products
    UNION ALL SELECT 'mapping_promotions', load_no, false FROM mapped_promotions
    UNION ALL SELECT 'mapping_deliveries', load_no, false FROM mapped_deliveries
    UNION ALL SELECT 'mapping_engagements', load_no, false FROM mapped_engagements
    UNION ALL SELECT 'mapping_employees', load_no, false FROM observations
    UNION ALL SELECT unnest(['mapping_transactions', 'nf_transactions']), load_no, false FROM sales
    UNION ALL SELECT 'nf_states', load_no, false FROM geography WHERE geo_level = 'state'
    UNION ALL SELECT 'nf_cities', load_no, false FROM geography WHERE geo_level = 'city'
    UNION ALL SELECT 'nf_addresses', load_no, false FROM geography WHERE geo_level = 'address'
    UNION ALL SELECT 'nf_' || replace(lookup_name, 'category', 'categorie') || 's', load_no, false FROM lookups
    UNION ALL SELECT 'nf_customers', load_no, was_updated FROM customers
    UNION ALL SELECT 'dim_customers', load_no, dimension_was_updated FROM customers
    UNION ALL SELECT 'nf_products', load_no, was_updated FROM products
    UNION ALL SELECT 'dim_products', load_no, dimension_was_updated FROM products
    UNION ALL SELECT unnest(['nf_stores', 'dim_stores']), load_no, false FROM stores
    UNION ALL SELECT unnest(['nf_promotions', 'dim_promotions']), load_no, false FROM promotions
    UNION ALL SELECT unnest(['nf_deliveries', 'dim_deliveries']), load_no, false FROM deliveries
    UNION ALL SELECT unnest(['nf_engagements', 'dim_engagements']), load_no, false FROM engagements
    UNION ALL SELECT unnest(['nf_employees_scd', 'dim_employees_scd']), load_no, NOT is_active FROM employee_versions
    UNION ALL SELECT 'dim_dates', load_no, false FROM calendar
    UNION ALL
    SELECT 'fct_transactions', if(row_sig IN (SELECT row_sig FROM caught_up_sales), load_no, NULL), false FROM sales
),
load_steps AS (
    SELECT (10 * generate_subscripts(names, 1))::INT AS step_order, unnest(names) AS target_table
    FROM (SELECT [
        'mapping_customers', 'mapping_stores', 'mapping_products', 'mapping_promotions', 'mapping_deliveries',
        'mapping_engagements', 'mapping_employees', 'mapping_transactions',
        'nf_states', 'nf_cities', 'nf_addresses', 'nf_product_categories', 'nf_promotion_types',
        'nf_shipping_partners', 'nf_customers', 'nf_stores', 'nf_products', 'nf_promotions', 'nf_deliveries',
        'nf_engagements', 'nf_employees_scd', 'nf_transactions',
        'dim_customers', 'dim_stores', 'dim_products', 'dim_promotions', 'dim_deliveries', 'dim_engagements',
        'dim_employees_scd', 'dim_dates', 'fct_transactions'
    ] AS names)
)
