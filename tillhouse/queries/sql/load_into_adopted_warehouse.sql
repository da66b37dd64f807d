-- uses: raw_tables, sales, one_load, members, employees, prior
-- A null id stands for one that the load makes.
WITH member_ids AS (
    SELECT entity, member_key, min(member_id) AS member_id
    FROM (
        SELECT entity, member_key, member_id FROM prior_members
        UNION ALL SELECT 'customer', customer_key, NULL FROM customers
        UNION ALL SELECT 'store', store_key, NULL FROM stores
        UNION ALL SELECT 'product', product_key, NULL FROM products
        UNION ALL SELECT 'promotion', promotion_key, NULL FROM promotions
        UNION ALL SELECT 'delivery', delivery_key, NULL FROM deliveries
        UNION ALL SELECT 'engagement', engagement_id, NULL FROM engagements
        UNION ALL SELECT geo_level, src_id, NULL FROM geography
    )
    WHERE member_key <> 'n.a.' GROUP BY ALL
),
surrogates AS (
    SELECT entity, member_id, min(surr_id) AS surr_id
    FROM (SELECT * FROM prior_surrogates UNION ALL SELECT entity, member_id, NULL FROM prior_members)
    WHERE member_id <> -1 GROUP BY ALL
),
sellers AS (
    SELECT employee_src_id, min(employee_surr_id) AS surr_id
    FROM (
        SELECT employee_src_id, if(
            observed_ts > active.start_dt AND (best.employee_position, best.employee_salary)
                IS DISTINCT FROM (active.employee_position, active.employee_salary),
            NULL, active.start_dt
        ) AS start_dt
        FROM (
            SELECT * FROM prior_employees WHERE is_active
            QUALIFY row_number() OVER (PARTITION BY employee_src_id ORDER BY start_dt DESC, employee_id DESC) = 1
        ) AS active
        FULL JOIN (SELECT * FROM best_observations WHERE after_load = 1) AS best USING (employee_src_id)
    )
    LEFT JOIN prior_versions USING (employee_src_id, start_dt)
    WHERE employee_src_id <> 'n.a.' GROUP BY ALL
),
homes AS (
    SELECT customer_src_id, earlier.customer_id, CASE
        WHEN customer_key IS NULL THEN address_id WHEN member_key IS NULL THEN -1 ELSE member_id
    END AS address_id
    FROM prior_customers AS earlier
    FULL JOIN (SELECT *, customer_key AS customer_src_id FROM customers) AS landed USING (customer_src_id)
    LEFT JOIN member_ids ON entity = 'address'
        AND member_key = if(customer_is_placed, concat_ws('-', customer_city, customer_state, customer_zip_code), NULL)
),
new_lines AS (SELECT * FROM sales ANTI JOIN prior_transactions USING (row_sig)),
line_ids AS (
    SELECT row_sig, entity, if(member_ids.entity IS NULL, -1, member_id) AS member_id
    FROM (
        SELECT row_sig,
            unnest(['customer', 'store', 'product', 'promotion', 'delivery', 'engagement', 'city']) AS entity,
            unnest([customer_key, store_reference, product_key, promotion_key, delivery_key, engagement_id, city_key])
                AS member_key
        FROM new_lines
    ) AS wanted
    LEFT JOIN member_ids USING (entity, member_key)
    UNION ALL
    SELECT row_sig, name[:-4], member_id FROM prior_transactions
    UNPIVOT (member_id FOR name IN (COLUMNS('^(customer|store|product|promotion|delivery|engagement|city)_id$')))
),
lines AS (
    SELECT row_sig, transaction_date, total_sales, if(homes.customer_src_id IS NULL, -1, address_id) AS address_id,
        if(employee_src_id IS NULL, -1, surr_id) AS employee_surr_id
    FROM new_lines
    LEFT JOIN homes ON customer_src_id = customer_key LEFT JOIN sellers ON employee_src_id = employee_reference
    UNION ALL
    SELECT row_sig, transaction_dt::DATE, total_sales, if(customer_src_id IS NULL, -1, address_id),
        if(seller.employee_id IS NULL, -1, surr_id)
    FROM prior_transactions LEFT JOIN homes USING (customer_id)
    LEFT JOIN (
        SELECT employee_id, min(surr_id) AS surr_id FROM prior_employees JOIN sellers USING (employee_src_id) GROUP BY 1
    ) AS seller USING (employee_id)
),
line_surrogates AS (
    SELECT row_sig, entity || '_surr_id' AS name,
        if(line_ids.member_id IS NOT NULL AND surrogates.entity IS NULL, -1, surr_id) AS surr_id
    FROM line_ids LEFT JOIN surrogates USING (entity, member_id)
),
fact AS (
    SELECT row_sig, transaction_date, total_sales, true AS was_adopted, COLUMNS('_surr_id$') FROM prior_fact
    UNION ALL BY NAME
    SELECT * EXCLUDE (address_id), false AS was_adopted
    FROM lines JOIN (
        SELECT * FROM line_surrogates PIVOT (min(surr_id) FOR name IN (
            'customer_surr_id', 'store_surr_id', 'product_surr_id', 'promotion_surr_id', 'delivery_surr_id',
            'engagement_surr_id'
        ))
    ) USING (row_sig)
    WHERE transaction_date > (SELECT coalesce(last_day(max(transaction_date)), DATE '0001-01-01' - 1) FROM prior_fact)
),
line_places AS (
    SELECT row_sig, min(member_id) FILTER (entity = 'customer') AS customer,
        min(member_id) FILTER (entity = 'city') AS city, min(address_id) AS address
    FROM line_ids JOIN lines USING (row_sig) GROUP BY 1
)
SELECT row_sig, transaction_date, total_sales, was_adopted, customer_surr_id, store_surr_id, product_surr_id,
    promotion_surr_id, delivery_surr_id, engagement_surr_id, employee_surr_id,
    if(line_places.row_sig IS NULL, -1, customer) AS customer_id, if(line_places.row_sig IS NULL, -1, city) AS city_id,
    if(line_places.row_sig IS NULL, -1, address) AS address_id
FROM fact LEFT JOIN line_places USING (row_sig)
