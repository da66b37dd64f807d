-- uses: raw_tables, sales
WITH batch AS (
    SELECT customer_key AS customer_src_id,
        struct_pack(customer_id_nk := customer_id, gender, marital_status, birth_of_dt, membership_dt, last_purchase_dt)
            AS offered
    FROM clean WHERE customer_id <> 'n.a.'
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY last_purchase_dt DESC, customer_id DESC) = 1
),
earlier AS (
    SELECT customer_src_id, customer_id AS stored_id,
        struct_pack(customer_id_nk, gender, marital_status, birth_of_dt, membership_dt, last_purchase_dt) AS kept
    FROM prior_customers
)
SELECT customer_src_id,
    coalesce(
        stored_id,
        (SELECT greatest(max(stored_id), 0) FROM earlier)
            + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY customer_src_id)
    ) AS customer_id,
    unnest(coalesce(offered, kept)),
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN coalesce(offered, kept) IS DISTINCT FROM kept THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM earlier FULL JOIN batch USING (customer_src_id)
