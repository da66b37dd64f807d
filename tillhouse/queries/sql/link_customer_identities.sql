-- uses: raw_tables, sales
WITH RECURSIVE profiles AS (
    SELECT DISTINCT customer_id, customer_key FROM clean
    WHERE birth_of_dt IS NOT NULL AND membership_dt IS NOT NULL
        AND 'n.a.' NOT IN (customer_id, gender, marital_status, customer_zip_code, customer_city, customer_state)
),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM clean WHERE customer_id <> 'n.a.'
    UNION
    SELECT other.customer_id, origin
    FROM reached JOIN profiles AS own USING (customer_id) JOIN profiles AS other USING (customer_key)
    WHERE other.customer_id > origin
)
SELECT customer_id AS customer_id_nk, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
