-- uses: raw_tables, sales
WITH base AS (
    SELECT DISTINCT source_name, customer_id, customer_key, last_purchase_dt FROM clean WHERE customer_id <> 'n.a.'
),
ids AS (SELECT count(*) AS size, count(DISTINCT customer_key) AS partners FROM base GROUP BY customer_id),
keys AS (SELECT count(*) AS size, count(DISTINCT customer_id) AS partners FROM base GROUP BY customer_key)
SELECT 'total_rows' AS check_name, count(*) AS result_value FROM base
UNION ALL SELECT 'customer_id_nk_not_null', count(customer_id) FROM base
UNION ALL SELECT 'customer_src_id_not_null', count(customer_key) FROM base
UNION ALL SELECT 'customer_id_nk_distinct', count(*) FROM ids
UNION ALL SELECT 'customer_src_id_distinct', count(*) FROM keys
UNION ALL SELECT 'duplicate_customer_nk_groups', count(*) FROM ids WHERE size > 1
UNION ALL SELECT 'duplicate_customer_src_id_groups', count(*) FROM keys WHERE size > 1
UNION ALL SELECT 'raw_keys_with_multiple_standardized_versions', count(*) FROM ids WHERE partners > 1
UNION ALL SELECT 'src_ids_with_multiple_raw_keys', count(*) FROM keys WHERE partners > 1
