-- uses: raw_tables, sales, one_load, members
WITH keys AS (
    SELECT 'mapping_store_key' AS check_name, store_src_id AS key FROM mapped_stores
    UNION ALL SELECT 'store_key', store_key FROM stores
    UNION ALL SELECT 'address_key', src_id FROM geography WHERE geo_level = 'address'
    UNION ALL SELECT 'city_state_zip_code', parent_src_id || '-' || member_name
        FROM geography WHERE geo_level = 'address'
)
SELECT check_name, count(size) AS duplicate_groups, coalesce(sum(size), 0)::BIGINT AS duplicate_rows,
    coalesce(max(size), 0) AS largest_group, if(duplicate_groups = 0, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(['mapping_store_key', 'store_key', 'address_key', 'city_state_zip_code']) AS check_name)
LEFT JOIN (SELECT check_name, count(*) AS size FROM keys GROUP BY check_name, key HAVING size > 1) USING (check_name)
GROUP BY check_name
