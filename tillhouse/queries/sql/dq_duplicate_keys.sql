-- uses: raw_tables, sales, one_load, members
WITH keys AS (
    SELECT source_name || '_transaction_id' AS check_name, transaction_id AS key FROM clean
    UNION ALL SELECT 'mapping_customers', customer_src_id FROM mapped_customers
    UNION ALL SELECT 'mapping_products', product_src_id FROM mapped_products
    UNION ALL SELECT 'mapping_deliveries', delivery_src_id FROM mapped_deliveries
    UNION ALL SELECT 'mapping_engagements', engagement_id_nk FROM mapped_engagements
    UNION ALL SELECT 'mapping_row_sig', row_sig FROM sales
    UNION ALL SELECT 'mapping_transaction_id', transaction_id FROM sales
    UNION ALL SELECT 'fact_day_transaction', transaction_date || ' ' || transaction_id FROM sales
)
SELECT check_name, count(size) AS duplicate_groups, coalesce(sum(size), 0)::BIGINT AS duplicate_rows,
    coalesce(max(size), 0) AS largest_group, if(duplicate_groups = 0, 'PASS', 'FAIL') AS status
FROM (SELECT unnest([
    'offline_transaction_id', 'online_transaction_id', 'mapping_customers', 'mapping_products', 'mapping_deliveries',
    'mapping_engagements', 'mapping_row_sig', 'mapping_transaction_id', 'fact_day_transaction'
]) AS check_name)
LEFT JOIN (SELECT check_name, count(*) AS size FROM keys GROUP BY check_name, key HAVING size > 1) USING (check_name)
GROUP BY check_name
