-- uses: raw_tables, sales
SELECT source_name || '_to_mapping' AS hop, transaction_id, count(*) AS missing_rows
FROM clean ANTI JOIN sales USING (transaction_id) GROUP BY ALL
UNION ALL
SELECT 'nf_to_fact', transaction_id, count(*) FROM sales ANTI JOIN caught_up_sales USING (transaction_id) GROUP BY ALL
