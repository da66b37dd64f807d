-- uses: raw_tables, sales
SELECT source_name, batch_id, source_row_num,
    if(transaction_id = 'n.a.', 'no_transaction_id', 'no_transaction_time') AS reason,
    transaction_id, total_sales, row_sig, NULL AS kept_total_sales
FROM clean WHERE row_sig IS NULL
UNION ALL
SELECT later.source_name, later.batch_id, later.source_row_num,
    if(
        (later.quantity, later.unit_price, later.discount_applied, later.total_sales)
            IS DISTINCT FROM (kept.quantity, kept.unit_price, kept.discount_applied, kept.total_sales),
        'conflict', 'repeat'
    ),
    later.transaction_id, later.total_sales, row_sig, kept.total_sales
FROM sale_rows AS later JOIN sale_lines AS kept USING (row_sig)
WHERE later.copy_no > 1
