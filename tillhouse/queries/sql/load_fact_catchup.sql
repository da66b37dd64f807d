-- uses: raw_tables, sales, two_loads, members, employees, resolved
SELECT row_sig, source_system, transaction_id AS transaction_src_id, transaction_date,
    strftime(transaction_date, '%Y%m%d')::BIGINT AS transaction_date_sk, month_key,
    quantity, unit_price, discount_applied, total_sales, payment_method,
    resolved_keys.* EXCLUDE (row_sig, city_key), load_no
FROM caught_up_sales JOIN resolved_keys USING (row_sig)
