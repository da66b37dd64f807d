-- uses: raw_tables, sales, two_loads, members, employees, resolved
SELECT row_sig, source_system, transaction_id, transaction_dt, quantity, unit_price, discount_applied, total_sales,
    payment_method, resolved_keys.* EXCLUDE (row_sig, employee_start_dt), load_no
FROM sales JOIN resolved_keys USING (row_sig)
