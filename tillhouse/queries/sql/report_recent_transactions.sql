-- uses: raw_tables, sales, one_load, members
SELECT row_sig, transaction_id, transaction_dt, total_sales,
    if(customer_key IN (SELECT customer_key FROM customers), customer_key, 'n.a.') AS customer_src_id,
    if(product_key IN (SELECT product_key FROM products), product_key, 'n.a.') AS product_src_id,
    store_reference AS store_src_id
FROM sales WHERE transaction_dt >= TIMESTAMP '2024-12-12'
