-- uses: extracts, raw_from_new_extracts, sales
SELECT row_sig, source_system, transaction_id AS transaction_src_id, transaction_date,
    quantity, unit_price, discount_applied, total_sales, dayname(transaction_date) AS day_name,
    if(product_key IN (SELECT product_key FROM clean WHERE product_id <> 'n.a.'), product_category, 'n.a.')
        AS product_category,
    if(
        customer_is_placed AND customer_key IN (SELECT customer_key FROM clean WHERE customer_id <> 'n.a.'),
        customer_state, 'n.a.'
    ) AS customer_state,
    store_location
FROM sales
