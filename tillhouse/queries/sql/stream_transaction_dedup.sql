-- uses: raw_tables, sales
SELECT row_sig, source_system, transaction_id, transaction_dt, customer_id AS customer_id_nk,
    product_id AS product_id_nk, promotion_id AS promotion_id_nk, delivery_id AS delivery_id_nk, quantity, total_sales
FROM sale_lines
