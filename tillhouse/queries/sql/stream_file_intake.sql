-- uses: extracts, raw_from_all_extracts, sales
SELECT row_sig, source_system, transaction_id, transaction_dt, customer_id AS customer_id_nk,
    product_id AS product_id_nk, count(*) AS landed_copies
FROM sale_rows GROUP BY ALL
