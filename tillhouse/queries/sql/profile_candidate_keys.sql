-- uses: raw_tables, sales
SELECT source_name, count(*) AS total_rows, count(DISTINCT line) AS distinct_trx_product,
    count(DISTINCT (line, customer_id, transaction_dt)) AS distinct_trx_product_customer_dt,
    count(DISTINCT (line, store_location, employee_name, transaction_dt)) FILTER (source_name = 'offline')
        AS distinct_trx_product_store_employee_dt
FROM (SELECT *, (transaction_id, product_id) AS line FROM clean)
GROUP BY source_name
