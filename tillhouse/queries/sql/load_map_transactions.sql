-- uses: raw_tables, sales
SELECT row_sig, source_system, transaction_id, transaction_dt, quantity, unit_price, discount_applied, total_sales,
    payment_method, day_of_week, coalesce(week_of_year, -1) AS week_of_year,
    coalesce(month_of_year, -1) AS month_of_year, customer_id AS customer_id_nk, product_id AS product_id_nk,
    promotion_id AS promotion_id_nk, delivery_id AS delivery_id_nk, engagement_id AS engagement_id_nk,
    customer_key AS customer_src_id, product_key AS product_src_id, promotion_key AS promotion_src_id,
    delivery_key AS delivery_src_id, store_reference AS store_src_id, city_key AS city_src_id,
    employee_reference AS employee_src_id, load_no
FROM sale_lines
