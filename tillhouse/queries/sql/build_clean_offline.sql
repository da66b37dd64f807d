-- uses: raw_tables, sales
SELECT batch_id, source_row_num, load_type, source_file_name, customer_id, gender, marital_status, transaction_id,
    transaction_dt, product_id, product_category, quantity, unit_price, discount_applied, day_of_week, week_of_year,
    month_of_year, product_name, product_brand, product_stock, product_material, promotion_id, promotion_type,
    promotion_start_dt, promotion_end_dt, customer_zip_code, customer_city, customer_state, store_zip_code,
    store_city, store_state, birth_of_dt, payment_method, delivery_id, delivery_type, delivery_status,
    shipping_partner, employee_salary, membership_dt, store_location, last_purchase_dt, total_sales,
    product_manufacture_dt, product_expiry_dt, promotion_channel, employee_name, employee_position, employee_hire_date
FROM clean WHERE source_name = 'offline'
